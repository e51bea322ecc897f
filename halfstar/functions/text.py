"""Expressions for parsing delimited lines and catalogue text fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract,
    sort_array,
    split,
    transform,
    trim,
)

GENRE_SEPARATOR = "|"


def split_fixed(text: Column, separator: str, n_fields: int) -> list[Column]:
    """Split into exactly `n_fields` strings. The last keeps the remainder; missing ones are empty."""
    parts = split(text, re.escape(separator), n_fields)
    return [coalesce(get(parts, index), lit("")) for index in range(n_fields)]


def genre_names(genres: Column) -> Column:
    """Return a movie's distinct genres as a sorted array of trimmed, lowercase names."""
    parts = split(lower(coalesce(genres, lit(""))), re.escape(GENRE_SEPARATOR))
    names = transform(parts, lambda part: trim(part))
    return sort_array(array_distinct(array_remove(names, "")))


def release_year(title: Column) -> Column:
    """Extract the four-digit year in parentheses at the end of a title, or null if absent."""
    return regexp_extract(title, r"\(([0-9]{4})\) *\z", 1).try_cast("int")
