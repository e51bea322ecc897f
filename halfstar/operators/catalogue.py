"""The movie catalogue: one entry per movie, its edits, and its join to the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit

from halfstar.functions.text import GENRE_SEPARATOR, genre_names, release_year
from halfstar.operators.copies import one_per_key
from halfstar.operators.lookup import Lookup


def one_entry_per_movie(entries: DataFrame) -> DataFrame:
    """Drop entries without an id. Of several with one id, keep the smallest title, then genres."""
    listed = entries.where("movie_id IS NOT NULL")
    return one_per_key(listed, ["movie_id"], ["title", "genres"], least=True)


def enrich(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the columns of a catalogue with one row per movie. Unlisted films get nulls."""
    added = [name for name in catalogue.columns if name != "movie_id"]
    lookup = Lookup.store(catalogue, ["movie_id"]).weighted_by(ratings)
    return lookup.join(ratings, *added).select(*ratings.columns, *added)


def apply_edits(catalogue: DataFrame, edits: DataFrame) -> DataFrame:
    """The catalogue after its edits, with the `edit_id` that each entry comes from, if any.

    An edit states a movie's whole new entry or removes it. The one made last counts, and at the
    same instant the one that arrived last, so repeated and late edits do no harm.
    """
    stored = catalogue.withColumn("removed", lit(False))
    versions = stored.unionByName(edits, allowMissingColumns=True)
    current = one_per_key(versions, ["movie_id"], ["edited_at", "edit_id"])
    return current.where("NOT removed").select(*catalogue.columns, "edit_id")


def movie_traits(catalogue: DataFrame) -> DataFrame:
    """`(movie_id, genre_set, release_year)`, with the genres in one standard spelling."""
    return catalogue.select(
        "movie_id",
        array_join(genre_names(col("genres")), GENRE_SEPARATOR).alias("genre_set"),
        release_year(col("title")).alias("release_year"),
    )
