"""Expressions over fixed-length numeric arrays.

Expressions are unrolled per element so that Spark can use code generation. Higher-order functions
such as `transform` are interpreted instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def array_from_sql(expressions: Iterable[str]) -> Column:
    """Build an array column from the given SQL expressions."""
    return expr(f"array({', '.join(expressions)})")


def vector_sum(column: str, n_dims: int) -> Column:
    """Aggregate an array column into its element-wise sum."""
    return array_from_sql(f"sum({column}[{index}])" for index in range(n_dims))


def noise_sql(key: str, index: int, seed: int) -> str:
    """Return SQL for a pseudo-random number in [-1, 1] that depends only on key, index and seed."""
    return f"xxhash64({key}, {index}, {seed}) / {2.0**63!r}D"
