"""Error metrics and helpers for handling floating-point error in sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

# Spark does not guarantee summation order, so digits beyond this precision are not reproducible.
STABLE_DECIMALS = 9


def double(value: float | None) -> Column:
    """Return a literal of type double, even when the value is null."""
    return lit(value).cast("double")


def stable(value: Column) -> Column:
    """Round to `STABLE_DECIMALS` so that ties compare as equal despite floating-point error."""
    return F.round(value, STABLE_DECIMALS)


def snap_to_zero(df: DataFrame, *columns: str) -> DataFrame:
    """Replace values within floating-point tolerance of zero with exactly 0."""
    return df.withColumns({name: snapped_to_zero(col(name)) for name in columns})


def snapped_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= 10.0**-STABLE_DECIMALS, 0.0).otherwise(value)


def regularized_mean(
    total: Column, n: Column, penalty: float, centre: Column | None = None
) -> Column:
    """Return the mean of `n` values minus `centre`, with a pseudo-count of `penalty` at `centre`."""
    return (total if centre is None else total - n * centre) / (n + float(penalty))


def rmse(error: Column) -> Column:
    """Aggregate the non-null errors into their root mean square."""
    return sqrt(avg(error * error))


def standard_error(value: Column) -> Column:
    """Aggregate values into the standard error of the mean, or null for fewer than two values."""
    return try_divide(stddev_samp(value), sqrt(count(value)))
