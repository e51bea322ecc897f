"""Many-to-one joins from a fact table to a table with one row per key.

The size of the lookup table determines the join strategy. A small table is broadcast, so the fact
table is not shuffled. Otherwise the join shuffles, and hot keys are salted so that no single task
receives all of their rows. Skew that the lookup table's counts do not reflect is left to Spark's
adaptive skew join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from halfstar.session import get_shuffle_partitions
from halfstar.storage.scratch import materialise

BROADCAST_SETTING = "spark.halfstar.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

FIELD_BYTES = 8
ROW_OVERHEAD_BYTES = 24

# A key is hot when its fact rows would fill more than a quarter of an average shuffle partition.
SPLITS_PER_PARTITION = 4


@dataclass(frozen=True)
class Lookup:
    """A table unique on `keys`, with upper bounds on its row count and variable-length bytes.

    An optional column `n` holds the fact row count per key and is used to detect hot keys.
    `sums` holds the sum of `n` and of any other column requested when collecting statistics.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    n_keys: int
    extra_bytes: int = 0
    sums: Mapping[str, float] = field(default_factory=dict)
    may_broadcast: bool = True
    spread_by: str | None = None
    min_salts: int = 1

    @classmethod
    def store(
        cls, rows: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()
    ) -> Lookup:
        """Materialise `rows` and collect statistics during the write."""
        observation = Observation()
        materialised_df = materialise(
            rows.observe(observation, *_build_stats_aggregates(rows, sums))
        )
        return cls._of_measures(materialised_df, keys, observation.get)

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()
    ) -> Lookup:
        """Collect statistics for rows that are already materialised or cached."""
        return cls._of_measures(
            rows,
            keys,
            rows.agg(*_build_stats_aggregates(rows, sums)).collect()[0].asDict(),
        )

    @classmethod
    def _of_measures(
        cls, rows: DataFrame, keys: Sequence[str], stats: Mapping
    ) -> Lookup:
        sums = dict(stats)
        return cls(
            rows, tuple(keys), sums.pop("_n_keys"), sums.pop("_extra_bytes"), sums
        )

    @classmethod
    def of_keys(cls, rows: DataFrame, keys: Sequence[str]) -> Lookup:
        """Build a lookup of distinct keys and their row counts for semi and anti joins.

        `rows` should be materialised or cached. Nothing is written; the size before aggregation
        serves as the upper bound.
        """
        upper_bound = cls.measure(rows.select(*keys, lit(1).alias("n")), keys)
        return replace(upper_bound, rows=rows.groupBy(*keys).agg(count("*").alias("n")))

    def derive(self, **numeric_columns: Column) -> Lookup:
        """Return a lookup with only the keys, the counts and the given numeric columns."""
        derived_df = self.rows.withColumns(numeric_columns).select(
            *self.keys, "n", *numeric_columns
        )
        return replace(self, rows=derived_df, extra_bytes=0)

    def shuffled(self) -> Lookup:
        """Return a copy that uses a salted shuffle join regardless of its size."""
        return replace(self, may_broadcast=False)

    def weighted_by(self, fact_df: DataFrame, spread_by: str | None = None) -> Lookup:
        """Prepare for a left join, recomputing `n` from `fact_df` if broadcasting is not possible.

        Keys found only in `fact_df` are added with null values, since they can be hot too.
        `spread_by` names an ID column of `fact_df` that is hashed to salt hot keys.
        """
        if self.fits_broadcast():
            return self
        counts_df = fact_df.groupBy(*self.keys).agg(count("*").alias("n"))
        lookup = Lookup.store(
            counts_df.join(self.rows.drop("n"), list(self.keys), "left"), self.keys
        )
        return replace(lookup, may_broadcast=self.may_broadcast, spread_by=spread_by)

    def join(
        self, fact_df: DataFrame, *columns: str | Column, how: str = "left"
    ) -> DataFrame:
        """Join `columns` onto `fact_df`. `how` is 'left', 'inner', 'semi' or 'anti'."""
        if self.fits_broadcast():
            broadcast_df = broadcast(self.rows.select(*self.keys, *columns))
            return fact_df.join(broadcast_df, list(self.keys), how)
        if "n" in self.sums:
            return self._salted_join(fact_df, columns, how)
        return fact_df.join(
            self.rows.select(*self.keys, *columns), list(self.keys), how
        )

    def fits_broadcast(self) -> bool:
        max_bytes = self.rows.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        row_bytes = ROW_OVERHEAD_BYTES + FIELD_BYTES * len(self.rows.columns)
        return self.may_broadcast and self.n_keys * row_bytes + self.extra_bytes <= int(
            max_bytes
        )

    def _salted_join(
        self, fact_df: DataFrame, columns: Sequence[str | Column], how: str
    ) -> DataFrame:
        """Salt the fact rows of hot keys and join them to lookup rows replicated once per salt.

        Without `spread_by`, the salt comes from the input partition ID. This distributes even
        duplicate rows and is deterministic across task retries. Null keys are salted too.
        """
        n_partitions = get_shuffle_partitions(self.rows.sparkSession)
        rows_per_salt = max(
            1, math.ceil(self.sums["n"] / (n_partitions * SPLITS_PER_PARTITION))
        )
        n_salts = greatest(ceil(col("n") / rows_per_salt), lit(self.min_salts)).cast(
            "int"
        )

        # Fewer than n_partitions * SPLITS_PER_PARTITION keys can exceed rows_per_salt.
        hot_keys_df = self.rows.where(col("n") > rows_per_salt).select(
            *self.keys, n_salts.alias("_n_salts")
        )
        has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in self.keys))
        salt_modulus = when(has_null_key, n_partitions).otherwise(
            F.expr(f"nvl(_n_salts, {self.min_salts})")
        )
        salt_source = (
            xxhash64(self.spread_by) if self.spread_by else spark_partition_id()
        )
        salted_df = (
            fact_df.join(broadcast(hot_keys_df), list(self.keys), "left")
            .withColumn("_salt", pmod(salt_source, salt_modulus).cast("int"))
            .drop("_n_salts")
        )
        salts = explode(sequence(lit(0), n_salts - 1)).alias("_salt")
        replicated_df = self.rows.select(*self.keys, *columns, salts)
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join a lookup table of any size, salting by fact key counts. Reads `fact_df` twice."""
    lookup = Lookup(lookup_df, tuple(keys), n_keys=0, may_broadcast=False)
    columns = (name for name in lookup_df.columns if name not in keys)
    return lookup.weighted_by(fact_df, spread_by).join(fact_df, *columns)


def count_keys(rows: DataFrame, keys: Sequence[str]) -> dict[str, Lookup]:
    """Return the non-null values and row counts `n` of each key column, using a single scan."""
    grouped = rows.groupingSets([[key] for key in keys], *keys)
    observation = Observation()
    aggregated_df = grouped.agg(count("*").alias("n"))
    metrics = [F.sum("n").alias("n"), *(count(key).alias(key) for key in keys)]
    counts_df = materialise(aggregated_df.observe(observation, *metrics))
    n_grouped, *cardinalities = map(observation.get.get, ["n", *keys])
    sums = {"n": (n_grouped or 0) // len(keys)}
    return {
        key: Lookup(
            counts_df.where(col(key).isNotNull()).select(key, "n"),
            (key,),
            n_keys,
            sums=sums,
        )
        for key, n_keys in zip(keys, cardinalities)
    }


def _build_stats_aggregates(rows: DataFrame, sums: Sequence[str]) -> list[Column]:
    sum_columns = [*sums, "n"] if "n" in rows.columns else sums
    bytes_sql = " + ".join(
        _extra_bytes_sql(f"`{f.name}`", f.dataType) for f in rows.schema
    )
    sum_exprs = {
        "_n_keys": "1",
        "_extra_bytes": bytes_sql,
        **{name: f"`{name}`" for name in sum_columns},
    }
    return [
        F.expr(f"coalesce(sum({expr}), 0)").alias(name)
        for name, expr in sum_exprs.items()
    ]


def _extra_bytes_sql(expr: str, kind: DataType) -> str:
    """Build a SQL expression for the bytes a value uses beyond its fixed-width field."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0L)"
    if isinstance(kind, ArrayType):
        size_sql = f"array_size({expr}) * {FIELD_BYTES}L"
        if not isinstance(kind.elementType, NumericType):
            element_size_sql = _extra_bytes_sql("element", kind.elementType)
            size_sql = f"aggregate({expr}, {size_sql}, (bytes, element) -> bytes + {element_size_sql})"
        return f"coalesce({size_sql}, 0L)"
    if isinstance(kind, StructType):
        field_sizes = (_extra_bytes_sql(f"{expr}.`{f.name}`", f.dataType) for f in kind)
        return " + ".join(f"{FIELD_BYTES} + {size_sql}" for size_sql in field_sizes)
    return "0L"
