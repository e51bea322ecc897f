"""Rows bucketed by key in a single shuffle, for jobs that repeatedly need per-key aggregates.

Each later job computes a key's aggregates in the same task that joins them, so neither the rows nor
the aggregates are shuffled again. Hot keys are salted to spread their rows over the buckets, and
the aggregates of these few keys are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    when,
)

from halfstar.operators.lookup import SPLITS_PER_PARTITION, Lookup
from halfstar.session import small_tasks
from halfstar.sources.site import is_complete
from halfstar.storage.scratch import materialise, materialise_in_buckets

MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


@dataclass(frozen=True)
class Buckets:
    """Bucketed rows and the row count `n` per key. The `_part` column is the salt for hot keys."""

    rows: DataFrame
    counts: Lookup
    n_buckets: int

    @classmethod
    def store(cls, df: DataFrame, counts: Lookup, n_buckets: int) -> Buckets:
        """Write `df` bucketed by the keys of `counts`, which must hold its per-key row counts."""
        spark = df.sparkSession
        base = cls(df, counts, min(n_buckets, int(spark.conf.get(MAX_BUCKETS_SETTING))))
        salted = base._parted(df, base._hot(counts.rows))
        with small_tasks(spark):
            return replace(
                base, rows=materialise_in_buckets(salted, base._place, base.n_buckets)
            )

    def join_totals(
        self,
        facts: DataFrame,
        source: DataFrame,
        aggregate: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> DataFrame:
        """Left-join the stored rows' per-key aggregates to `facts`. Unmatched keys get nulls.

        `aggregate(df, columns)` aggregates a subset of the stored rows by `columns`. `facts`
        derives from `source`, which is either the stored rows or another DataFrame. In the latter
        case its keys are counted and the facts are shuffled to match the buckets.
        """
        keys = list(self.counts.keys)
        if source is self.rows:
            hot_rows = self.rows.where(col("_part") > 0)
        else:
            hot_keys = self._hot(self.counts.rows.union(source.groupBy(*keys).count()))
            facts = self._parted(facts, hot_keys)
            hot_rows = self.rows.join(hot_keys, keys, "semi")
        hot_totals = materialise(aggregate(hot_rows, keys))
        aliases = {
            name: f"_hot_{name}" for name in hot_totals.columns if name not in keys
        }
        # Spark skips this shuffle if the facts still have the bucket partitioning.
        return (
            facts.repartition(self.n_buckets, *self._place)
            .join(
                aggregate(self.rows, self._place).hint("shuffle_hash"),
                self._place,
                "left",
            )
            .join(broadcast(hot_totals.withColumnsRenamed(aliases)), keys, "left")
            .withColumns(
                {name: coalesce(alias, name) for name, alias in aliases.items()}
            )
            .drop("_part", *aliases.values())
        )

    @property
    def _place(self) -> list[str]:
        return [*self.counts.keys, "_part"]

    def _hot(self, key_counts: DataFrame) -> DataFrame:
        threshold = self.counts.sums["n"] / (self.n_buckets * SPLITS_PER_PARTITION)
        hot_keys = (
            key_counts.where(col("n") > threshold).select(*self.counts.keys).distinct()
        )
        return broadcast(materialise(hot_keys.withColumn("_is_hot", lit(True))))

    def _parted(self, df: DataFrame, hot_keys: DataFrame) -> DataFrame:
        """Add the salt `_part`: the 1-based input partition id for hot and null keys, else 0."""
        keys = list(self.counts.keys)
        salt = when(col("_is_hot") | ~is_complete(keys), spark_partition_id() + 1)
        return (
            df.join(hot_keys, keys, "left")
            .withColumn("_part", salt.otherwise(0))
            .drop("_is_hot")
        )
