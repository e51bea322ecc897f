"""A merge-on-read table that supports upserts and exposes the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.copies import deduplicate_by_key
from halfstar.operators.lookup import Lookup
from halfstar.session import small_tasks
from halfstar.storage.tables import MAX_PARTS, Table


class MergeTable:
    """An upsert table whose current row for each key is the one with the greatest `order_by` value.

    Duplicates and arrival order do not affect the result, so merges are idempotent. A merge
    appends only its own rows, which are deduplicated against earlier ones on read. The table is
    compacted once `max_parts` merges have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        max_parts: int = MAX_PARTS,
    ) -> None:
        self.table = Table(spark, path)
        self._keys = list(keys)
        self._order = list(order_by)
        self._max_parts = max_parts

    def merge(self, updates_df: DataFrame) -> None:
        with small_tasks(self.table.spark):
            self.table.append(self._current(updates_df), holds_versions=True)
            self.table.compact(self._max_parts, self._current)

    def compact(self) -> None:
        """Rewrite the current rows as one part, which makes reading a plain scan again."""
        with small_tasks(self.table.spark):
            self.table.compact(1, self._current)

    def settle(self) -> None:
        """Compact if the delta parts are so large that every read would shuffle the base part."""
        delta_parts = self.table.parts()[1:]
        if (
            delta_parts
            and not Lookup.of_keys(
                self.table.read(delta_parts), self._keys
            ).fits_broadcast()
        ):
            self.compact()

    def read(self) -> DataFrame:
        """Return the current row for each key.

        The base (oldest) part is normally by far the largest. If the delta parts are small enough
        to broadcast, as they are after `settle`, unchanged base rows are not shuffled.
        """
        parts = self.table.parts()
        if len(parts) <= 1:
            return self.table.read()
        base_df = self.table.read(parts[:1])
        delta_df = self.table.read(parts[1:])
        changed_keys = Lookup.of_keys(delta_df, self._keys)
        if not changed_keys.fits_broadcast():
            return self._current(base_df.unionByName(delta_df))
        merged_df = self._current(
            delta_df.unionByName(changed_keys.join(base_df, how="semi"))
        )
        return merged_df.unionByName(changed_keys.join(base_df, how="anti"))

    def _current(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self._keys, self._order)
