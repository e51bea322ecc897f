"""Caching of stage outputs, so that a restarted job skips its completed stages."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import run_concurrently
from halfstar.storage.files import join_path, fingerprint
from halfstar.storage.tables import Table, resolve_data_paths

BuildFn = Callable[[], DataFrame]


class StageCache:
    """Named tables under one output directory, each built at most once for the same inputs.

    Every table stores a cache key (`stamp`) derived from its input files and settings. If the key
    changes, the table is rebuilt, so reusing an output directory never gives stale results.
    """

    def __init__(
        self, spark: SparkSession, output: str, inputs: Sequence[str], **settings: Any
    ) -> None:
        self.spark = spark
        self.output = output
        tasks = [
            partial(fingerprint, spark, resolve_data_paths(spark, path))
            for path in inputs
        ]
        fingerprints = run_concurrently(spark, tasks)
        self.stamp = json.dumps([fingerprints, settings], sort_keys=True, default=str)

    def also_by(self, **settings: Any) -> StageCache:
        """Return a copy with `settings` added to its cache key, leaving other stages valid."""
        derived_cache = copy(self)
        derived_cache.stamp += json.dumps(settings, sort_keys=True, default=str)
        return derived_cache

    def path(self, name: str) -> str:
        return join_path(self.output, name)

    def is_done(self, name: str) -> bool:
        return Table(self.spark, self.path(name)).notes().get("stamp") == self.stamp

    def table(
        self, name: str, build_fn: BuildFn, file_format: str = "parquet"
    ) -> DataFrame:
        """Return the stage's output, calling `build_fn` only if it is missing or stale."""
        table = Table(self.spark, self.path(name), file_format=file_format)
        if not self.is_done(name):
            table.replace(build_fn(), stamp=self.stamp)
        return table.read()

    def tables(self, build_fns: Mapping[str, BuildFn]) -> dict[str, DataFrame]:
        """Like `table` for several stages, which are built in order and written concurrently."""
        tables = {name: Table(self.spark, self.path(name)) for name in build_fns}
        write_tasks = (
            partial(tables[name].replace, build_fn(), stamp=self.stamp)
            for name, build_fn in build_fns.items()
            if not self.is_done(name)
        )
        run_concurrently(self.spark, write_tasks)
        return {name: table.read() for name, table in tables.items()}


def read_or_build_table(
    spark: SparkSession,
    output: str,
    inputs: Sequence[str],
    build_fn: BuildFn,
    **settings: Any,
) -> DataFrame:
    """Read the table at `output`, building it unless it is cached for these inputs and settings."""
    return StageCache(spark, output, inputs, **settings).table("", build_fn)
