"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor, cuts the lineage of iterative jobs, and lets later steps
read only the columns they need. Each application writes under its own `halfstar-<application id>`
folder.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from halfstar.storage.files import FileSystem, join_path, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Paths of the tables that this process has materialised and not yet deleted.
_written: list[str] = []

# Used instead of `_written` inside a `temporary_scratch` block.
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("written_in_block")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path that every executor can access."""
    app_dir = f"halfstar-{spark.sparkContext.applicationId}"
    return join_path(_get_checkpoint_dir(spark), app_dir, unique_name(label))


def materialise(rows: DataFrame, apart: Column | None = None) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that scans it.

    If `apart` is given, the files are partitioned by it, so that a filter can skip whole files.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    if apart is None:
        writer = rows.write
    else:
        writer = rows.withColumn("_apart", apart).write.partitionBy("_apart")
    # Most columns hold keys or sums, which do not benefit from dictionary encoding.
    writer.option("parquet.enable.dictionary", False).parquet(path)
    _scoped_scratch_paths.get(_written).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        path, recursiveFileLookup=True
    )


def materialise_in_buckets(
    rows: DataFrame, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Like `materialise`, but bucketed so that grouping and joining by `keys` needs no shuffle."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    table_name = unique_name("halfstar").replace("-", "_")
    writer = (
        rows.repartition(n_buckets, *keys)
        .write.bucketBy(n_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, format="parquet", path=path)
    _scoped_scratch_paths.get(_written).append(path)
    # Bucketing requires a catalog entry. The scan and the files stay valid after it is dropped.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread materialised inside the block."""
    paths: list[str] = []
    token = _scoped_scratch_paths.set(paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in paths:
            FileSystem(spark, path).remove(path)


def release_scratch(spark: SparkSession) -> None:
    """Delete only the scratch tables that this process has materialised.

    Call it between jobs. Results and models that were not written to an output become unreadable.
    """
    while _written:
        path = _written.pop()
        FileSystem(spark, path).remove(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-"))
    return sc.getCheckpointDir()
