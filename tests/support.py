"""Helpers for building inputs, injecting job failures and comparing results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators.lookup import BROADCAST_SETTING
from halfstar.session import build_session
from halfstar.sources.site import RATING_SCHEMA
from halfstar.storage.files import FileSystem

# Tests run many tiny jobs, for which the optimising JIT compiler costs more than it saves.
QUICK_START_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)

# Forces every join onto the shuffle path used for tables too large to broadcast.
NO_BROADCAST = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def start_session(scratch_dir: Path) -> SparkSession:
    """Start a local session in a non-UTC time zone to catch results that depend on the zone."""
    settings = {
        "spark.checkpoint.dir": str(scratch_dir),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": QUICK_START_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def stop_at_commit(
    fragment: str, after: int = 0, once_written: bool = False
) -> Iterator[None]:
    """Raise `Stopped` on commits whose path contains `fragment`, except for the first `after`.

    The failure is injected just before the commit is written, or just after if `once_written`.
    """
    create_text = FileSystem.create_text
    matched_paths = []

    def create_or_fail(fs: FileSystem, path: str, text: str) -> None:
        if fragment in path:
            matched_paths.append(path)
        should_fail = fragment in path and len(matched_paths) > after
        if once_written or not should_fail:
            create_text(fs, path, text)
        if should_fail:
            raise Stopped(path)

    with mock.patch.object(FileSystem, "create_text", create_or_fail):
        yield


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = RATING_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_executed_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and count the rows read from files and caches, using Spark's input metrics."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, job))


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run the job and return Spark's metrics for each of its stages."""
    context = spark.sparkContext._jsc.sc()
    empty_list = spark._jvm.java.util.ArrayList()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def iter_stages_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        stages = context.statusStore().stageList(
            empty_list, False, False, no_quantiles, empty_list
        )
        return map(stages.apply, range(stages.size()))

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    job()
    return list(
        takewhile(
            lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
        )
    )


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return sort_rows(map(tuple, frame.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual, expected = _normalise_table(actual), _normalise_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _normalise_table(table: pa.Table) -> pa.Table:
    """Drop time zones and sort by the non-float columns, then by the rounded float columns."""
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    rounded_floats = {
        n: pc.round(c, 6) for n, c in columns.items() if pa.types.is_floating(c.type)
    }
    sort_keys = pa.table(
        {n: c for n, c in columns.items() if n not in rounded_floats} | rounded_floats
    )
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(indices)
