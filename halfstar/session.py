"""Spark session configuration and a helper for running independent jobs concurrently."""

from __future__ import annotations

import gc
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from threading import Lock
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; these settings do not affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Remove a query's shuffle files when it ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

MAX_CONCURRENT_JOBS = 4

# A rating takes about 7 bytes in a file and 20 in a shuffle, but 100 in a hash table or a sort.
ROWS_PER_TASK = 1_000_000
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Track active `small_tasks` scopes per session so that settings are restored when the last exits.
_active_scope_counts: Counter[SparkSession] = Counter()
_restore_stacks: defaultdict[SparkSession, ExitStack] = defaultdict(ExitStack)
_partition_sizing_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the default settings, overridden by `settings`."""
    conf = SparkConf().setAppName("halfstar")
    if master:
        conf.setMaster(master)
    conf.setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession, n_rows: int = 0) -> Iterator[None]:
    """Cap partition sizes while sorting or grouping narrow rows, scaling task count with row count.

    Spark sizes tasks by compressed bytes, and its defaults suit much wider rows. Smaller sizes
    already set on the session are kept. Scopes may overlap, as with `run_concurrently`; the
    settings then apply until the last scope exits.
    """
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    with _partition_sizing_lock:
        overrides = {
            key: str(limit)
            for key, limit in TASK_BYTES.items()
            if _get_conf_bytes(spark, key) > limit
        }
        if n_tasks > int(
            spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
            or get_shuffle_partitions(spark)
        ):
            overrides[INITIAL_PARTITIONS_SETTING] = str(n_tasks)
        _restore_stacks[spark].enter_context(temporary_settings(spark, overrides))
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _partition_sizing_lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                _restore_stacks.pop(spark).close()


def release_driver_memory(spark: SparkSession) -> None:
    """Release unused driver memory between the steps of a long-running job.

    Spark drops a broadcast only once it has been garbage collected. The JVM also keeps its heap
    and the JIT compiler's native memory at their peak sizes until explicitly asked to release them.
    """
    jvm = spark._jvm
    gc.collect()
    jvm.System.gc()
    invoke_args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    invoke_args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args[1] = "systemTrimNativeHeap"
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Use reflection because Py4J cannot resolve this public interface method on its own.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    # Not every JVM supports this diagnostic command.
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, invoke_args)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which sets the size threshold for splitting a group."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _get_conf_bytes(spark: SparkSession, key: str) -> float:
    match = re.match(r"\s*(\d+)([kmgtp]?)", (spark.conf.get(key, None) or "").lower())
    return int(match[1]) * 1024 ** "bkmgtp".index(match[2]) if match else math.inf
