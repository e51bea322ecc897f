"""Sources, triggers and state store settings shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from halfstar.session import temporary_settings
from halfstar.sources.archive import with_source_file
from halfstar.sources.site import FEED_SCHEMA, REQUEST_SCHEMA
from halfstar.storage.files import join_path
from halfstar.storage.scratch import temporary_scratch

FILES_PER_BATCH = 1000

# The number of state partitions is fixed when a stream first starts. Each adds per-batch overhead,
# so the default is one per core, not the session's shuffle partitions (sized for batch jobs).
STATE_PARTITIONS_SETTING = "spark.halfstar.statePartitions"

# State outgrows the heap, so store it in RocksDB and checkpoint only each batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream rating events from the Parquet files that arrive in a directory."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(FEED_SCHEMA)
        .parquet(str(path))
    )


def read_request_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream prediction requests from the Parquet files that arrive in a directory."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(REQUEST_SCHEMA)
        .parquet(str(path))
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream `(source_file, line)` from the text files that arrive in a directory."""
    return with_source_file(
        _create_stream_reader(spark, files_per_batch).text(str(path))
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Emit each `event_id` once, in the batch where it first appears. This is stateful.

    `dropDuplicates` would send every duplicate of an event to one task, whereas partial aggregation
    combines them before the shuffle. The current timestamp identifies the batch, even on replay, so
    a row is new if it has been seen at only one timestamp. Duplicates can arrive arbitrarily late,
    so there is no watermark to evict state.
    """
    grouped = events.withColumn("_batch", current_timestamp()).groupBy("event_id")
    first_values = (
        first(name).alias(name) for name in events.columns if name != "event_id"
    )
    is_new = F.min("_batch") == F.max("_batch")
    return (
        grouped.agg(*first_values, is_new.alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def start_file_sink(
    rows: DataFrame,
    output: str,
    name: str,
    every: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Append to the Parquet directory `<output>/<name>` using Spark's exactly-once file sink."""
    writer = rows.writeStream.format("parquet").option("path", join_path(output, name))
    with temporary_settings(
        rows.sparkSession, _get_state_settings(rows.sparkSession, stateful)
    ):
        return _start(writer, output, name, every)


def read_file_sink(
    spark: SparkSession, output: str, name: str, schema: str
) -> DataFrame:
    """Read the batches committed by `start_file_sink`."""
    return spark.read.schema(schema).parquet(join_path(output, name))


def for_each_batch(
    rows: DataFrame,
    write_fn: Callable[[DataFrame, int], None],
    output: str,
    name: str,
    every: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to `write_fn`, which must be idempotent across restarts.

    A `stateful` stream runs in update mode, with one shuffle partition per state store. A stateless
    stream keeps the session's settings. A batch's scratch tables are deleted when it ends.
    """
    spark = rows.sparkSession

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            write_fn(batch_df, batch_id)

    writer = rows.writeStream.outputMode("update" if stateful else "append")
    with temporary_settings(spark, _get_state_settings(spark, stateful)):
        return _start(writer.foreachBatch(write_with_cleanup), output, name, every)


def replay_batch_for_state(batch_df: DataFrame) -> None:
    """Run an already written batch into a no-op sink, so that Spark can commit its state."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, the others are stopped."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )


def _start(
    writer: DataStreamWriter, output: str, name: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_dir = join_path(output, "checkpoints", name)
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def _get_state_settings(spark: SparkSession, stateful: bool) -> dict[str, str]:
    """Return settings for a query to copy at startup, keeping any state store config already set."""
    if not stateful:
        return {}
    defaults = {
        key: STATE_SETTINGS[key]
        for key in STATE_SETTINGS
        if not spark.conf.get(key, None)
    }
    n_partitions = spark.conf.get(
        STATE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    return defaults | {"spark.sql.shuffle.partitions": n_partitions}
