"""Incrementally ingest rating files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery

from halfstar.sources.archive import get_invalid_rating_lines, parse_rating_lines
from halfstar.sources.site import RATING_SCHEMA
from halfstar.streaming.runtime import start_file_sink, read_file_sink


def start_ingest(
    lines: DataFrame, output: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append valid lines to `ratings` and invalid lines to `quarantine`, with their `source_file`.

    Each sink has its own query, so each processes every file exactly once.
    """
    return [
        start_file_sink(
            parse_rating_lines(lines, "source_file"), output, "ratings", every
        ),
        start_file_sink(
            get_invalid_rating_lines(lines, "source_file"), output, "quarantine", every
        ),
    ]


def read_ingested_ratings(spark: SparkSession, output: str) -> DataFrame:
    return read_file_sink(
        spark, output, "ratings", f"source_file STRING, {RATING_SCHEMA}"
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return read_file_sink(
        spark, output, "quarantine", "source_file STRING, bad_line STRING"
    )


def summarise_ingested_files(spark: SparkSession, output: str) -> DataFrame:
    """Return `n_loaded`, `n_quarantined`, `rating_sum`, `first_ts` and `last_ts` per file."""
    ingested_df = read_ingested_ratings(spark, output).unionByName(
        read_quarantine(spark, output), allowMissingColumns=True
    )
    return ingested_df.groupBy("source_file").agg(
        count("rating").alias("n_loaded"),
        count("bad_line").alias("n_quarantined"),
        coalesce(F.sum("rating"), lit(0.0)).alias("rating_sum"),
        F.min("ts_epoch").alias("first_ts"),
        F.max("ts_epoch").alias("last_ts"),
    )
