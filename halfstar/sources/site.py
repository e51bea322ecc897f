"""Schemas and readers for the rating site's tables, stored as `<base_dir>/<name>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from halfstar.storage.files import join_path
from halfstar.storage.tables import resolve_data_paths

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts_epoch")
USER_MOVIE_KEY = ("user_id", "movie_id")

# Tables for training, tuning and final validation, respectively.
RATING_TABLES = ("ratings", "probe_ratings", "audit_ratings")

RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts_epoch BIGINT"
FEED_SCHEMA = (
    f"event_id BIGINT, {RATING_SCHEMA}, withdrawn BOOLEAN, received_at TIMESTAMP_NTZ"
)
REQUEST_SCHEMA = "request_id BIGINT, user_id BIGINT, movie_id BIGINT, ts_epoch BIGINT"
MOVIE_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"

SCHEMAS = {
    **dict.fromkeys(RATING_TABLES, RATING_SCHEMA),
    "movies": MOVIE_SCHEMA,
    "movie_edits": f"edit_id BIGINT, {MOVIE_SCHEMA}, removed BOOLEAN, edited_at TIMESTAMP_NTZ",
    "rating_feed": FEED_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "rating_lines": "file_id BIGINT, line STRING",
    "movie_lines": "line STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE",
}


def table_path(base_dir: str, name: str) -> str:
    return join_path(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a site table with its declared schema, without filtering."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def is_complete(columns: Sequence[str] = RATING_COLUMNS) -> Column:
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_null_rows(df: DataFrame, columns: Sequence[str] = RATING_COLUMNS) -> DataFrame:
    """Drop rows with any null in `columns`. Unlike `dropna`, this pushes down to the Parquet scan."""
    return df.where(is_complete(columns))


def load(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in `schema` from plain Parquet files or a `Table` written by another job."""
    return spark.read.schema(schema).parquet(*resolve_data_paths(spark, path))


def load_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Load ratings from a path, dropping rows with a null user, movie, rating or timestamp."""
    return drop_null_rows(load(spark, path, RATING_SCHEMA))


def read_ratings(
    spark: SparkSession, base_dir: str, name: str = "ratings"
) -> DataFrame:
    """Read one of the site's three rating tables, dropping rows with null fields."""
    return drop_null_rows(read_table(spark, base_dir, name))
