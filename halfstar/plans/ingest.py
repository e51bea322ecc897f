"""Ingest the text archive into typed tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, substring_index, xxhash64

from halfstar.operators.catalogue import enrich, deduplicate_movies
from halfstar.sources.archive import (
    validate_rating_lines,
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
    to_tab_separated,
)
from halfstar.storage.stages import StageCache, read_or_build_table
from halfstar.storage.tables import Table


@dataclass(frozen=True)
class IngestResult:
    """Output of an ingestion run. Each input line is in exactly one of the two tables.

    The folders expose the same rows to other tools as plain Parquet and text files. The Parquet
    files have a fifth column, `bad_line`, which is always null.
    """

    ratings: DataFrame
    quarantine: DataFrame
    ratings_folder: str
    quarantine_folder: str


def ingest_ratings(spark: SparkSession, rating_files: str, output: str) -> IngestResult:
    """Write valid lines to `ratings` and invalid lines as text to `quarantine`, in one scan.

    A rerun is a no-op if the input files are unchanged, and otherwise overwrites both tables. The
    other ingestion jobs in this module behave the same way.
    """
    stages = StageCache(spark, output, [rating_files])
    ratings, quarantine = (
        Table(spark, stages.path(name)) for name in ("ratings", "quarantine")
    )
    if not (stages.is_done("ratings") and stages.is_done("quarantine")):
        validated = validate_rating_lines(read_lines(spark, rating_files))
        with ratings.sifted(validated, "bad_line", stamp=stages.stamp) as bad_lines:
            stages.table("quarantine", lambda: bad_lines, "text")
    return IngestResult(
        ratings.read(), quarantine.read(), *ratings.folders(), *quarantine.folders()
    )


def ingest_catalogue(
    spark: SparkSession, catalogue_file: str, output: str
) -> DataFrame:
    """Write one typed row per catalogue line to the table at `output`."""
    build = partial(parse_movie_lines, read_lines(spark, catalogue_file))
    return read_or_build_table(spark, output, [catalogue_file], build, job="catalogue")


def read_catalogue(spark: SparkSession, catalogue_file: str) -> DataFrame:
    """Read the catalogue file, deduplicated to one row per movie so it is safe to join."""
    return deduplicate_movies(parse_movie_lines(read_lines(spark, catalogue_file)))


def build_enriched(
    spark: SparkSession, rating_files: str, catalogue_file: str, output: str
) -> DataFrame:
    """Write every valid rating with its movie's title and genres to the table at `output`."""
    ratings = parse_rating_lines(read_lines(spark, rating_files))
    build = partial(enrich, ratings, read_catalogue(spark, catalogue_file))
    return read_or_build_table(
        spark, output, [rating_files, catalogue_file], build, job="enrich"
    )


def convert_files_to_tsv(
    spark: SparkSession, rating_files: str, output: str
) -> DataFrame:
    """Run `convert_to_tsv` on files. `source` is the file name plus a hash of its full path."""
    file_name = substring_index("source_file", "/", -1)
    source = concat_ws("-", file_name, F.hex(xxhash64("source_file")))
    lines = read_lines(spark, rating_files).withColumn("source", source)
    return convert_to_tsv(lines, output, "source")


def convert_to_tsv(lines: DataFrame, output: str, source: str) -> DataFrame:
    """Write each `line` as tab-separated text, partitioned by the column named by `source`.

    Returns the written rows as `(<source>, tsv_line)`.
    """
    table = Table(lines.sparkSession, output, file_format="text", partition_by=[source])
    table.replace(lines.select(to_tab_separated(col("line")).alias("tsv_line"), source))
    return table.read().select(source, "tsv_line")
