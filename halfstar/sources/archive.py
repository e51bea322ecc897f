"""Read and parse the text archive: headerless, `::`-delimited UTF-8 files.

Rating lines have the format `user_id::movie_id::rating::ts_epoch` and catalogue lines
`movie_id::title::genres`. Fields are unquoted. Spark's CSV reader would skip empty lines and drop
extra fields, so the files are read as text and parsed with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, when

from halfstar.functions.text import split_fixed

SEPARATOR = "::"

# Eighteen digits always fit in a BIGINT.
ID_PATTERN = "[0-9]{1,18}"

# The name, data type and regex of each field in a rating line. Ratings range from 0.5 to 5.
RATING_FIELDS = (
    ("user_id", "bigint", ID_PATTERN),
    ("movie_id", "bigint", ID_PATTERN),
    ("rating", "double", r"0*(?:0\.[5-9][0-9]*|[1-4](?:\.[0-9]+)?|5(?:\.0+)?)"),
    ("ts_epoch", "bigint", "-?[0-9]{1,10}"),
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob into one `(source_file, line)` row per line."""
    return with_source_file(
        spark.read.option("recursiveFileLookup", True).text(str(path))
    )


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Select `(source_file, line)` from a batch or streaming text scan."""
    return text_df.selectExpr("_metadata.file_path AS source_file", "value AS line")


def parse_rating_lines(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse valid lines into typed rating columns, preceded by `passthrough_columns`."""
    fields = (value.alias(name) for name, value in _parse_rating_fields().items())
    return lines.where(_is_rating_line()).select(*passthrough_columns, *fields)


def get_invalid_rating_lines(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the lines that `parse_rating_lines` rejects, unchanged, as `bad_line`."""
    return lines.where(~_is_rating_line()).select(
        *passthrough_columns, col("line").alias("bad_line")
    )


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Return parsed fields and a null `bad_line` for valid lines, otherwise nulls and the raw line."""
    flagged_df = lines.withColumn("is_valid", _is_rating_line())
    is_valid = col("is_valid")
    fields = (
        when(is_valid, value).alias(name)
        for name, value in _parse_rating_fields().items()
    )
    return flagged_df.select(*fields, when(~is_valid, col("line")).alias("bad_line"))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into `(movie_id, title, genres)`. Invalid IDs are null; missing text is empty."""
    movie_id, title, genres = split_fixed(col("line"), SEPARATOR, 3)
    return lines.select(
        when(
            movie_id.rlike(_build_line_pattern(ID_PATTERN)), movie_id.try_cast("bigint")
        ).alias("movie_id"),
        title.alias("title"),
        genres.alias("genres"),
    )


def to_tab_separated(line: Column) -> Column:
    """Replace every separator in the line with a tab."""
    return replace(line, lit(SEPARATOR), lit("\t"))


def _parse_rating_fields() -> dict[str, Column]:
    indexed_fields = enumerate(RATING_FIELDS, start=1)
    return {
        name: _extract_field(col("line"), i).try_cast(dtype)
        for i, (name, dtype, _) in indexed_fields
    }


def _is_rating_line() -> Column:
    return col("line").rlike(
        _build_line_pattern(*(pattern for _, _, pattern in RATING_FIELDS))
    )


def _build_line_pattern(*field_patterns: str) -> str:
    """Build an anchored regex that matches the delimited fields, allowing spaces around each."""
    return (
        r"\A" + SEPARATOR.join(f" *{pattern} *" for pattern in field_patterns) + r"\z"
    )


def _extract_field(line: Column, position: int) -> Column:
    """Extract a field by 1-based position, avoiding `split`, which compiles its regex per line."""
    return substring_index(substring_index(line, SEPARATOR, position), SEPARATOR, -1)
