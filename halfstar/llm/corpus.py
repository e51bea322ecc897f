"""Read the Parquet tables of a corpus, stored as `<directory>/<table_name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.site import table_path


def read_corpus(
    spark: SparkSession, directory: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of the following corpus tables, including any additional columns.

    - `documents`: doc_id, text, lang, source, n_chars
    - `labels`: doc_id, quality, toxic (0/1 labels for a subset of the documents)
    - `pages`: page_id, url, html
    - `embeddings`: vec_id, embedding
    - `benchmark`: item_id, text
    """
    return spark.read.parquet(table_path(directory, table_name))
