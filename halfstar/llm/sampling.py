"""Bounded training samples for classifiers. Sampling depends only on ids, not on partitioning."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from halfstar.llm.batches import sanitize_text

MAX_TRAINING_ROWS = 20_000
N_HASH_BUCKETS = 2**40


def ticket(*columns: str | Column) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(N_HASH_BUCKETS)) / N_HASH_BUCKETS


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, key: str, text: str
) -> DataFrame:
    """Sample at most `max_rows` labels and join them to documents, returning `(id, text, label)`.

    Labels other than 0 and 1, and those with a null id, are ignored. Labels are deduplicated on
    `(id, label)`, so an id with both labels counts once for each. Sampling happens before the join,
    so no text is shuffled and `max_rows` bounds the broadcast size.
    """
    valid_labels = labels.select(
        col(key).alias("id"), col(label).cast("int").alias("label")
    )
    valid_labels = valid_labels.where("id IS NOT NULL AND label IN (0, 1)").distinct()
    candidates = valid_labels.where(ticket("id") * valid_labels.count() < 2 * max_rows)
    sampled_labels = candidates.orderBy(ticket("id"), "label").limit(max_rows)
    texts = docs.select(col(key).alias("id"), col(text).alias("text"))
    return texts.join(broadcast(sampled_labels), "id").withColumn(
        "text", sanitize_text("text")
    )


def collect_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most `max_rows` rows, ordered deterministically by a hash of their values.

    Rows are deduplicated first so that copies of one row cannot dominate the sample.
    """
    return df.distinct().orderBy(xxhash64(*df.columns)).limit(max_rows).toArrow()
