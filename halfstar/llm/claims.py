"""Assign documents to competing seeds through rounds of proposal and acceptance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when, xxhash64

CLAIM_ROUNDS = 3

# Drop hits below this fraction of the document's best score. This keeps the document available for
# a better seed instead of filling the window of a seed that has run out of relevant matches.
MIN_RELATIVE_SCORE = 1 / 8


def resolve_claims(
    hits: DataFrame, sizes: DataFrame, window_size: int, n_rounds: int = CLAIM_ROUNDS
) -> DataFrame:
    """Assign each document to at most one seed, returning `(seed, doc, score, offset, size)`.

    `sizes` holds the `size` of each `item`: a seed's current token count, or the tokens a document
    would add. In each round, every seed proposes to enough of its top remaining hits to fill its
    window. A document accepts the highest-scoring proposal, breaking ties by the larger seed, and
    is removed from all other rankings. A seed therefore only skips a hit that another seed claimed
    earlier or with a better proposal. A seed's last document may overflow its window.
    """
    by_seed_ranked = Window.partitionBy("seed").orderBy(
        desc("score"), xxhash64("seed", "doc")
    )
    preceding_size = F.sum("size").over(
        by_seed_ranked.rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = col("filled") + coalesce(preceding_size, lit(0))
    proposal = when(col("offset") < window_size, struct("score", "seed"))
    by_doc = Window.partitionBy("doc")
    winner = F.max(proposal).over(by_doc).seed

    sizes = sizes.select("item", "size")
    claims = (
        hits.join(sizes.toDF("doc", "size"), "doc")
        .withColumn("best", F.max("score").over(by_doc))
        .where(col("score") >= MIN_RELATIVE_SCORE * col("best"))
        .join(sizes.toDF("seed", "filled"), "seed")
    )
    for _ in range(n_rounds):
        claims = claims.withColumn("offset", offset).withColumn("winner", winner)
        claims = claims.where("winner IS NULL OR winner = seed")
    assignments = claims.where("winner = seed")
    return assignments.select("seed", "doc", "score", offset.alias("offset"), "size")
