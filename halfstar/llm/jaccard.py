"""An exact Jaccard self-join of word shingles using a token-group matrix (Li et al., 2021).

1. Exact duplicates are collapsed, and texts with too many exclusive shingles to match any other
   text are pruned.
2. The remaining texts are partitioned into groups of similar texts and matched within each group.
3. The matrix stores each group's token union, as one `(token, group)` row per non-zero cell.
   Groups that share too few tokens with all other groups combined are omitted.
4. Each text is used as a query. The matrix gives an upper bound on its overlap with each group.
5. Only the groups whose bound reaches the required overlap are compared exactly.

Grouping affects only performance. A large cluster of near-duplicates becomes a few groups that are
already connected, which avoids comparing or enumerating all pairs of its members.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    length,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.arrays import RaggedArray
from halfstar.llm.batches import sanitize_text
from halfstar.llm.census import count_exclusive_tokens
from halfstar.llm.graph import (
    DIGEST_COLUMNS,
    group_exact_duplicates,
    compute_digest,
    assign_component_ids,
)
from halfstar.llm.overlaps import (
    GROUPED_SCHEMA,
    meets_jaccard_threshold,
    link_tile,
    split_chunk,
)
from halfstar.llm.shingles import n_shingles, count_exclusive_shingles, shingle_hashes
from halfstar.llm.tiles import TILE_KEYS, with_tiles
from halfstar.operators.lookup import Lookup, salted_join
from halfstar.storage.scratch import materialise

SKETCH_TOKENS = 9
EXTRA_PROBES = 4

# The work per comparison call is bounded by weight: a text's token count plus a fixed overhead.
BASE_TEXT_WEIGHT = 1000
CHUNK_WEIGHT = 400_000

SET_COLUMNS = ("node", "id", "size", "oddity")
QUERY_COLUMNS = ("node", "size", "root", "own_group")


def cluster_similar_texts(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    chunk_weight: int = CHUNK_WEIGHT,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning `key`, `n_shingles` and `component_id` for each document.

    Two documents match if their sets of `width`-word shingles (see `compute_shingle_sets`) have a
    Jaccard similarity of at least `threshold`. The comparison uses integers, so pairs exactly at
    the threshold match. `component_id` is the smallest id in the document's connected component.

    Null or wordless texts have no shingles and never match. Rows with a null id never match and
    get a null component. Long texts are not truncated. Duplicate rows are preserved, and texts with
    the same id share their matches. Empty input returns no rows. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        col(key).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    texts = texts.withColumns(compute_digest("text"))
    members = materialise(
        texts.withColumn("size", n_shingles(col("text"), width)).drop("text")
    )
    is_matchable = expr("size > 0 AND id IS NOT NULL")
    members = members.withColumns(
        {name: when(is_matchable, col(name)) for name in DIGEST_COLUMNS}
    )
    distinct_texts = Lookup.store(
        group_exact_duplicates(members, F.max("size").alias("size")),
        DIGEST_COLUMNS,
        ["size"],
    )

    grouped = _partition_sets(
        _build_candidate_sets(texts, distinct_texts, width, min_similarity),
        min_similarity,
        chunk_weight,
    )
    groups = _find_linkable_groups(grouped, min_similarity)
    sets = materialise(groups.join(grouped.rows, how="semi"))
    candidates = materialise(_find_candidate_groups(sets, groups.rows, min_similarity))
    edges = grouped.rows.select("id", "root").union(
        _find_cross_group_edges(sets, candidates, min_similarity, chunk_weight)
    )
    labelled = assign_component_ids(members, distinct_texts.rows, edges)
    return labelled.select("id", "size", "component_id").toDF(
        key, "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", **options
) -> DataFrame:
    """Keep the row with the smallest id in each component found by `cluster_similar_texts`.

    If several rows have that id, the one with the smallest hash is kept. Rows with a null id are
    all kept, as are null and wordless texts. Long texts are not truncated, and the threshold is
    inclusive. Empty input returns no rows. All columns pass through unchanged.
    """
    keep_flag = (F.min("component_id") == col("id")).cast("int").alias("stays")
    components = cluster_similar_texts(docs, key=key, **options).withColumnRenamed(
        key, "id"
    )
    id_stats = (
        components.where("id IS NOT NULL")
        .groupBy("id")
        .agg(count("*").alias("n"), keep_flag)
    )
    duplicate_ids = Lookup.store(
        id_stats.where("n > 1 OR stays = 0"), ["id"], ["stays"]
    )

    rows = docs.select(col(key).cast("bigint").alias("id"), struct("*").alias("row"))
    deduplicated = duplicate_ids.join(rows, how="anti")
    if duplicate_ids.sums["stays"]:
        duplicates_by_id = (
            duplicate_ids.join(rows, "stays", how="inner")
            .where("stays = 1")
            .groupBy("id")
        )
        canonical_row = min_by("row", xxhash64(col("row").cast("string")))
        deduplicated = deduplicated.unionByName(
            duplicates_by_id.agg(canonical_row.alias("row"))
        )
    return deduplicated.select("row.*")


def _build_candidate_sets(
    texts: DataFrame, distinct_texts: Lookup, width: int, min_similarity: Fraction
) -> DataFrame:
    """Return `(*SET_COLUMNS, tokens)` for the distinct texts that could match another text.

    `oddity` is lowest for the likely original of a cluster: a text with no exclusive shingles and
    many exact duplicates.
    """
    exclusive_counts = count_exclusive_shingles(
        texts, width, distinct_texts.sums["size"]
    )
    candidates = (
        distinct_texts.rows.join(exclusive_counts, "digest", "left")
        .fillna(0, "n_private")
        .where(_has_enough_shared_tokens("size", "size", min_similarity))
        .withColumn("oddity", expr("n_private + 1 / n"))
    )
    candidate_texts = Lookup.store(candidates, DIGEST_COLUMNS).join(
        texts.drop("id"), *SET_COLUMNS, how="inner"
    )
    tokens = shingle_hashes(col("text"), width).alias("tokens")
    return materialise(
        candidate_texts.dropDuplicates(["node"]).select(*SET_COLUMNS, tokens)
    )


def _assign_minhash_buckets(sets: DataFrame) -> DataFrame:
    """Return `(*SET_COLUMNS, bucket)`, where similar sets tend to share a bucket.

    This MinHash variant skips tokens that are much rarer than the rest of the set's sketch. Such
    tokens come from edits specific to the text and would separate it from its near-duplicates.
    """
    sketch_token = explode(F.slice("tokens", 1, SKETCH_TOKENS)).alias("token")
    sketches = sets.select(*SET_COLUMNS, sketch_token)
    token_counts = Lookup.store(
        sketches.groupBy("token").agg(count("*").alias("n")), ["token"]
    )
    frequent_tokens = expr(
        "filter(sketch, each -> 2 * each.n > sketch[int(size(sketch) / 2)].n).token"
    )
    return (
        token_counts.shuffled()
        .join(sketches, "n")
        .groupBy(*SET_COLUMNS)
        .agg(sort_array(collect_list(struct("n", "token"))).alias("sketch"))
        .select(
            *SET_COLUMNS,
            xxhash64(_size_level("size"), array_min(frequent_tokens)).alias("bucket"),
        )
    )


def _partition_sets(
    sets: DataFrame, min_similarity: Fraction, chunk_weight: int
) -> Lookup:
    """Partition the sets into groups, returning one `GROUPED_SCHEMA` row per set.

    Each bucket is split into chunks, and its most representative set, the anchor, is replicated to
    every chunk. See `split_chunk` for how chunks become groups.
    """
    bucketed = materialise(_assign_minhash_buckets(sets))
    buckets = bucketed.groupBy("bucket").agg(
        count("*").alias("n"),
        ceil(F.sum(_set_weight()) / chunk_weight).alias("n_chunks"),
        min_by("node", struct("oddity", "id")).alias("anchor"),
    )
    chunk_ids_expr = "if(is_anchor, sequence(0, n_chunks - 1), array(pmod(xxhash64(node), n_chunks)))"
    grouped = (
        Lookup.store(buckets, ["bucket"])
        .join(bucketed, "n_chunks", "anchor")
        .withColumn("is_anchor", expr("node = anchor"))
        .selectExpr(
            "node", "bucket", "is_anchor", f"explode({chunk_ids_expr}) AS chunk"
        )
        .join(sets, "node")
        .groupBy("bucket", "chunk")
        .applyInArrow(lambda chunk: split_chunk(chunk, min_similarity), GROUPED_SCHEMA)
    )
    return Lookup.store(grouped, ["node"], ["size"])


def _find_linkable_groups(grouped: Lookup, min_similarity: Fraction) -> Lookup:
    """Return the groups that share enough tokens with other groups to allow a cross-group match."""
    exclusive_counts = count_exclusive_tokens(
        grouped.rows.select("group", "added"), RaggedArray.of, grouped.sums["size"]
    )
    groups = (
        grouped.rows.groupBy("group")
        .agg(
            count("*").alias("n"),
            F.sum(F.size("added")).alias("n_union"),
            F.min("size").alias("least_size"),
            F.max(struct("size", "node")).alias("last"),
            F.sum(_set_weight()).alias("weight"),
            every("connected").alias("connected"),
            F.min("root").alias("group_root"),
        )
        .join(exclusive_counts.withColumnRenamed("owner", "group"), "group", "left")
        .where(_has_enough_shared_tokens("n_union", "least_size", min_similarity))
    )
    return Lookup.store(groups, ["group"])


def _select_probe_tokens(
    sets: DataFrame, cells: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return `(*QUERY_COLUMNS, n_assumed, level, token)` for the matrix columns each query probes.

    A query probes only its rarest tokens. Its other `n_assumed` tokens that occur in more than one
    group are assumed to match. It probes more tokens than a match may lack, so groups with no hits
    are pruned without being read, and the dense columns of frequent tokens are skipped.
    """
    shared_token_counts = (
        cells.groupBy("token")
        .agg(
            count("*").alias("n_cells"),
            expr("min(group) < max(group)").alias("is_shared"),
        )
        .where("is_shared")
        .drop("is_shared")
    )
    p, q = min_similarity.as_integer_ratio()
    max_misses = expr(f"size(shared) - (2 * {p} * size + {p + q - 1}) DIV {p + q}")
    levels = sequence(_size_level("size"), _size_level(expr(f"size * {q} DIV {p}")))
    queries = sets.withColumnRenamed("group", "own_group")
    tokens = queries.select(*QUERY_COLUMNS, explode("tokens").alias("token"))
    return (
        salted_join(tokens, shared_token_counts, ["token"], "node")
        .where("n_cells IS NOT NULL")
        .groupBy(*QUERY_COLUMNS)
        .agg(
            sort_array(collect_list(struct("n_cells", "token")))["token"].alias(
                "shared"
            )
        )
        .where(max_misses >= 0)
        .withColumn(
            "probes", F.slice("shared", 1, (max_misses + 1 + EXTRA_PROBES).cast("int"))
        )
        .withColumn("n_assumed", expr("size(shared) - size(probes)"))
        .withColumn("level", explode(levels))
        .select(*QUERY_COLUMNS, "n_assumed", "level", explode("probes").alias("token"))
    )


def _find_candidate_groups(
    sets: DataFrame, groups: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Pair each query with the other groups that may contain a match of equal or greater size."""
    # A group that spans several chunks may have duplicate cells.
    cells = sets.select(explode("added").alias("token"), _size_level("size"), "group")
    overlap_bounds = materialise(
        _select_probe_tokens(sets, cells, min_similarity)
        .join(cells.distinct(), ["token", "level"])
        .where("group != own_group")
        .groupBy(*QUERY_COLUMNS, "group")
        .agg((count("*") + F.max("n_assumed")).alias("bound"))
        .where(meets_jaccard_threshold(col("bound"), 2 * col("size"), min_similarity))
    )
    return (
        salted_join(overlap_bounds, groups.drop("n"), ["group"], "node")
        .where("last > struct(size, node)")
        .where(
            meets_jaccard_threshold(
                col("bound"), expr("size + greatest(size, least_size)"), min_similarity
            )
        )
        .select("node", "size", "root", "group", "weight", "connected", "group_root")
    )


def _find_cross_group_edges(
    sets: DataFrame, candidates: DataFrame, min_similarity: Fraction, chunk_weight: int
) -> DataFrame:
    """Return edges that connect the roots of matching sets in different groups."""
    tokens = sets.select("node", "tokens")

    # One edge into a connected group is enough, so check a large group's anchor first.
    overlap = F.size(array_intersect("tokens", "anchor_tokens")).cast("bigint")
    large_group_candidates = candidates.where(
        col("connected") & (col("weight") > chunk_weight)
    )
    anchor_matches = materialise(
        salted_join(
            large_group_candidates,
            tokens.toDF("group", "anchor_tokens"),
            ["group"],
            "node",
        )
        .join(tokens, "node")
        .where(
            meets_jaccard_threshold(
                overlap, col("size") + F.size("anchor_tokens"), min_similarity
            )
        )
        .select("root", "group", "group_root")
        .distinct()
    )

    match_flags = anchor_matches.selectExpr("root", "group", "true AS is_settled")
    queries = salted_join(candidates, match_flags, ["root", "group"], "node").where(
        "is_settled IS NULL"
    )
    queries = queries.withColumn("is_host", lit(False))
    target_groups = queries.selectExpr("group", "true AS is_host").distinct()
    members = salted_join(sets, target_groups, ["group"], "node").where("is_host")
    columns = ("group", "is_host", "node", "size", "root")
    entries = materialise(queries.select(*columns).union(members.select(*columns)))
    tile_edges = (
        with_tiles(entries, ["group"], _set_weight(), chunk_weight)
        .join(tokens, "node")
        .groupBy("group", *TILE_KEYS)
        .applyInArrow(
            lambda tile: link_tile(tile, min_similarity), "id BIGINT, root BIGINT"
        )
    )
    return materialise(tile_edges).union(anchor_matches.drop("group"))


def _has_enough_shared_tokens(
    n_tokens_col: str, size_col: str, min_similarity: Fraction
) -> Column:
    """Check whether enough tokens remain, excluding `n_private`, for a set of this size to match."""
    n_shared = col(n_tokens_col) - coalesce("n_private", lit(0))
    return (
        n_shared * min_similarity.denominator
        >= col(size_col) * min_similarity.numerator
    )


def _set_weight() -> Column:
    return col("size") + BASE_TEXT_WEIGHT


def _size_level(size: str | Column) -> Column:
    """Bucket sizes into power-of-two levels. All sets in a group have the same level."""
    return length(F.bin(size)).alias("level")
