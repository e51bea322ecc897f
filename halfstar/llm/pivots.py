"""Exact top-k inner product search using a pivot distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. The sorted keys are split
into segments of bounded size, so a skewed pivot is spread across many tasks. A query first searches
its home segment, the one its own key falls in. The `k`-th score found there becomes a threshold,
and pivots and segments whose upper bound is below it are pruned. See `annuli` for the bound.

The benefit depends on the data: nothing can be pruned if the vectors do not form clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
)

from halfstar.llm.annuli import (
    NO_SCORE,
    Points,
    find_top_k_matches,
    inner_product_upper_bound,
    distance_to_annulus,
)
from halfstar.llm.batches import (
    CACHED_SLICE_SIZE,
    apply_kernel,
    slice_by_size,
    to_struct_array,
    with_struct_fields,
)
from halfstar.llm.sampling import MAX_TRAINING_ROWS, collect_sample, ticket
from halfstar.llm.tiles import TILE_KEYS, with_tiles
from halfstar.operators.blocks import to_matrix
from halfstar.operators.lookup import Lookup
from halfstar.operators.ordering import top_per_group
from halfstar.session import SHUFFLE_CLEANUP_SETTINGS, temporary_settings
from halfstar.storage.scratch import materialise

SEGMENT_KEYS = ("pivot", "segment")
SEGMENT_SIZE = 2**15
MAX_PIVOTS = 1024
KMEANS_ITERATIONS = 5

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
MAX_SQUARED_NORM = 2.0**62

MATCH_SCHEMA = "node BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"


@dataclass(frozen=True)
class PivotIndex:
    """Vector index with one row per vector in `points` and per-pivot segment bounds in `rings`."""

    pivots: np.ndarray
    points: DataFrame
    rings: Lookup
    scale: float
    segment_size: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return `(query_id, rank, vec_id, score)` for each query's top `k` integer inner products.

        Ties are broken by ascending id, and vectors with the same id as the query are excluded.
        Queries are validated and quantized as in `build_pivot_index`; invalid ones produce no rows.
        Duplicate queries each get their own ranking. The result is empty if either table is empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        with temporary_settings(queries.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
            assigned = _assign_nearest_pivot(
                _quantize_valid_vectors(queries, key, vector, self.scale), self.pivots
            )
            keyed_queries = materialise(self._with_home(assigned))
            home_matches = self._visit(
                keyed_queries.withColumn("floor", lit(NO_SCORE)), k
            )
            home_matches = materialise(_top_k_per_query(home_matches, k))
            thresholds = home_matches.where(col("rank") == k).selectExpr(
                "node", "score AS floor"
            )
            with_threshold = keyed_queries.join(thresholds, "node", "left")
            with_threshold = with_threshold.withColumn(
                "floor", coalesce("floor", lit(NO_SCORE))
            )
            other_matches = self._visit(
                materialise(self._other_segments(with_threshold)), k
            )
        top_matches = _top_k_per_query(
            other_matches.unionByName(home_matches.drop("rank")), k
        )
        return top_matches.select("query_id", "rank", "vec_id", "score")

    def _with_home(self, queries: DataFrame) -> DataFrame:
        """Add each query's home `segment`, or null if its pivot has no vectors."""
        ring_distances = transform(
            "rings", lambda ring: struct(_distance_to_ring(ring), ring.segment)
        )
        joined = self.rings.join(queries, "rings")
        return joined.withColumn("segment", array_min(ring_distances).segment).drop(
            "rings"
        )

    def _other_segments(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to the non-home segments whose upper bound meets its threshold.

        Each copy is keyed by the target segment's pivot.
        """
        pivot_bounds = self.rings.rows.select(
            "pivot", "inner", "outer", "square"
        ).toArrow()
        pivot_ids, inner, outer, max_sq_norms = (
            column.to_numpy() for column in pivot_bounds.columns
        )
        pivots = self.pivots[pivot_ids]

        def route_to_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch[row_slice]
                    for row_slice in slice_by_size(
                        batch["vector"], CACHED_SLICE_SIZE // 64
                    )
                ):
                    distances = _pivot_distances(to_matrix(chunk["vector"]), pivots)
                    sq_norms, thresholds = (
                        chunk[name].to_numpy()[:, None] for name in ("square", "floor")
                    )
                    upper_bounds = inner_product_upper_bound(
                        sq_norms,
                        max_sq_norms,
                        distance_to_annulus(distances, inner, outer),
                    )
                    query_idx, pivot_idx = np.nonzero(upper_bounds >= thresholds)
                    candidates = chunk.take(query_idx).append_column(
                        "pivot", pa.array(pivot_ids[pivot_idx])
                    )
                    yield candidates.append_column(
                        "distance", pa.array(distances[query_idx, pivot_idx])
                    )

        unkeyed = queries.withColumn("home", struct(*SEGMENT_KEYS)).drop(
            *SEGMENT_KEYS, "distance"
        )
        routed = unkeyed.mapInArrow(
            route_to_pivots, f"{unkeyed.schema.toDDL()}, pivot INT, distance DOUBLE"
        )
        ring = col("ring")
        return (
            self.rings.join(routed, "rings", how="inner")
            .withColumn("ring", explode("rings"))
            .where(
                inner_product_upper_bound(
                    col("square"), ring.square, _distance_to_ring(ring)
                )
                >= col("floor")
            )
            .withColumn("segment", ring.segment)
            .where(~struct(*SEGMENT_KEYS).eqNullSafe(col("home")))
            .drop("home", "ring", "rings")
        )

    def _visit(self, queries: DataFrame, k: int) -> DataFrame:
        """Return top matches (`MATCH_SCHEMA`) for materialised queries in their target segments."""
        target_segments = Lookup.store(
            queries.select(*SEGMENT_KEYS).distinct(), SEGMENT_KEYS
        )
        index_rows = target_segments.join(self.points, how="semi").withColumn(
            "is_host", lit(True)
        )
        query_rows = queries.where("segment IS NOT NULL").withColumn(
            "is_host", lit(False)
        )
        combined = index_rows.unionByName(query_rows, allowMissingColumns=True)
        return (
            with_tiles(combined, SEGMENT_KEYS, lit(1), self.segment_size)
            .groupBy(*SEGMENT_KEYS, *TILE_KEYS)
            .applyInArrow(lambda tile: _search_tile(tile, k), MATCH_SCHEMA)
        )


def build_pivot_index(
    df: DataFrame,
    *,
    scale: float = 256,
    rows_per_pivot: int = 1024,
    segment_size: int = SEGMENT_SIZE,
    max_rows: int = MAX_TRAINING_ROWS,
    key: str = "vec_id",
    vector: str = "embedding",
) -> PivotIndex:
    """Build a pivot index, quantizing each vector element `x` to the integer `floor(scale * x)`.

    Pivots are fitted on at most `max_rows` vectors. The pivots, `rows_per_pivot` and `segment_size`
    affect only performance, not results. A row is dropped if its id or vector is null, if the
    vector has a null or non-finite element, or if its norm could make a score overflow 64 bits.
    Shorter and empty vectors are zero-padded. Duplicate rows are indexed separately. An empty input
    produces an index that returns no matches. Other columns are ignored.
    """
    valid_vectors = _quantize_valid_vectors(df, key, vector, scale)
    n_rows, n_dims = valid_vectors.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).collect()[0]
    sampled_vectors = valid_vectors.where(ticket("id") * n_rows < 2 * max_rows).select(
        _pad_vector(n_dims)
    )
    sample = collect_sample(sampled_vectors, max_rows)["vector"]
    n_pivots = min(MAX_PIVOTS, math.ceil(n_rows / rows_per_pivot))
    pivots = (
        _fit_pivots(to_matrix(sample), n_pivots)
        if len(sample)
        else np.zeros((1, n_dims))
    )

    sort_keys = ("pivot", "distance", "node")
    with temporary_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        partitioned = materialise(
            _assign_nearest_pivot(valid_vectors, pivots)
        ).repartitionByRange(*sort_keys)
        segment = expr(f"monotonically_increasing_id() DIV {segment_size}")
        points = materialise(
            partitioned.sortWithinPartitions(*sort_keys).withColumn("segment", segment)
        )

    bound_aggs = [
        F.min("inner").alias("inner"),
        *(F.max(name).alias(name) for name in ("outer", "square")),
    ]
    rings_agg = collect_list(struct("segment", "inner", "outer", "square")).alias(
        "rings"
    )
    rings = (
        points.selectExpr(
            *SEGMENT_KEYS, "distance AS inner", "distance AS outer", "square"
        )
        .groupBy(*SEGMENT_KEYS)
        .agg(count("*").alias("n"), *bound_aggs)
        .groupBy("pivot")
        .agg(F.sum("n").alias("n"), *bound_aggs, rings_agg)
    )
    return PivotIndex(
        pivots, points, Lookup.store(rings, ["pivot"]), scale, segment_size
    )


def _quantize_valid_vectors(
    df: DataFrame, key: str, vector: str, scale: float
) -> DataFrame:
    """Return valid rows as integer `(id, vector)` pairs.

    The norm check also rejects vectors with null or non-finite elements.
    """
    sq_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    quantized = transform(vector, lambda x: floor(x.cast("double") * float(scale)))
    valid_rows = df.where(
        col(key).isNotNull() & (sq_norm < MAX_SQUARED_NORM / scale**2)
    )
    return valid_rows.select(
        col(key).cast("bigint").alias("id"), quantized.alias("vector")
    )


def _pad_vector(n_dims: int) -> Column:
    """Zero-pad or truncate the vector to `n_dims`. Extra elements would only multiply zeros."""
    zeros = array_repeat(lit(0).cast("bigint"), n_dims - size("vector"))
    return concat(F.slice("vector", 1, n_dims), zeros).alias("vector")


def _assign_nearest_pivot(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the nearest `pivot`, its `distance`, the squared norm `square` and a unique `node` id."""

    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        vectors = to_matrix(batch).astype(np.float64)
        distances = _pivot_distances(vectors, pivots)
        nearest = {
            "pivot": distances.argmin(axis=1).astype(np.int32),
            "distance": distances.min(1),
        }
        return to_struct_array(nearest | {"square": (vectors**2).sum(axis=1)})

    padded = df.select("id", _pad_vector(pivots.shape[1]))
    schema = "pivot INT, distance DOUBLE, square DOUBLE"
    pivot_struct = apply_kernel(
        find_nearest_pivot, col("vector"), schema, CACHED_SLICE_SIZE
    )
    assigned = with_struct_fields(padded, pivot_struct, ["pivot", "distance", "square"])
    return assigned.withColumn("node", monotonically_increasing_id())


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64, copy=False)
    sq_distances = vectors @ (-2 * pivots.T)
    sq_distances += (vectors**2).sum(axis=1)[:, None]
    sq_distances += (pivots**2).sum(axis=1)
    return np.sqrt(np.maximum(sq_distances, 0, out=sq_distances), out=sq_distances)


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit k-means centroids, using farthest-first seeding to cover every cluster in the sample."""
    sample = sample.astype(np.float64)
    seed_idx = []
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(n_pivots, len(sample))):
        seed_idx.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _pivot_distances(sample, sample[seed_idx[-1:]])[:, 0]
        )
    pivots = sample[seed_idx]
    for _ in range(KMEANS_ITERATIONS):
        nearest = _pivot_distances(sample, pivots).argmin(axis=1)
        sums = np.zeros_like(pivots)
        np.add.at(sums, nearest, sample)
        cluster_sizes = np.bincount(nearest, minlength=len(pivots))
        pivots = sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
    return pivots


def _distance_to_ring(ring: Column) -> Column:
    distance = col("distance")
    return greatest(ring["inner"] - distance, distance - ring["outer"], lit(0.0))


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["node"], [desc("score"), "vec_id"], k)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    is_index_row = tile["is_host"].to_numpy()
    if is_index_row.all() or not is_index_row.any():
        return pa.table({})
    queries = Points.of(tile.filter(~is_index_row))
    points = Points.of(tile.filter(is_index_row))
    ids, scores = find_top_k_matches(
        queries, queries.rows["floor"].to_numpy(), points, k
    )
    match_idx = np.nonzero(scores > NO_SCORE)
    query_keys = queries.rows.select(["node", "id"]).take(match_idx[0])
    columns = [*query_keys.columns, ids[match_idx], scores[match_idx]]
    return pa.table(columns, ["node", "query_id", "vec_id", "score"])
