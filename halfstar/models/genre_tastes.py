"""Compute per-user genre preferences and cluster users with similar preferences."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    split,
    struct,
    transform,
    translate,
    trim,
    try_element_at,
    xxhash64,
)

from halfstar.functions.numeric import regularized_mean, snap_to_zero, stable
from halfstar.functions.text import GENRE_SEPARATOR
from halfstar.functions.vectors import vector_sum
from halfstar.models.additive import DEFAULT_PENALTY, fit_baseline, aggregate_by_key
from halfstar.operators.blocks import register_module_by_value, to_matrix
from halfstar.operators.catalogue import enrich
from halfstar.storage.scratch import materialise

register_module_by_value(__name__)

N_GROUPS = 8
MAX_GENRES = 1000

# Number of distinct profiles sampled to initialize the centroids. Later iterations use all users.
INIT_SAMPLE_SIZE = 10_000
N_INIT = 4

# Clustering stops once at most this fraction of users is closer to another cluster's centroid.
CONVERGENCE_THRESHOLD = 0.005


@dataclass(frozen=True)
class PreferenceClusters:
    """Cluster assignments and centroids, with cluster IDs starting at 1.

    `members` has columns `(user_id, taste_group, distance)`, and `centres` has columns
    `(taste_group, n_users, genre, taste)`.
    """

    members: DataFrame
    centres: DataFrame


def compute_genre_preferences(
    ratings: DataFrame, catalogue: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Compute the regularized mean residual per user and genre, after movie and user effects.

    Returns `(user_id, genre, n, taste)`. A rating has full weight in each of its movie's genres.
    Genres are trimmed and lowercased (ASCII only). Tokens containing a colon are dropped because
    they are title fragments that leaked into the genres field.
    """
    lowered = translate("genres", string.ascii_uppercase, string.ascii_lowercase)
    tokens = transform(
        split(lowered, re.escape(GENRE_SEPARATOR)), lambda token: trim(token)
    )
    genres = array_distinct(
        F.filter(tokens, lambda token: (token != "") & ~token.contains(":"))
    )
    residuals = fit_baseline(ratings, penalty).residuals(ratings)
    df = enrich(residuals, catalogue.select("movie_id", genres.alias("genres")))
    df = df.withColumn("genre", explode("genres"))
    totals = aggregate_by_key(df, ["user_id", "genre"], "residual")
    preference = regularized_mean(col("total"), col("n"), penalty)
    return snap_to_zero(totals.withColumn("taste", preference).drop("total"), "taste")


def taste_groups(
    preferences: DataFrame, k: int = N_GROUPS, max_genres: int = MAX_GENRES
) -> PreferenceClusters:
    """Group users into `k` clusters by genre preference using k-means (Lloyd's algorithm).

    `preferences` is the stored output of `compute_genre_preferences`. A user's profile has one
    value per genre, defaulting to 0. A centroid is the mean of its cluster's members, and
    `distance` is a member's Euclidean distance from it. Results are deterministic. Profiles are
    dense vectors, so more than `max_genres` genres raises a `ValueError`.
    """
    genres, profiles = _build_user_profiles(preferences, max_genres)
    prev_centroids = centroids = _start(profiles, k)
    cluster_sizes: list[int] = []
    agg_exprs = (
        count("*").alias("n"),
        count_if(col("nearest") != col("own")).alias("n_moved"),
        vector_sum("vector", len(genres)).alias("total"),
        F.max(struct("distance", "vector")).alias("farthest"),
    )
    while len(centroids):
        grouped = _assign_clusters(profiles, prev_centroids, centroids).groupBy(
            "nearest"
        )
        clusters = sorted(grouped.agg(*agg_exprs).collect())
        converged = sum(c.n_moved for c in clusters) <= CONVERGENCE_THRESHOLD * sum(
            c.n for c in clusters
        )
        if converged and len(cluster_sizes) == len(centroids):
            break
        prev_centroids, cluster_sizes = centroids, [c.n for c in clusters]
        # Reseed empty clusters with the profile farthest from its centroid.
        reseeded = [max(c.farthest for c in clusters).vector] * (
            len(prev_centroids) - len(clusters)
        )
        centroids = np.array([np.divide(c.total, c.n) for c in clusters] + reseeded)

    members = _assign_clusters(profiles, prev_centroids, centroids).selectExpr(
        "user_id", "int(own + 1)", "distance"
    )
    centroid_rows = [
        (cluster_id, n, genre, preference)
        for cluster_id, (n, centroid) in enumerate(
            zip(cluster_sizes, centroids.tolist()), start=1
        )
        for genre, preference in zip(genres, centroid)
    ]
    schema = "taste_group INT, n_users BIGINT, genre STRING, taste DOUBLE"
    return PreferenceClusters(
        snap_to_zero(members.toDF("user_id", "taste_group", "distance"), "distance"),
        preferences.sparkSession.createDataFrame(centroid_rows, schema),
    )


def _build_user_profiles(
    preferences: DataFrame, max_genres: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted genres and `(user_id, vector)` profiles with one element per genre."""
    genre_rows = preferences.select("genre").distinct().limit(max_genres + 1).collect()
    if len(genre_rows) > max_genres:
        raise ValueError(
            f"the catalogue names more than {max_genres} genres; raise max_genres"
        )
    genres = sorted(row.genre for row in genre_rows)
    by_genre = map_from_entries(collect_list(struct("genre", "taste"))).alias(
        "by_genre"
    )
    vector = transform(
        lit(genres).cast("array<string>"),
        lambda genre: coalesce(try_element_at("by_genre", genre), lit(0.0)),
    )
    users = preferences.groupBy("user_id").agg(by_genre)
    return genres, materialise(users.select("user_id", vector.alias("vector")))


def _assign_clusters(
    profiles: DataFrame, prev_centroids: np.ndarray, centroids: np.ndarray
) -> DataFrame:
    """Add each profile's current and next cluster assignment.

    `own` is the cluster assigned using `prev_centroids`, `distance` is the distance to that
    cluster's updated centroid, and `nearest` is the cluster assigned using `centroids`.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["vector"])
            labels = _nearest_centroid(points, prev_centroids)
            distances = np.linalg.norm(points - centroids[labels], axis=1)
            new_cols = {
                "own": labels,
                "nearest": _nearest_centroid(points, centroids),
                "distance": distances,
            }
            yield pa.record_batch(
                {"user_id": batch["user_id"], "vector": batch["vector"]} | new_cols
            )

    schema = "user_id BIGINT, vector ARRAY<DOUBLE>, own BIGINT, nearest BIGINT, distance DOUBLE"
    return profiles.mapInArrow(assign_batches, schema)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((points - centroid) ** 2).sum(axis=1) for centroid in centroids])


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return _squared_distances(points, centroids).argmin(axis=0)


def _start(profiles: DataFrame, k: int) -> np.ndarray:
    """Return initial centroids from the best of `N_INIT` k-means++ runs on a sample.

    Returns fewer than `k` centroids if the sample has fewer than `k` distinct profiles.
    """
    grouped = profiles.groupBy(transform("vector", stable).alias("vector"))
    counts = grouped.agg(
        count("*").alias("n"), F.min(xxhash64("user_id")).alias("ticket")
    )
    sample = counts.orderBy("ticket").limit(INIT_SAMPLE_SIZE).toArrow()
    if not len(sample):
        return np.empty((0, 0))
    points = to_matrix(sample["vector"])
    weights = sample["n"].to_numpy()

    def run_kmeans(seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        centroids = points[:0]
        sampling_weights = weights
        for _ in range(min(k, len(points))):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * _squared_distances(points, centroids).min(
                axis=0
            )
        prev_labels = None
        while (
            np.mean((labels := _nearest_centroid(points, centroids)) != prev_labels)
            > CONVERGENCE_THRESHOLD
        ):
            for label in np.unique(prev_labels := labels):
                centroids[label] = np.average(
                    points[labels == label], 0, weights[labels == label]
                )
        return centroids

    runs = map(run_kmeans, range(N_INIT))
    return min(
        runs,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=0),
    )
