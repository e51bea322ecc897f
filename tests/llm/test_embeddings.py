from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import queries
from halfstar.llm.corpus import read_corpus
from halfstar.llm.embeddings import Subspaces, Wave, find_near_duplicates, plan_waves
from tests.llm.corpora import find_connected_components, with_conflicting_columns
from tests.support import data_folder, create_df, sort_rows, rows_of

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def deduplicate_by_brute_force(rows: list[tuple], threshold: float) -> list[tuple]:
    ids = [row[0] for row in rows]
    matrix = np.array([row[1] for row in rows])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(ids), dtype=bool
    )
    roots = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency))]
    )
    degrees = adjacency.sum(axis=1).tolist()
    return sorted(
        (key, n, roots[key], roots[key] == key) for key, n in zip(ids, degrees)
    )


def make_clustered_vectors(dims: int) -> list[tuple]:
    """Generate random pairs around the threshold, a chain, and a dense cluster with duplicates."""
    rng = np.random.default_rng(dims)
    base = rng.normal(size=(300, dims))
    perturbed = base + rng.uniform(0.2, 0.45, (300, 1)) * rng.normal(size=(300, dims))
    angles = 0.2 * np.arange(25)[:, None]
    chain = np.cos(angles) * np.eye(dims)[0] + np.sin(angles) * np.eye(dims)[1]
    cluster = base[0] + 0.2 * rng.normal(size=(250, dims))
    matrix = np.vstack(
        [base, 7 * perturbed, chain, cluster, np.repeat(cluster[:2], 40, axis=0)]
    )
    return list(zip(rng.permutation(len(matrix)).tolist(), matrix.tolist()))


@pytest.mark.parametrize("dims, threshold, block_dims", [(64, 0.95, 8), (10, 0.9, 3)])
def test_dedup_matches_brute_force_with_small_cells_and_tiles(
    spark, dims, threshold, block_dims
):
    rows = make_clustered_vectors(dims)
    result = find_near_duplicates(
        create_df(spark, rows, VECTOR_SCHEMA),
        threshold=threshold,
        block_dims=block_dims,
        rows_per_cell=30,
        rows_per_tile=150,
    )
    assert rows_of(result) == deduplicate_by_brute_force(rows, threshold)


def test_dedup_matches_brute_force_with_multiple_waves(spark):
    rows = make_clustered_vectors(20)
    result = find_near_duplicates(
        create_df(spark, rows, VECTOR_SCHEMA), rows_per_cell=60, min_wave_bytes=0
    )
    assert rows_of(result) == deduplicate_by_brute_force(rows, 0.95)


@pytest.mark.parametrize("rows_per_cell", [32, 1])
def test_waves_partition_all_entries_and_stay_bounded_on_finer_grid(
    spark, rows_per_cell
):
    space = Subspaces(0.95, 8, seed=1)
    vectors = np.random.default_rng(1).normal(size=(1000, 64))
    points = pa.table(
        {"node": np.arange(1000), "code": space.encode(pa.array(vectors.tolist()))}
    )

    def get_entries(wave: Wave) -> pa.Table:
        return pa.Table.from_batches(list(space.place(points.to_batches(), wave)))

    waves = plan_waves(
        spark.createDataFrame(points), space, rows_per_cell, min_wave_bytes=0
    )
    per_wave = [get_entries(wave) for wave in waves]
    all_entries = get_entries(Wave(waves[0].depth))
    sort_keys = [(name, "ascending") for name in all_entries.column_names]
    assert (
        pa.concat_tables(per_wave)
        .sort_by(sort_keys)
        .equals(all_entries.sort_by(sort_keys))
    )
    assert max(map(len, per_wave)) < 16 * len(points) < len(all_entries) / 2


def test_edge_case_rows(spark, no_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [
        *enumerate(invalid_vectors * 2),
        (12, [3.0, 4.0, 0.0]),
        (13, [-3.0, -4.0]),
    ]
    singletons += [(None, [3.0, 4.0])]
    duplicates = [
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3e-300, 4e-300]),
    ]
    # The cosine similarity of this pair is exactly the threshold.
    at_threshold = [(30, [4.0, 0.0, 0.0, 3.0]), (31, [1.0, 0.0, 0.0, 0.0])]
    df = with_conflicting_columns(
        create_df(spark, singletons + duplicates + at_threshold, VECTOR_SCHEMA),
        "vector",
        "code",
        "kept",
    )
    expected = [(key, 0, key, True) for key, _ in singletons]
    expected += [(key, 3, 20, key == 20) for key, _ in duplicates]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert rows_of(find_near_duplicates(df, threshold=0.8)) == sort_rows(expected)


def test_empty_input(spark):
    assert find_near_duplicates(create_df(spark, [], VECTOR_SCHEMA)).collect() == []


def test_query_matches_brute_force(spark):
    data_dir = data_folder("sf0.001")
    expected = deduplicate_by_brute_force(
        read_corpus(spark, data_dir, "embeddings").collect(), 0.95
    )
    assert rows_of(queries.duplicate_embeddings(spark, data_dir)) == expected
