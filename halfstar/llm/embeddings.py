"""Exact near-duplicate search over embeddings, using the pigeonhole principle on subspaces.

A cosine similarity threshold on unit vectors is equivalent to a bound on their squared distance.
After a rotation, that distance is a sum over small blocks of coordinates, so at least one block is
within its proportional share of the bound. Moreover, at least one block meets this condition both
alone and combined with the next block (Qin and Xiao, 2018). Each block is range-joined on a grid,
and the candidates are then verified exactly.

Candidate pairs are never shuffled. The range join shuffles only short quantized codes and returns
the vectors that have a candidate. Only those are joined back to their full values, then reduced to
link counts and star-graph edges. In column names, "host" is the build side of the range join and
"guest" is the probe side.

A finer grid puts more cells in range of each point. The cells are therefore joined in waves, each
of which shuffles about twice the size of the vectors and frees its shuffle files before the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, expr, first, forall, lit, when

from halfstar.llm.arrays import RaggedArray, TextArray, lengths_to_bounds, concat_ranges
from halfstar.llm.batches import CACHED_SLICE_SIZE, apply_kernel
from halfstar.llm.graph import (
    DIGEST_COLUMNS,
    group_exact_duplicates,
    compute_digest,
    assign_component_ids,
    min_component_ids,
)
from halfstar.llm.tiles import TILE_KEYS, with_tiles
from halfstar.session import SHUFFLE_CLEANUP_SETTINGS, temporary_settings
from halfstar.storage.scratch import materialise

# Codes are rotated unit vectors, scaled by this factor and rounded. Their squared distances stay
# below 2**24, so they are exact in float32 and every task gets the same result for a pair.
QUANTIZATION_SCALE = 1800

CELL_KEYS = ("dims", "block", "cell")
ENTRY_SCHEMA = (
    "dims INT, block INT, cell BIGINT, is_host BOOLEAN, at_home BOOLEAN, node BIGINT"
)
TILED_SCHEMA = f"{ENTRY_SCHEMA}, host_part BIGINT, guest_part BIGINT"
VERIFIED_SCHEMA = "node BIGINT, id BIGINT, root BIGINT, n BIGINT"

DISTANCE_BATCH_SIZE = 2**18
POINT_BATCH_SIZE = 1024

# Target size in bytes of a wave's entries, relative to the total size of the points' codes.
WAVE_TO_CODE_SIZE_RATIO = 2.5


def find_near_duplicates(
    df: DataFrame,
    *,
    threshold: float = 0.95,
    block_dims: int = 8,
    rows_per_cell: int = 2048,
    rows_per_tile: int = 8192,
    min_wave_bytes: int = 2**25,
    seed: int = 1,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates, returning `key`, `n_links`, `component_id` and `kept` per vector.

    Two vectors are linked if their double-precision cosine similarity is greater than or equal to
    `threshold`. `n_links` counts a vector's direct links, `component_id` is the smallest ID in its
    connected component, and `kept` flags that ID. The tuning parameters only affect performance.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links.
    Rows with a null ID also have no links, and are kept with a null `component_id`. Vectors of
    different lengths are never linked. Duplicate rows each produce an output row and are linked to
    each other. Empty input returns no rows. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    vectors_df = df.select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    hashed_df = vectors_df.withColumns(
        {name: when(is_valid, col) for name, col in compute_digest("vector").items()}
    )

    subspaces = Subspaces(threshold, block_dims, seed)
    groups_df = group_exact_duplicates(hashed_df, first("vector").alias("vector"))
    code_col = apply_kernel(
        subspaces.encode, F.col("vector"), "BINARY", CACHED_SLICE_SIZE
    )
    with temporary_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        points_df = materialise(groups_df.withColumn("code", code_col))
        waves = plan_waves(points_df, subspaces, rows_per_cell, min_wave_bytes)
        wave_dfs = [
            _join_wave(points_df, subspaces, wave, rows_per_tile) for wave in waves
        ]

    verified_df = reduce(DataFrame.union, wave_dfs)
    match_counts_df = verified_df.groupBy("node").agg(F.sum("n").alias("n_partners"))
    link_counts_df = points_df.join(match_counts_df, "node", "left")
    link_counts_df = link_counts_df.withColumn(
        "n_links", expr("n - 1 + coalesce(n_partners, 0)")
    )
    edges = verified_df.select("id", "root")
    return assign_component_ids(
        hashed_df.drop("vector"), link_counts_df, edges, "n_links"
    ).select(
        F.col("id").alias(key),
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        expr("id <=> component_id").alias("kept"),
    )


@dataclass(frozen=True)
class Wave:
    """One of `n_waves` equal ranges of grid cells across all blocks, at `2**depth` cells per block."""

    depth: int
    number: int = 0
    n_waves: int = 1

    def cells(self, block: int, n_blocks: int) -> range:
        """Return the cells of `block` that belong to this wave."""
        n_cells = 2**self.depth
        start, stop = (
            n_blocks * n_cells * wave_idx // self.n_waves - block * n_cells
            for wave_idx in (self.number, self.number + 1)
        )
        return range(max(start, 0), min(stop, n_cells))


def plan_waves(
    points_df: DataFrame, subspaces: Subspaces, rows_per_cell: int, min_wave_bytes: int
) -> list[Wave]:
    """Split all grid cells into waves, estimating the shuffle size from a sample of points."""
    n_points = points_df.count()
    depth = max(0, round(math.log2(max(1, n_points) / rows_per_cell)))
    sample = points_df.select("node", "code").limit(POINT_BATCH_SIZE).toArrow()
    scale = n_points / max(1, len(sample))
    entry_bytes = sum(
        entries["code"].nbytes
        for entries in subspaces.place(sample.to_batches(), Wave(depth))
    )
    wave_bytes = max(
        1, min_wave_bytes, WAVE_TO_CODE_SIZE_RATIO * scale * sample["code"].nbytes
    )
    n_waves = max(1, math.ceil(scale * entry_bytes / wave_bytes))
    return [Wave(depth, wave_idx, n_waves) for wave_idx in range(n_waves)]


def _join_wave(
    points_df: DataFrame, subspaces: Subspaces, wave: Wave, rows_per_tile: int
) -> DataFrame:
    """Find the links in the wave's cells and materialise them as `VERIFIED_SCHEMA` rows."""
    entries_df = points_df.select("node", "code").mapInArrow(
        lambda batches: subspaces.place(batches, wave), f"{ENTRY_SCHEMA}, code BINARY"
    )
    candidates_df = materialise(
        with_tiles(entries_df, CELL_KEYS, lit(1), rows_per_tile)
        .groupBy(*CELL_KEYS, *TILE_KEYS)
        .applyInArrow(lambda tile: subspaces.range_join(tile), TILED_SCHEMA)
    )
    return materialise(
        candidates_df.join(points_df.drop(*DIGEST_COLUMNS), "node")
        .groupBy(*CELL_KEYS, *TILE_KEYS)
        .applyInArrow(lambda tile: subspaces.verify(tile), VERIFIED_SCHEMA)
    )


@dataclass(frozen=True)
class Subspaces:
    """Arrow kernels for the similarity join. A code is a rotated vector quantized to int16."""

    threshold: float
    block_dims: int
    seed: int
    rotations: dict[int, np.ndarray] = field(default_factory=dict)

    def encode(self, batch: pa.Array) -> pa.Array:
        """Encode valid vectors as codes, zero-padding them to a whole number of blocks."""
        vectors = RaggedArray.of(batch)
        widths = -(-vectors.lengths // self.block_dims) * self.block_dims
        bounds = lengths_to_bounds(widths)
        codes = np.empty(widths.sum(), np.int16)
        for length in np.unique(vectors.lengths):
            rows = np.flatnonzero(vectors.lengths == length)
            width = widths[rows[0]]
            matrix = _pad_and_scale(RaggedArray.of(batch.take(rows)), width)
            rotated = (
                matrix
                @ self._rotation(width)
                / np.linalg.norm(matrix, axis=1, keepdims=True)
            )
            codes[concat_ranges(bounds[rows], widths[rows])] = np.rint(
                QUANTIZATION_SCALE * rotated
            ).ravel()
        return TextArray(codes.view(np.uint8), 2 * bounds).to_arrow()

    def budget(self, dims: int) -> float:
        """Return one block's share of the maximum squared distance between linked vectors' codes.

        Allows for rounding, which changes each coordinate of their difference by at most one.
        """
        radius = QUANTIZATION_SCALE * math.sqrt(2 - 2 * self.threshold) + math.sqrt(
            dims
        )
        return math.ceil(radius**2 * self.block_dims / dims)

    def place(
        self, batches: Iterable[pa.RecordBatch], wave: Wave
    ) -> Iterator[pa.RecordBatch]:
        """Assign points to grid cells, yielding entries only for the cells in this wave.

        In each block, a point gets a build entry in its home cell, and probe entries in that cell
        and every higher-numbered cell in range. An entry's code covers its block and the next one.
        """
        for batch in batches:
            widths = TextArray.of(batch["code"]).lengths
            for width in np.unique(widths):
                width_batch = batch.filter(widths == width)
                for offset in range(0, len(width_batch), POINT_BATCH_SIZE):
                    yield from self._entries(
                        width_batch.slice(offset, POINT_BATCH_SIZE), wave
                    )

    def range_join(self, tile: pa.Table) -> pa.Table:
        """Return the entries that have at least one candidate match within the tile."""
        has_candidate = np.zeros(len(tile), bool)
        for probe_idx, build_idx, _ in self._candidates(
            tile, _unpack_codes(tile["code"])
        ):
            has_candidate[probe_idx] = has_candidate[build_idx] = True
        return tile.drop_columns("code").filter(has_candidate)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify candidates, returning each linked entry's tile-local link count `n` and `root`.

        A pair can be a candidate in several blocks, but is only counted in the first.
        """
        codes = _unpack_codes(tile["code"])
        block = tile["block"][0].as_py()
        ids = tile["id"].to_numpy()
        raw_vectors = RaggedArray.of(tile["vector"])
        n_copies = tile["n"].to_numpy()
        vectors = _pad_and_scale(raw_vectors, codes.shape[1])
        lengths = raw_vectors.lengths
        squared_norms = (vectors**2).sum(axis=1)
        budget = self.budget(codes.shape[1])
        prev_block_pairs = [
            self._two_blocks(codes, prev_block) for prev_block in range(block)
        ]
        n_matches = np.zeros(len(tile), np.int64)
        roots = ids
        for probe_idx, build_idx, is_match in self._candidates(
            tile, self._two_blocks(codes, block)
        ):
            for block_pair in prev_block_pairs:
                if is_match.any():
                    is_match &= ~self._is_close(
                        block_pair[probe_idx], block_pair[build_idx], budget
                    )
            if not is_match.any():
                continue
            norms = np.sqrt(
                np.outer(squared_norms[probe_idx], squared_norms[build_idx])
            )
            is_match &= (
                vectors[probe_idx] @ vectors[build_idx].T / norms >= self.threshold
            )
            is_match &= lengths[probe_idx, None] == lengths[build_idx]
            n_matches[probe_idx] += is_match @ n_copies[build_idx]
            n_matches[build_idx] += n_copies[probe_idx] @ is_match
            match_rows, match_cols = np.nonzero(is_match)
            roots = min_component_ids(
                roots, probe_idx[match_rows], build_idx[match_cols]
            )
        columns = {"node": tile["node"], "id": ids, "root": roots, "n": n_matches}
        return pa.table(columns).filter(n_matches > 0)

    def _rotation(self, dims: int) -> np.ndarray:
        if dims not in self.rotations:
            gaussian_matrix = np.random.default_rng(self.seed).normal(size=(dims, dims))
            self.rotations[dims] = np.linalg.qr(gaussian_matrix)[0]
        return self.rotations[dims]

    def _entries(self, points: pa.RecordBatch, wave: Wave) -> Iterator[pa.RecordBatch]:
        codes = _unpack_codes(points["code"])
        dims = codes.shape[1]
        n_blocks = dims // self.block_dims
        for block in range(n_blocks):
            if not (wave_cells := wave.cells(block, n_blocks)):
                continue
            block_pair = self._two_blocks(codes, block)
            block_codes = block_pair[:, : self.block_dims]
            home_cells, probe_idx, cells = self._cells_in_range(
                block_codes, dims, wave.depth, wave_cells
            )
            if not len(probe_idx):
                continue
            build_idx = np.flatnonzero(
                (home_cells >= wave_cells.start) & (home_cells < wave_cells.stop)
            )
            rows = np.append(build_idx, probe_idx)
            cells = np.append(home_cells[build_idx], cells)
            packed = np.ascontiguousarray(block_pair[rows], np.int16).view(np.uint8)
            bounds = np.arange(len(rows) + 1) * packed.shape[1]
            yield pa.record_batch(
                {
                    "dims": np.full(len(rows), dims, np.int32),
                    "block": np.full(len(rows), block, np.int32),
                    "cell": cells,
                    "is_host": np.arange(len(rows)) < len(build_idx),
                    "at_home": cells == home_cells[rows],
                    "node": points["node"].take(rows),
                    "code": TextArray(packed.ravel(), bounds).to_arrow(),
                }
            )

    def _cells_in_range(
        self, block_codes: np.ndarray, dims: int, depth: int, wave_cells: range
    ) -> tuple[np.ndarray, ...]:
        """Return each point's home cell, and the point indices and cells of the pairs to probe.

        A point probes the cells of `wave_cells` that are in range and not before its home cell.
        The grid has `2**depth` cells, which are equally likely for a random direction.
        """
        distribution = NormalDist(0, QUANTIZATION_SCALE / math.sqrt(dims))
        rows = np.arange(len(block_codes))
        home_cells = np.zeros_like(rows)
        cells = np.zeros_like(rows)
        sq_dists = np.zeros(len(block_codes))
        stride = 2**depth
        for axis, values in enumerate(block_codes.T):
            n_bins = 2 ** len(range(axis, depth, self.block_dims))
            bin_edges = np.array(
                [distribution.inv_cdf(k / n_bins) for k in range(1, n_bins)]
            )
            coords = values[rows, None]
            nearest = np.clip(
                coords, np.append(-np.inf, bin_edges), np.append(bin_edges, np.inf)
            )
            subcell_sq_dists = sq_dists[:, None] + (coords - nearest) ** 2
            subcells = cells[:, None] * n_bins + np.arange(n_bins)
            stride = stride // n_bins
            in_wave = (subcells >= wave_cells[0] // stride) & (
                subcells <= wave_cells[-1] // stride
            )
            in_range_idx = np.nonzero(
                in_wave & (subcell_sq_dists <= self.budget(dims) + 1)
            )
            rows = rows[in_range_idx[0]]
            cells = subcells[in_range_idx]
            sq_dists = subcell_sq_dists[in_range_idx]
            home_cells = home_cells * n_bins + np.searchsorted(bin_edges, values)
        should_probe = cells >= home_cells[rows]
        return home_cells, rows[should_probe], cells[should_probe]

    def _candidates(
        self, tile: pa.Table, block_pair: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of probe and build indices with a mask of their candidate pairs."""
        is_build, in_home_cell, nodes = (
            tile[name].to_numpy() for name in ("is_host", "at_home", "node")
        )
        all_build_idx = np.flatnonzero(is_build)
        all_probe_idx = np.flatnonzero(~is_build)
        budget = self.budget(tile["dims"][0].as_py())
        block_codes = block_pair[:, : self.block_dims]
        left, right = _distance_factors(block_codes, block_codes[all_build_idx])
        batch_size = max(1, DISTANCE_BATCH_SIZE // max(1, len(all_build_idx)))
        for offset in range(0, len(all_probe_idx), batch_size):
            probe_idx = all_probe_idx[offset : offset + batch_size]
            probe_idx, build_idx, _ = _drop_unmarked(
                probe_idx, all_build_idx, left[probe_idx] @ right <= budget
            )
            # Points in the same cell probe each other, so deduplicate those pairs by node order.
            dedup_mask = ~in_home_cell[probe_idx, None] | (
                nodes[probe_idx, None] < nodes[build_idx]
            )
            is_candidate = dedup_mask & self._is_close(
                block_pair[probe_idx], block_pair[build_idx], budget
            )
            if is_candidate.any():
                yield _drop_unmarked(probe_idx, build_idx, is_candidate)

    def _is_close(
        self, probe_codes: np.ndarray, build_codes: np.ndarray, budget: float
    ) -> np.ndarray:
        first_block = slice(self.block_dims)
        block_sq_dists = np.matmul(
            *_distance_factors(probe_codes[:, first_block], build_codes[:, first_block])
        )
        return (block_sq_dists <= budget) & (
            np.matmul(*_distance_factors(probe_codes, build_codes)) <= 2 * budget
        )

    def _two_blocks(self, codes: np.ndarray, block: int) -> np.ndarray:
        columns = block * self.block_dims + np.arange(2 * self.block_dims)
        return codes.take(columns, axis=1, mode="wrap")


def _unpack_codes(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return (
        TextArray.of(combined)
        .values.view(np.int16)
        .reshape(len(combined), -1)
        .astype(np.float32)
    )


def _pad_and_scale(vectors: RaggedArray, width: int) -> np.ndarray:
    """Return zero-padded float64 rows, scaled by powers of two so squaring is numerically safe."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _distance_factors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product is the pairwise squared distances of left and right rows."""
    return (
        np.column_stack(
            [-2 * left, (left**2).sum(axis=1), np.ones(len(left), left.dtype)]
        ),
        np.column_stack(
            [right, np.ones(len(right), right.dtype), (right**2).sum(axis=1)]
        ).T,
    )


def _drop_unmarked(
    probe_idx: np.ndarray, build_idx: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop the all-false rows and columns of `mask`, along with their probe and build indices."""
    rows, columns = mask.any(axis=1), mask.any(axis=0)
    return probe_idx[rows], build_idx[columns], mask[rows][:, columns]
