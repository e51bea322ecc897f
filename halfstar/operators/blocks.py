"""A sparse user-movie matrix, partitioned by user into blocks for linear algebra in NumPy.

Iterative models keep one short vector per movie in a DataFrame. In each pass a block receives only
the vectors of its own movies, runs the per-user computation locally, and returns one partial vector
per movie for Spark to sum. As a result, the ratings are shuffled once rather than in every pass, a
hot movie is spread over all blocks, and no vector table is collected to the driver. A user
contributes one cell per distinct movie to a block, regardless of their number of ratings.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from halfstar.functions.vectors import vector_sum
from halfstar.session import small_tasks

CELLS_PER_BLOCK = 1_000_000
PRODUCTS_PER_STRIPE = 4_000_000

PACKED_SCHEMA = (
    "block INT, movie_ids ARRAY<BIGINT>, user_ids BINARY, starts BINARY, films BINARY, "
    "values BINARY, n_products BIGINT"
)


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


@dataclass(frozen=True)
class Block:
    """The cells of a subset of users in a CSR-like layout, sorted by user and then by movie.

    `starts` holds the offset of each user's first cell, `films` holds each cell's index into
    `movie_ids`, and `values` has one row per value column.
    """

    user_ids: np.ndarray
    movie_ids: np.ndarray
    starts: np.ndarray
    films: np.ndarray
    values: np.ndarray

    @property
    def cells_per_user(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.films))

    @property
    def products_per_user(self) -> np.ndarray:
        return self.cells_per_user * (self.cells_per_user - 1) // 2

    def of_users(self, user_mask: np.ndarray) -> Block:
        """Return a block containing only the users selected by `user_mask` and their movies."""
        counts = self.cells_per_user[user_mask]
        cell_mask = self.to_cells(user_mask)
        used, movie_idx = np.unique(self.films[cell_mask], return_inverse=True)
        user_ids = self.user_ids[user_mask]
        starts = np.cumsum(counts) - counts
        return Block(
            user_ids, self.movie_ids[used], starts, movie_idx, self.values[:, cell_mask]
        )

    def to_cells(self, per_user: np.ndarray) -> np.ndarray:
        """Repeat each user's value for each of their cells."""
        return np.repeat(per_user, self.cells_per_user, axis=-1)

    def sum_by_user(self, per_cell: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_cell, self.starts)

    def sum_by_movie(self, per_cell: np.ndarray) -> np.ndarray:
        return np.bincount(self.films, per_cell, len(self.movie_ids))


# Kernels take a block and a matrix with one row per movie in that block.
Kernel = Callable[[Block, np.ndarray], np.ndarray]
RowKernel = Callable[[Block, np.ndarray], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class UserBlocks:
    """Serialised blocks, one per row. Input `(movie_id, vector)` tables must cover every movie."""

    packed: DataFrame
    n_tasks: int
    n_cells: int

    def per_movie(
        self, kernel: Kernel, width: int, vectors: DataFrame | None = None
    ) -> DataFrame:
        """Sum the kernel's `width` values per movie across blocks into `(movie_id, vector)`."""

        def apply_kernel(block: Block, matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
            movie_vectors = to_lists(kernel(block, matrix))
            yield pa.record_batch(
                {"movie_id": block.movie_ids, "vector": movie_vectors}
            )

        partial_sums = self.flat_map(
            apply_kernel, "movie_id BIGINT, vector ARRAY<DOUBLE>", vectors
        )
        return partial_sums.groupBy("movie_id").agg(
            vector_sum("vector", width).alias("vector")
        )

    def per_user(self, kernel: Kernel, vectors: DataFrame) -> DataFrame:
        """Return the kernel's output for each user as `(user_id, vector)`."""

        def apply_kernel(block: Block, matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
            user_vectors = to_lists(kernel(block, matrix))
            yield pa.record_batch({"user_id": block.user_ids, "vector": user_vectors})

        return self.flat_map(
            apply_kernel, "user_id BIGINT, vector ARRAY<DOUBLE>", vectors
        )

    def flat_map(
        self, kernel: RowKernel, schema: str, vectors: DataFrame | None = None
    ) -> DataFrame:
        """Return the kernel's rows for each block. Without `vectors`, it gets an empty matrix."""

        def apply_without_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                _deserialize_block(batch, row)
                for batch in batches
                for row in range(len(batch))
            ):
                yield from kernel(block, np.empty((len(block.movie_ids), 0)))

        def apply_with_vectors(packed: pa.Table, block_vectors: pa.Table) -> pa.Table:
            matrix = to_matrix(block_vectors.sort_by("movie_id")["vector"])
            return pa.Table.from_batches(kernel(_deserialize_block(packed, 0), matrix))

        if vectors is None:
            return self.packed.mapInArrow(apply_without_vectors, schema)
        grouped = (
            self.packed.selectExpr(
                "block AS receiver", "explode(movie_ids) AS movie_id"
            )
            .join(vectors.select("movie_id", "vector"), "movie_id")
            .repartitionById(self.n_tasks, "receiver")
            .groupBy("receiver")
        )
        return (
            self.packed.groupBy("block")
            .cogroup(grouped)
            .applyInArrow(apply_with_vectors, schema)
        )

    def movie_products(self) -> DataFrame:
        """Return the sparse strict upper triangle of `R.T @ R` as `(low, high, product, n_common)`.

        `R` holds the first value column. The multiplication is split into stripes of output rows,
        and each stripe pre-aggregates to one row per entry instead of one per user and entry.
        Stripes of regular users are computed in the block's own task. Only the cells of heavy
        users, who each exceed `PRODUCTS_PER_STRIPE`, are replicated to spread the work over tasks.
        """
        max_products = PRODUCTS_PER_STRIPE
        schema = "low BIGINT, high BIGINT, product DOUBLE, n_common BIGINT"

        def compute_regular_stripes(
            block: Block, _: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            regular = block.of_users(block.products_per_user <= max_products)
            n_stripes = math.ceil(regular.products_per_user.sum() / max_products)
            return (
                _compute_gram_stripe(regular, stripe, n_stripes)
                for stripe in range(n_stripes)
            )

        def compute_heavy_stripes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, kwargs in enumerate(
                    batch.select(["stripe", "n_stripes"]).to_pylist()
                ):
                    yield _compute_gram_stripe(_deserialize_block(batch, row), **kwargs)

        return (
            self.shared_stripes()
            .repartitionById(self.n_tasks, expr("int(block + stripe)"))
            .mapInArrow(compute_heavy_stripes, schema)
            .union(self.flat_map(compute_regular_stripes, schema))
            .groupBy("low", "high")
            .agg(F.sum("product").alias("product"), F.sum("n_common").alias("n_common"))
        )

    def shared_stripes(self) -> DataFrame:
        """Extract each block's heavy users into a separate block, replicated once per stripe."""
        max_products = PRODUCTS_PER_STRIPE

        def extract_heavy_users(
            block: Block, _: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            heavy = block.of_users(block.products_per_user > max_products)
            if len(heavy.user_ids):
                yield from _serialize_block(
                    int(heavy.user_ids[0]) % 2**30, heavy
                ).to_batches()

        return (
            self.flat_map(extract_heavy_users, PACKED_SCHEMA)
            .withColumn("n_stripes", ceil(col("n_products") / max_products))
            .withColumn("stripe", explode(sequence(lit(0), col("n_stripes") - 1)))
        )

    @contextmanager
    def cached(self) -> Iterator[UserBlocks]:
        """Persist the blocks on the executors for multiple passes. Lost blocks are recomputed."""
        with small_tasks(self.packed.sparkSession, self.n_cells):
            self.packed.persist()
            try:
                yield self
            finally:
                self.packed.unpersist()


def build_user_blocks(
    cells: DataFrame, values: Sequence[str], n_cells: int
) -> UserBlocks:
    """Hash-partition `cells` by user into blocks, one per task. `n_cells` may be an estimate."""
    spark = cells.sparkSession
    min_blocks = max(1, math.ceil(n_cells / CELLS_PER_BLOCK))
    n_blocks = max(spark.sparkContext.defaultParallelism, min_blocks)
    block = pmod(xxhash64("user_id"), lit(n_blocks)).cast("int").alias("block")
    packed = (
        cells.select(
            block, "user_id", "movie_id", *(col(name).cast("double") for name in values)
        )
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(_pack_cells, PACKED_SCHEMA)
        .repartitionById(n_blocks, "block")
        .sortWithinPartitions("block")
    )
    return UserBlocks(packed, n_blocks, n_cells)


def map_vectors(
    rows: DataFrame,
    function: Callable[[np.ndarray], np.ndarray],
    column: str = "vector",
) -> DataFrame:
    """Transform an array column by passing each Arrow batch of it to `function` as a matrix."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mapped = to_lists(function(to_matrix(batch[column])))
            yield batch.set_column(batch.schema.get_field_index(column), column, mapped)

    return rows.mapInArrow(transform_batches, rows.schema.toNullable())


def inner_products(rows: DataFrame, width: int, column: str = "vector") -> np.ndarray:
    """Return the Gram matrix `M.T @ M`, where the rows of `M` are the arrays in `column`."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            matrix = to_matrix(batch[column])
            total += matrix.T @ matrix
        yield pa.record_batch({"slot": np.arange(total.size), "value": total.ravel()})

    partial_sums = rows.select(column).mapInArrow(
        compute_partial_gram, "slot BIGINT, value DOUBLE"
    )
    sums = partial_sums.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return gram.reshape(width, width)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to Arrow lists."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float64, copy=False).ravel()
    )


def _pack_cells(cells: pa.Table) -> pa.Table:
    block_ids, users, movies, *values = (column.to_numpy() for column in cells.columns)
    user_ids, user_idx, counts = np.unique(
        users, return_inverse=True, return_counts=True
    )
    movie_ids, movie_idx = np.unique(movies, return_inverse=True)
    order = np.argsort(user_idx * len(movie_ids) + movie_idx)
    starts = np.cumsum(counts) - counts
    data = np.stack([value[order] for value in values])
    return _serialize_block(
        block_ids[0], Block(user_ids, movie_ids, starts, movie_idx[order], data)
    )


def _serialize_block(number: int, block: Block) -> pa.Table:
    return pa.table(
        {
            "block": np.array([number], np.int32),
            "movie_ids": pa.array([block.movie_ids], pa.list_(pa.int64())),
            "user_ids": [block.user_ids.astype(np.int64).tobytes()],
            "starts": [block.starts.astype(np.int32).tobytes()],
            "films": [block.films.astype(np.int32).tobytes()],
            "values": [block.values.tobytes()],
            "n_products": [int(block.products_per_user.sum())],
        }
    )


def _deserialize_block(packed: pa.Table | pa.RecordBatch, row: int) -> Block:
    def read_array(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(packed[name][row].as_py(), dtype)

    movie_idx = read_array("films", np.int32).astype(np.intp)
    return Block(
        user_ids=read_array("user_ids", np.int64),
        movie_ids=packed["movie_ids"][row].values.to_numpy(),
        starts=read_array("starts", np.int32).astype(np.intp),
        films=movie_idx,
        values=read_array("values", np.float64).reshape(-1, len(movie_idx)),
    )


def _compute_gram_stripe(block: Block, stripe: int, n_stripes: int) -> pa.RecordBatch:
    """Compute a block's partial sums for every `n_stripes`-th Gram row, above the diagonal."""
    values = block.values[0]
    n_movies = len(block.movie_ids)
    left = np.flatnonzero(block.films % n_stripes == stripe)
    n_pairs = block.to_cells(block.starts + block.cells_per_user)[left] - left - 1
    pair_offsets = np.cumsum(n_pairs) - n_pairs
    right = np.arange(n_pairs.sum()) + np.repeat(left + 1 - pair_offsets, n_pairs)
    pair_keys, pair_idx = np.unique(
        np.repeat(block.films[left], n_pairs) * n_movies + block.films[right],
        return_inverse=True,
    )
    products = np.repeat(values[left], n_pairs) * values[right]
    return pa.record_batch(
        {
            "low": block.movie_ids[pair_keys // n_movies],
            "high": block.movie_ids[pair_keys % n_movies],
            "product": np.bincount(pair_idx, products).astype(np.float64),
            "n_common": np.bincount(pair_idx),
        }
    )
