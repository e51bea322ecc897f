"""A sparse tensor with any number of axes, partitioned into blocks for linear algebra in NumPy.

This generalises `blocks` from matrices to tensors: the cells are shuffled once, and each block
receives only the vectors of its own keys and returns partial sums for Spark to aggregate. With a
time axis the number of cells per user is unbounded, so cells are range-partitioned into evenly
sized blocks and a user may span several.

The first axis has by far the highest cardinality, so its vectors are never shuffled. A block holds
all cells of its first-axis keys, except for the two boundary keys, and recomputes their vectors on
demand.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from halfstar.functions.vectors import vector_sum
from halfstar.operators.blocks import (
    CELLS_PER_BLOCK,
    register_module_by_value,
    to_lists,
    to_matrix,
)
from halfstar.session import get_shuffle_partitions, small_tasks
from halfstar.storage.scratch import materialise

register_module_by_value(__name__)

PACKED_SCHEMA = "block INT, keys ARRAY<ARRAY<BIGINT>>, places BINARY, values BINARY"

# Kernels take a sum-by-key function, the cells' per-factor products, and the cell values.
Kernel = Callable[[Callable, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Block:
    keys: list[np.ndarray]
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Table) -> _Block:
        keys = [axis_keys.values.to_numpy() for axis_keys in packed["keys"][0].values]
        indices = np.frombuffer(packed["places"][0].as_py(), np.int32).reshape(
            len(keys), -1
        )
        values = np.frombuffer(packed["values"][0].as_py()).reshape(
            -1, indices.shape[1]
        )
        return cls(keys, indices.astype(np.intp), values)

    @property
    def edges(self) -> np.ndarray:
        """Indices of the first-axis boundary keys, which may also have cells in other blocks."""
        return np.unique([0, len(self.keys[0]) - 1])

    def at_edges(self) -> _Block:
        mask = np.isin(self.places[0], self.edges)
        indices = self.places[:, mask]
        indices[0] = indices[0] > 0
        return _Block(
            [self.keys[0][self.edges], *self.keys[1:]], indices, self.values[:, mask]
        )

    def sums(self, axis: int, factors: Iterable[tuple], kernel: Kernel) -> np.ndarray:
        products = 1
        for other_axis, vectors in factors:
            products = products * vectors.T.take(self.places[other_axis], axis=1)
        return kernel(partial(np.bincount, self.places[axis]), products, self.values)


@dataclass(frozen=True)
class FirstAxisAggregation:
    """The inputs (`sent`) and function (`compute`) that produce a block's full first-axis sums."""

    sent: list[tuple[str, DataFrame]]
    compute: Callable[[_Block, Sequence[np.ndarray]], np.ndarray]
    of_edges: DataFrame


@dataclass(frozen=True)
class Cube:
    """A tensor with one row per block, holding distinct keys per axis and cell indices into them.

    `factors` maps axes after the first to `(key, vector)` DataFrames that cover all their keys.
    A cell's product is the element-wise product of its vectors.
    """

    packed: DataFrame
    n_tasks: int

    def first_sums(
        self, factors: Mapping[int, DataFrame], kernel: Kernel, width: int
    ) -> FirstAxisAggregation:
        """Prepare `width` kernel sums per first-axis key, materialising only the boundary keys."""
        axes = list(factors)

        def sum_boundaries(block: _Block, matrices: Sequence[np.ndarray]) -> tuple:
            block = block.at_edges()
            return block.keys[0], block.sums(0, zip(axes, matrices), kernel)

        def compute_sums(block: _Block, matrices: Sequence[np.ndarray]) -> np.ndarray:
            sums = block.sums(0, zip(axes, matrices), kernel)
            sums[block.edges] = matrices[len(axes)]
            return sums

        totals = materialise(
            _sum_vectors_by_key(
                self._map(sum_boundaries, _build_vector_requests(factors)), width
            )
        )
        boundary_keys = "array_distinct(array(keys[0][0], element_at(keys[0], -1)))"
        return FirstAxisAggregation(
            [*_build_vector_requests(factors), (boundary_keys, totals)],
            compute_sums,
            totals,
        )

    def per_first_key(self, first_axis: FirstAxisAggregation) -> DataFrame:
        """Return the sums for every first-axis key as `(key, vector)`."""
        compute_sums = first_axis.compute

        def sum_interior(block: _Block, matrices: Sequence[np.ndarray]) -> tuple:
            return block.keys[0][1:-1], compute_sums(block, matrices)[1:-1]

        return self._map(sum_interior, first_axis.sent).union(first_axis.of_edges)

    def per_key(
        self,
        axis: int,
        factors: Mapping[int, DataFrame],
        kernel: Kernel,
        width: int,
        first_axis: FirstAxisAggregation,
        solve: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Return `(key, vector)` for each key of an axis other than the first.

        Each vector holds the kernel's `width` values followed by the total penalty of the key's
        cells. `solve` maps the first-axis sums to a vector and a per-cell penalty for each key.
        """
        axes = list(factors)
        compute_sums = first_axis.compute

        def sum_block(block: _Block, matrices: Sequence[np.ndarray]) -> tuple:
            vectors, penalties = solve(compute_sums(block, matrices[len(axes) :]))
            sums = block.sums(axis, [(0, vectors), *zip(axes, matrices)], kernel)
            penalty_sums = np.bincount(block.places[axis], penalties[block.places[0]])
            return block.keys[axis], np.column_stack([sums, penalty_sums])

        return _sum_vectors_by_key(
            self._map(sum_block, [*_build_vector_requests(factors), *first_axis.sent]),
            width + 1,
        )

    def _map(
        self, function: Callable, requests: Sequence[tuple[str, DataFrame]]
    ) -> DataFrame:
        """Apply `function` to each block and return its output as `(key, vector)`.

        The function receives one matrix per request, a `(keys expression, vector table)` pair.
        """
        slots = range(len(requests))

        def apply_to_block(packed: pa.Table, vectors: pa.Table) -> pa.Table:
            vectors = vectors.sort_by("key")
            row_slots = vectors["slot"].to_numpy()
            matrices = [
                to_matrix(vectors["vector"].filter(row_slots == slot)) for slot in slots
            ]
            keys, sums = function(_Block.unpack(packed), matrices)
            return pa.table({"key": keys, "vector": to_lists(sums)})

        stack_args = (f"{slot}, {keys}" for slot, (keys, _) in enumerate(requests))
        stack_expr = (
            f"stack({len(requests)}, {', '.join(stack_args)}) AS (slot, wanted)"
        )
        requested_keys = self.packed.selectExpr("block AS receiver", stack_expr)
        requested_keys = requested_keys.selectExpr(
            "receiver", "slot", "explode(wanted) AS key"
        )
        dfs = (
            requests[slot][1].selectExpr(f"{slot} AS slot", "key", "vector")
            for slot in slots
        )
        block_vectors = requested_keys.join(
            reduce(DataFrame.union, dfs), ["slot", "key"]
        )
        return (
            self.packed.groupBy("block")
            .cogroup(
                block_vectors.repartitionById(self.n_tasks, "receiver").groupBy(
                    "receiver"
                )
            )
            .applyInArrow(apply_to_block, "key BIGINT, vector ARRAY<DOUBLE>")
        )


@contextmanager
def cached_cube(
    cells: DataFrame, axes: Sequence[str], values: Sequence[str], n_cells: int
) -> Iterator[Cube]:
    """Partition `cells` into blocks and persist them on the executors. Lost blocks are recomputed.

    `axes` names integer columns and `values` names double columns. `n_cells` may be an estimate.
    """

    def pack_block(block: pa.Table) -> pa.Table:
        keys, indices = zip(
            *(np.unique(block[axis], return_inverse=True) for axis in axes)
        )
        return pa.table(
            {
                "block": block["block"][:1],
                "keys": [[axis_keys.astype(np.int64) for axis_keys in keys]],
                "places": [np.array(indices, np.int32).tobytes()],
                "values": [np.stack([block[name] for name in values]).tobytes()],
            }
        )

    spark = cells.sparkSession
    n_blocks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_cells / CELLS_PER_BLOCK)
    )
    n_tasks = min(
        n_blocks,
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )
    packed = (
        cells.repartitionByRange(n_blocks, *axes)
        .select(spark_partition_id().alias("block"), *axes, *values)
        .mapInArrow(partial(_apply_to_partition_table, pack_block), PACKED_SCHEMA)
        .repartitionById(n_tasks, "block")
        .sortWithinPartitions("block")
    )
    with small_tasks(spark, n_cells):
        try:
            yield Cube(packed.persist(), n_tasks)
        finally:
            packed.unpersist()


def _build_vector_requests(
    factors: Mapping[int, DataFrame],
) -> list[tuple[str, DataFrame]]:
    return [(f"keys[{axis}]", vectors) for axis, vectors in factors.items()]


def _sum_vectors_by_key(df: DataFrame, width: int) -> DataFrame:
    return df.groupBy("key").agg(vector_sum("vector", width).alias("vector"))


def _apply_to_partition_table(
    function: Callable[[pa.Table], pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        yield from function(pa.Table.from_batches(batch_list)).to_batches()
