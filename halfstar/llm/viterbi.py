"""Batched Viterbi decoding, with long lattices split into chunks that are decoded in parallel.

A chunk depends on the preceding text only through its input frontier: the states of the surviving
paths and their costs relative to the best. Each chunk's first forward pass starts from a guessed
frontier. Paths converge quickly regardless of their initial state (Maleki et al., 2014), so this
usually yields the correct frontier for the next chunk. Passes repeat until every chunk's input
matches its predecessor's output, at which point the result is identical to sequential decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import run_start_mask, concat_ranges

# Maximum bit width of a state. State 0 is both the initial and the final state of a lattice.
STATE_BITS = 48

CHUNKS_AT_ONCE, RUNS_AT_ONCE = 8192, 2**16

FRONTIER_DTYPE = np.dtype([("state", np.int64), ("cost", np.float64)])
INITIAL_FRONTIER = np.zeros(1, FRONTIER_DTYPE).tobytes()

# Maps (states, symbols) to (costs, next states). Costs must sum without rounding error.
TransitionFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Arcs:
    """Candidate decodings for each kind of run. Arcs for kind `k` start at index `bounds[k]`.

    Each arc has its own cost and emits its symbol to the language model `abs(count)` times.
    """

    bounds: np.ndarray
    points: np.ndarray
    counts: np.ndarray
    costs: np.ndarray
    symbols: np.ndarray


class _Chunks(NamedTuple):
    starts: np.ndarray
    sizes: np.ndarray
    is_last: np.ndarray

    def take(self, selection: np.ndarray) -> _Chunks:
        return _Chunks(*(column[selection] for column in self))

    def batches(self) -> list[np.ndarray]:
        """Group the indices of similarly sized chunks into batches that fit in memory."""
        order = np.argsort(self.sizes, kind="stable")
        batch_ids = (
            np.arange(len(order)) // CHUNKS_AT_ONCE
            + self.sizes[order].cumsum() // RUNS_AT_ONCE
        )
        return np.split(order, np.flatnonzero(run_start_mask(batch_ids)))[1:]


class _BeamStep(NamedTuple):
    """Surviving paths sorted by chunk and state, each with its last arc and a backpointer."""

    chunks: np.ndarray
    states: np.ndarray
    costs: np.ndarray
    arcs: np.ndarray
    sources: np.ndarray


class _ChunkResult(NamedTuple):
    """A chunk's output frontier, and each path's starting index in the input frontier."""

    frontier: bytes
    origins: np.ndarray


@dataclass(frozen=True)
class Decoder:
    """A Viterbi decoder with beam pruning.

    `kinds` holds the kind of each run. Paths costing more than `beam` above the best are pruned.
    """

    kinds: np.ndarray
    arcs: Arcs
    read: TransitionFn
    beam: float

    def best_arcs(
        self, starts: np.ndarray, sizes: np.ndarray, runs_per_chunk: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `(run indices, arc indices)` along the minimum-cost path of each lattice."""
        n_chunks = -(-sizes // runs_per_chunk)
        offsets = runs_per_chunk * concat_ranges(0, n_chunks)
        remaining = np.repeat(sizes, n_chunks) - offsets
        chunk_starts = np.repeat(starts, n_chunks) + offsets
        chunks = _Chunks(
            chunk_starts,
            np.minimum(remaining, runs_per_chunk),
            remaining <= runs_per_chunk,
        )

        frontiers = np.array([INITIAL_FRONTIER] * len(remaining), object)
        exit_indices = np.zeros_like(remaining)
        is_multi_chunk = np.repeat(n_chunks > 1, n_chunks)
        frontiers[is_multi_chunk], exit_indices[is_multi_chunk] = self._join(
            chunks.take(is_multi_chunk)
        )
        for batch in chunks.batches():
            yield from self._trace(
                chunks.take(batch), frontiers[batch], exit_indices[batch]
            )

    def _join(self, chunks: _Chunks) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's converged input frontier and best-path index in its output frontier.

        Forward passes are cached by content, so periodic text, whose paths may never converge,
        needs only a few of them.
        """
        is_last = chunks.is_last.tolist()
        contents = [
            self.kinds[start : start + size].tobytes()
            for start, size in zip(chunks.starts, chunks.sizes)
        ]
        frontiers = np.array([INITIAL_FRONTIER] * len(is_last), object)
        cache: dict[tuple, _ChunkResult] = {}

        def cache_key(chunk: int) -> tuple:
            return contents[chunk], is_last[chunk], frontiers[chunk]

        def propagate_frontier(chunk: int, result: _ChunkResult) -> bool:
            changed = not is_last[chunk] and frontiers[chunk + 1] != result.frontier
            if changed:
                frontiers[chunk + 1] = result.frontier
            return changed

        pending = range(len(is_last))
        while pending:
            unique_chunks = np.array(
                list({cache_key(chunk): chunk for chunk in pending}.values())
            )
            for batch in map(unique_chunks.take, chunks.take(unique_chunks).batches()):
                batch_results = self._cross(chunks.take(batch), frontiers[batch])
                cache.update(
                    (cache_key(batch[i]), result) for i, result in batch_results
                )
            results = [(chunk, cache[cache_key(chunk)]) for chunk in sorted(pending)]
            updated_chunks, pending = [
                entry[0] + 1 for entry in results if propagate_frontier(*entry)
            ], set()
            for chunk in updated_chunks:
                while cache_key(chunk) in cache and propagate_frontier(
                    chunk, cache[cache_key(chunk)]
                ):
                    chunk += 1
                if cache_key(chunk) not in cache:
                    pending.add(chunk)

        exit_indices = np.zeros(len(is_last), np.int64)
        for chunk in np.flatnonzero(~chunks.is_last)[::-1]:
            exit_indices[chunk] = cache[cache_key(chunk + 1)].origins[
                exit_indices[chunk + 1]
            ]
        return frontiers, exit_indices

    def _cross(
        self, chunks: _Chunks, frontiers: Sequence[bytes]
    ) -> Iterator[tuple[int, _ChunkResult]]:
        origins = concat_ranges(0, _frontier_sizes(frontiers))
        for n_steps, step in enumerate(self._steps(chunks, frontiers), 1):
            origins = origins[step.sources]
            finished = np.flatnonzero(chunks.sizes == n_steps)
            for chunk, *bounds in zip(
                finished, *np.searchsorted(step.chunks, [finished, finished + 1])
            ):
                path_slice = slice(*bounds)
                frontier = np.empty(path_slice.stop - path_slice.start, FRONTIER_DTYPE)
                frontier["state"], frontier["cost"] = (
                    step.states[path_slice],
                    step.costs[path_slice],
                )
                yield chunk, _ChunkResult(frontier.tobytes(), origins[path_slice])

    def _trace(
        self, chunks: _Chunks, frontiers: Sequence[bytes], exit_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        history = []
        for n_steps, step in enumerate(self._steps(chunks, frontiers), 1):
            finished = np.flatnonzero(chunks.sizes == n_steps)
            final_paths = (
                np.searchsorted(step.chunks, finished) + exit_indices[finished]
            )
            history.append(
                (
                    finished,
                    final_paths,
                    step.arcs.astype(np.int32),
                    step.sources.astype(np.int32),
                )
            )
        active_chunks = paths = np.empty(0, np.intp)
        for offset, (finished, final_paths, arcs, backpointers) in reversed(
            list(enumerate(history))
        ):
            active_chunks = np.append(active_chunks, finished)
            paths = np.append(paths, final_paths)
            yield chunks.starts[active_chunks] + offset, arcs[paths]
            paths = backpointers[paths]

    def _steps(
        self, chunks: _Chunks, frontiers: Sequence[bytes]
    ) -> Iterator[_BeamStep]:
        arcs = self.arcs
        n_arcs = np.diff(self.arcs.bounds)
        initial = np.frombuffer(b"".join(frontiers), FRONTIER_DTYPE)
        chunk_ids = np.repeat(np.arange(len(frontiers)), _frontier_sizes(frontiers))
        states, costs = initial["state"], initial["cost"]
        for offset in range(chunks.sizes.max()):
            active_paths = np.flatnonzero(chunks.sizes[chunk_ids] > offset)
            kinds = self.kinds[chunks.starts[chunk_ids[active_paths]] + offset]
            backpointers = np.repeat(active_paths, n_arcs[kinds])
            arc_ids = concat_ranges(arcs.bounds[kinds], n_arcs[kinds])
            chunk_ids = chunk_ids[backpointers]
            states = states[backpointers]
            costs = costs[backpointers] + arcs.costs[arc_ids]

            # Every path emits symbol 0 at the end of a lattice, so all merge into one final state.
            is_final = (chunks.is_last & (chunks.sizes == offset + 1))[chunk_ids]
            n_emissions = abs(arcs.counts[arc_ids])
            symbols = arcs.symbols[arc_ids]
            for mask, emitted in (
                (n_emissions > 0, symbols),
                (n_emissions > 1, symbols),
                (is_final, 0 * symbols),
            ):
                if len(indices := np.flatnonzero(mask)):
                    transition_costs, states[indices] = self.read(
                        states[indices], emitted[indices]
                    )
                    costs[indices] += transition_costs

            costs -= _group_min(chunk_ids, costs)
            survivors = _min_cost_per_key(
                chunk_ids << STATE_BITS | states, costs, self.beam
            )
            chunk_ids = chunk_ids[survivors]
            states = states[survivors]
            costs = costs[survivors]
            yield _BeamStep(
                chunk_ids, states, costs, arc_ids[survivors], backpointers[survivors]
            )


def _frontier_sizes(frontiers: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, frontiers), np.intp) // FRONTIER_DTYPE.itemsize


def _group_min(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each value, the minimum within its contiguous run of equal `groups`."""
    is_group_start = run_start_mask(groups)
    return np.minimum.reduceat(values, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]


def _min_cost_per_key(
    keys: np.ndarray, costs: np.ndarray, max_cost: float
) -> np.ndarray:
    """Return the index of each key's first minimum-cost path within `max_cost`, sorted by key."""
    paths = np.flatnonzero(costs <= max_cost)
    paths = paths[np.argsort(keys[paths], kind="stable")]
    paths = paths[costs[paths] == _group_min(keys[paths], costs[paths])]
    return paths[run_start_mask(keys[paths])]
