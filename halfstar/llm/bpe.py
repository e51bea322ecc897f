"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

The distinct pieces in a batch are bucketed by length into padded matrices. Each iteration merges
the leftmost lowest-ranked pair in every row, shrinks the matrix by one column and removes finished
rows. Only the two pairs adjacent to each merge need a new hash table lookup.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from halfstar.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    TextArray,
    lengths_to_bounds,
    take_unchecked,
)
from halfstar.llm.batches import (
    CACHED_SLICE_SIZE,
    apply_kernel,
    slice_by_size,
    sanitize_text,
)
from halfstar.llm.piece_cache import PieceCache
from halfstar.llm.pieces import piece_bounds

MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
ENCODE_BATCH_BYTES = 2**23
PAD = -1

# Limit the cells per matrix so that it stays in the CPU cache across all merge iterations.
CELLS_AT_ONCE = 2**17


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return Path(directory, name)


class PairRanks:
    """A hash table mapping token id pairs to merge ranks, with vectorized lookups.

    Two ids, or a rank and an id, are packed into one integer of dtype `kind`, using `half` bits
    each. The largest such value, `none`, is both the padding id and the rank of unmergeable pairs.
    """

    def __init__(
        self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray, vocab_size: int
    ) -> None:
        fits_uint16 = max(vocab_size, ranks.max(initial=0) + 1) < 2**16
        self.kind, self.half = (np.uint32, 16) if fits_uint16 else (np.uint64, 32)
        self.none = 2**self.half - 1
        self.bits = (4 * len(ranks) + 1).bit_length()
        keys = left.astype(self.kind) << self.half | right.astype(self.kind)
        order = np.argsort(self._homes(keys), kind="stable")
        # Linear probing: in hash order, each key takes its home slot or the next free one.
        positions = np.arange(len(keys))
        slots = np.maximum.accumulate(self._homes(keys)[order] - positions) + positions
        capacity = max(2**self.bits, slots.max(initial=0) + 2)
        self.keys = np.zeros(capacity, self.kind)
        self.ranks = np.full(capacity, self.none, np.min_scalar_type(self.none))
        self.keys[slots], self.ranks[slots] = keys[order], ranks[order]

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair. Both arrays must have dtype `kind`."""
        keys = left << self.half | right
        slots = self._homes(keys)
        ranks = take_unchecked(self.ranks, slots)
        collisions = np.flatnonzero(
            (ranks != self.none) & (take_unchecked(self.keys, slots) != keys)
        )
        while len(collisions):
            next_slots = slots[collisions] = take_unchecked(slots, collisions) + 1
            probed_ranks = ranks[collisions] = take_unchecked(self.ranks, next_slots)
            is_mismatch = take_unchecked(self.keys, next_slots) != take_unchecked(
                keys, collisions
            )
            collisions = collisions.compress((probed_ranks != self.none) & is_mismatch)
        return ranks

    def cells(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Pack each pair's rank into the high bits and its left id into the low bits."""
        return self.lookup(left, right).astype(self.kind) << self.half | left

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        multiplier = self.kind(GOLDEN_RATIO_64 >> (64 - 2 * self.half))
        return (keys * multiplier >> (2 * self.half - self.bits)).astype(np.intp)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. `tokens` maps ids to bytes, and `merged` maps merge ranks to result ids.

    `byte_cells` holds `PairRanks.cells` for every byte pair, indexed as a little-endian integer.
    If `whole_pieces` is set, pieces that are already in the vocabulary skip merging.
    """

    tokens: pa.Array
    byte_cells: np.ndarray
    pairs: PairRanks
    merged: np.ndarray
    whole_pieces: bool

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a tiktoken file. Two tokens merge if they concatenate to a third, using its rank."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = [
            (token[:split], token[split:], rank)
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        ]
        return cls._of(ids, merges, whole_pieces=True)

    @classmethod
    def from_json(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level BPE file from the `tokenizers` library. Only listed pairs merge."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
        ):
            raise ValueError(
                f"{path} does not describe a plain byte-level BPE tokenizer"
            )
        char_to_byte = _build_byte_char_map()

        def to_bytes(token: str) -> bytes:
            return token.translate(char_to_byte).encode("latin-1")

        ids = {
            to_bytes(token): token_id for token, token_id in model.pop("vocab").items()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = ((*map(to_bytes, pair), rank) for rank, pair in enumerate(pairs))
        return cls._of(ids, merges, whole_pieces=model.get("ignore_merges", False))

    @classmethod
    def _of(
        cls,
        ids: Mapping[bytes, int],
        merges: Iterable[tuple[bytes, bytes, int]],
        whole_pieces: bool,
    ) -> Vocabulary:
        id_to_token = {token_id: token for token, token_id in ids.items()}
        tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        id_merges = ((ids[a], ids[b], ids[a + b], rank) for a, b, rank in merges)
        left_ids, right_ids, result_ids, ranks = np.fromiter(id_merges, (np.int32, 4)).T
        pairs = PairRanks(left_ids, right_ids, ranks, len(tokens))
        merged = np.zeros(ranks.max(initial=0) + 1, pairs.kind)
        merged[ranks] = result_ids
        byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], pairs.kind)
        byte_cells = pairs.cells(np.tile(byte_ids, 256), np.repeat(byte_ids, 256))
        return cls(tokens, byte_cells, pairs, merged, whole_pieces)

    def encode(
        self,
        batch: pa.Array,
        kind: np.dtype = np.dtype("<i4"),
        cache: PieceCache | None = None,
    ) -> RaggedArray:
        """Encode a batch of texts as token ids. The dtype `kind` must be wide enough for every id.

        If `cache` is given, pieces cached from earlier batches are not merged again.
        """
        piece_arrays, piece_counts = [], []
        for texts in (
            TextArray.of(batch[row_slice])
            for row_slice in slice_by_size(batch, CACHED_SLICE_SIZE)
        ):
            offsets = piece_bounds(texts)
            piece_arrays.append(TextArray(texts.values, offsets))
            piece_counts.append(np.diff(np.searchsorted(offsets, texts.bounds)))
        if cache:
            ids = TextArray.of(
                cache.ids_of(piece_arrays, partial(self._encode_pieces, kind=kind))
            )
        else:
            pieces = pa.concat_arrays(
                [array.to_arrow() for array in piece_arrays]
            ).dictionary_encode()
            ids = TextArray.of(
                self._encode_pieces(pieces.dictionary, kind).take(pieces.indices)
            )
        bounds = ids.bounds[lengths_to_bounds(np.concatenate(piece_counts))]
        return RaggedArray(ids.values.view(kind), bounds // kind.itemsize)

    def decode(self, batch: pa.Array) -> pa.Array:
        """Decode a batch of id lists to bytes. Lists with a null or unknown id decode to null."""
        flat_ids = batch.flatten().fill_null(PAD).to_numpy()
        ids = RaggedArray(
            flat_ids, lengths_to_bounds(batch.value_lengths().fill_null(0).to_numpy())
        )
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens)))
        )
        token_bytes = TextArray.of(tokens)
        decoded = TextArray(
            token_bytes.values, token_bytes.bounds[ids.bounds]
        ).to_arrow()
        n_unknown = ids.count(tokens.is_null().to_numpy(zero_copy_only=False))
        return pc.if_else(n_unknown == 0, decoded, None)

    def _encode_pieces(self, pieces: pa.Array, kind: np.dtype) -> pa.Array:
        """Return each piece's ids as binary, which Arrow gathers three times as fast as lists."""
        piece_bytes = TextArray.of(pieces)
        sentinel = self.pairs.none
        padded = np.pad(piece_bytes.values, (0, MATRIX_WIDTHS[-1] + 2))
        lengths = piece_bytes.lengths
        cells = take_unchecked(
            self.byte_cells, np.ndarray(len(padded) - 1, "<u2", padded, strides=(1,))
        )
        cells[piece_bytes.bounds[1:] - 1] |= sentinel << self.pairs.half

        vocab_ids = np.full(len(pieces), PAD, np.int32)
        if self.whole_pieces:
            vocab_ids = pc.index_in(pieces, self.tokens).fill_null(PAD).to_numpy()
        matched_rows = np.flatnonzero(vocab_ids != PAD)
        parts = [
            (
                matched_rows,
                vocab_ids[matched_rows].astype(kind),
                np.ones_like(matched_rows),
            )
        ]

        buckets = np.where(
            vocab_ids == PAD, np.searchsorted(MATRIX_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(MATRIX_WIDTHS):
            bucket_rows, step = (
                np.flatnonzero(buckets == bucket),
                CELLS_AT_ONCE // width,
            )
            for rows in (
                bucket_rows[start : start + step]
                for start in range(0, len(bucket_rows), step)
            ):
                matrix = sliding_window_view(cells, width + 1)[
                    piece_bytes.bounds[rows]
                ].T.copy()
                columns = np.arange(width + 1, dtype=np.int16)[:, None]
                matrix |= -(columns >= lengths[rows].astype(np.int16)).astype(
                    matrix.dtype
                )
                for done_rows, ids in self._merge_rows(matrix, rows):
                    ids, counts = ids.astype(self.pairs.ranks.dtype), (
                        ids != sentinel
                    ).sum(axis=0)
                    ids = ids.T.ravel()
                    parts.append(
                        (done_rows, ids.compress(ids != sentinel).astype(kind), counts)
                    )
        for row in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            ids = self._merge_long_row(
                cells[piece_bytes.bounds[row] : piece_bytes.bounds[row + 1]] & sentinel
            )
            parts.append(([row], ids.astype(kind), [len(ids)]))

        rows, ids, counts = map(np.concatenate, zip(*parts))
        inverse_order = np.empty_like(rows)
        inverse_order[rows] = np.arange(len(rows))
        return (
            TextArray(ids.view(np.uint8), kind.itemsize * lengths_to_bounds(counts))
            .to_arrow()
            .take(inverse_order)
        )

    def _merge_rows(
        self, cells: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply all merges to each row, yielding row indices and padded ids as rows finish.

        The last column is padding and wraps around as the left neighbour of the first. Matrices
        are transposed so that NumPy's inner loops run along the longer axis.
        """
        sentinel = self.pairs.none
        half_bits = self.pairs.half
        while len(rows):
            min_cells = cells.min(axis=0) | sentinel
            if len(
                done := np.flatnonzero(is_done := min_cells >> half_bits == sentinel)
            ):
                yield take_unchecked(rows, done), take_unchecked(cells, done) & sentinel
                active = np.flatnonzero(~is_done)
                cells, rows, min_cells = (
                    take_unchecked(array, active) for array in (cells, rows, min_cells)
                )
            dist_to_end = np.arange(
                len(cells) - 1, 0, -1, np.min_scalar_type(len(cells))
            )[:, None]
            leftmost = ((cells[:-1] <= min_cells).view(np.uint8) * dist_to_end).max(
                axis=0
            )
            deltas = (cells[1:] - cells[:-1]) * (dist_to_end <= leftmost)
            cells = np.add(deltas, cells[:-1], out=deltas)

            flat, stride = cells.ravel(), len(rows)
            pos = (len(cells) - leftmost.astype(np.intp)) * stride + np.arange(stride)
            prev_pos = pos - stride
            new_ids = take_unchecked(
                self.merged, (min_cells >> half_bits).astype(np.intp)
            )
            ids = (
                np.concatenate(
                    [
                        take_unchecked(flat, prev_pos),
                        new_ids,
                        take_unchecked(flat, pos + stride),
                    ]
                )
                & sentinel
            )
            flat[prev_pos], flat[pos] = self.pairs.cells(
                ids[: 2 * stride], ids[stride:]
            ).reshape(2, stride)

    def _merge_long_row(self, ids: np.ndarray) -> np.ndarray:
        """Apply merges to a long piece, where one merge per iteration would take quadratic time.

        Each iteration applies all lowest-ranked merges from left to right. It stops early if a
        merge creates a pair with an even lower rank, since that pair must be merged next.
        """
        ids = np.append(ids, self.pairs.kind(self.pairs.none))
        ranks = self.pairs.lookup(ids, np.roll(ids, -1))
        while (min_rank := ranks.min()) != self.pairs.none:
            pos = np.flatnonzero(ranks == min_rank)
            overlap_starts = np.maximum.accumulate(pos * (np.diff(pos, prepend=-2) > 1))
            pos = pos[(pos - overlap_starts) % 2 == 0]
            new_ids = np.full(len(pos), self.merged[min_rank])
            follows_merge = np.diff(pos, prepend=-3) == 2
            left_ranks = self.pairs.lookup(
                np.where(follows_merge, new_ids, ids[pos - 1]), new_ids
            )
            right_ranks = self.pairs.lookup(new_ids, ids[pos + 2])
            n_merges = (
                1
                + np.append(
                    np.minimum(left_ranks, right_ranks) <= min_rank, True
                ).argmax()
            )
            pos, prev_pos = pos[:n_merges], (pos - 1 - follows_merge)[:n_merges]
            ids[pos], ranks[pos] = new_ids[:n_merges], right_ranks[:n_merges]
            ranks[prev_pos] = left_ranks[:n_merges]
            ids = np.delete(ids, pos + 1)
            ranks = np.delete(ranks, pos + 1)
        return ids[:-1]


def encode(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Add an `ids` column with the token ids of the full text, without a shuffle.

    Pairs of equal rank merge leftmost first. Special tokens are treated as ordinary text. Null and
    empty texts produce an empty list. Duplicate rows are preserved, and empty input gives empty
    output. An existing `ids` column is replaced; all others pass through, including nulls.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        return vocabulary.encode(texts).to_arrow()

    ids = apply_kernel(
        encode_batch, sanitize_text(text), "ARRAY<INT>", ENCODE_BATCH_BYTES
    )
    return docs.withColumn("ids", ids)


def decode(docs: DataFrame, vocabulary: Vocabulary, *, ids: str = "ids") -> DataFrame:
    """Decode token ids into a binary `decoded` column. Partial texts may not be valid UTF-8.

    A null list decodes to empty bytes, and a list with a null or unknown id to null. Long lists
    are not truncated, and no tie-breaking is needed. Duplicate rows are preserved, and empty input
    gives empty output. An existing `decoded` column is replaced; all others pass through.
    """
    return docs.withColumn("decoded", decode_column(ids, vocabulary))


def decode_column(ids: str, vocabulary: Vocabulary) -> Column:
    """Return `decode` as a column expression. Expressions in one `select` share a Python worker."""
    return apply_kernel(vocabulary.decode, col(ids), "BINARY", CACHED_SLICE_SIZE)


def ids_as_bytes(ids: str) -> Column:
    """Serialize id lists as little-endian unsigned 32-bit integers, the usual on-disk format."""
    return apply_kernel(
        lambda id_lists: serialize_ids(RaggedArray.of(id_lists)), col(ids), "BINARY"
    )


def serialize_ids(ids: RaggedArray) -> pa.Array:
    return TextArray(ids.values.astype("<u4").view(np.uint8), 4 * ids.bounds).to_arrow()


def _build_byte_char_map() -> dict[int, int]:
    """Map code points from 256 up to the non-printing bytes they represent in JSON vocabularies."""
    non_printing = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(non_printing, 256))
