"""Pack documents into training sequences so that related documents share a context window.

Implements structured packing (Staniszewski et al., 2023). A long document first fills as many full
windows as it can. The remaining tokens of each document are pending, and are packed in rounds:

1. Sample seed documents from the pending set, about one per window to be filled.
2. Retrieve each seed's top neighbours from a BM25 index of all pending documents (`bm25`).
3. Assign neighbours to seeds in descending score order until the windows are full (`claims`).

A document that overflows a window is split, and its remainder stays pending. A seed with spare
capacity queries again in the next round. Each round indexes only the documents still pending, so
the total cost is about twice that of the first round. Early rounds use approximate search, reading
only short posting lists. All remaining documents go on to exact rounds, which read every posting
list in full.
Documents, postings and claims stay in DataFrames; only aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.arrays import RaggedArray, TextArray, lengths_to_bounds, concat_ranges
from halfstar.llm.batches import (
    limit_arrow_batch_size,
    release_memory,
    slice_by_size,
    sanitize_text,
)
from halfstar.llm.bm25 import NeighbourSearch, SearchSettings
from halfstar.llm.bpe import Vocabulary, serialize_ids
from halfstar.llm.claims import resolve_claims
from halfstar.llm.piece_cache import cache_for
from halfstar.llm.sampling import ticket
from halfstar.llm.token_terms import TokenTerms
from halfstar.operators.lookup import Lookup
from halfstar.operators.ordering import with_prefix_sums
from halfstar.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    ROWS_PER_TASK,
    release_driver_memory,
    temporary_settings,
)
from halfstar.storage.scratch import materialise

# Encoding uses about 14 times the input text size in memory.
ENCODE_BATCH_BYTES = 3 * 2**20
SPLIT_BATCH_SIZE = 2**20

# Tasks stream their documents. Larger tasks detect oversized posting lists sooner.
TOKENS_PER_TASK = 2**26

# Token IDs rarely repeat in runs, so compressing them requires a codec with entropy coding.
PARQUET_COMPRESSION_CONFIG = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Fetch enough hits per seed to fill this many windows, since some will be assigned to other seeds.
HIT_BUDGET_WINDOWS = 4

# Switch to exact search once a round places less than this fraction of the pending tokens.
MIN_PROGRESS = 0.4

PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, "
    "offset BIGINT, relevance DOUBLE, ids BINARY"
)


def pack_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    *,
    window: int = 2048,
    search: SearchSettings = SearchSettings(),
    leftover_share: float = 0.02,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Every sequence except the last has exactly `window` tokens. Each document is tokenised and
    terminated with `eos_id`, for a total of `doc_tokens` tokens. A piece covers `length` tokens
    from `start`, stored in `ids` as little-endian uint32 values, and is located at `offset` in its
    sequence. `relevance` is the document's score for its assigned seed, or 0 otherwise.

    Rounds stop when an exact search leaves at most `leftover_share` of the tokens pending, or finds
    too few neighbours. The remaining documents and partial windows are then concatenated.

    Null or empty text encodes to `eos_id` alone. Long documents are indexed in full and span
    multiple sequences. Ties are broken by a hash of the ID and text. Every row is packed, even if
    its ID is null. Duplicate rows and large groups of identical texts skip the search and are
    placed next to each other. Empty input returns no pieces. Other columns are ignored, and the
    result does not depend on input partitioning.
    """
    if window < 1:
        raise ValueError("a window must hold at least one token")
    codec = _TokenCodec.of(vocabulary, eos_id)
    texts_df = docs_df.select(col(key).cast("bigint"), sanitize_text(text)).toDF(
        "doc_id", "text"
    )
    with temporary_settings(
        docs_df.sparkSession, SHUFFLE_CLEANUP_SETTINGS | PARQUET_COMPRESSION_CONFIG
    ):
        encoded_df = _encode_documents(texts_df, vocabulary, codec)
        n_docs, n_tokens = encoded_df.selectExpr(
            "count(*)", "nvl(sum(doc_tokens), 0)"
        ).collect()[0]
        n_tasks = _estimate_task_count(encoded_df, n_docs, n_tokens)
        encoded_df = _mark_large_duplicate_groups(encoded_df, search.part_size, n_tasks)
        max_leftover = max(window, leftover_share * n_tokens)
        remainders_df = encoded_df.coalesce(n_tasks).withColumns(
            {
                "n_left": col("doc_tokens") % window,
                "filled": lit(0).cast("bigint"),
                "weight": least("doc_tokens", lit(window)),
            }
        )
        pending = _PendingDocs.of(remainders_df.where("copy = 0 AND n_left > 0"))
        placed_dfs, pending = _fill_windows(
            pending, codec, window, search, max_leftover
        )
        positions = _assign_positions(
            _build_runs(remainders_df, placed_dfs, pending.rows, window)
        )
    release_driver_memory(docs_df.sparkSession)
    placed_df = positions.join(encoded_df, "runs", how="inner").select(
        "doc_id", "content", "runs"
    )
    return placed_df.mapInArrow(
        lambda batches: codec.cut(batches, window), PIECE_SCHEMA
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into unpadded sequences.

    Returns `(sequence_id, n_tokens, doc_ids, ids)`. `doc_ids` lists each piece's document in order,
    including null and duplicate IDs, and a long document appears in every sequence it spans.
    Offsets are unique within a sequence. Empty input returns no rows, and other columns are ignored.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
            "ids"
        ),
    )


@dataclass(frozen=True)
class _TokenCodec:
    """Converts token IDs to and from binary `content`, using the smallest integer type that fits."""

    end_id: int
    id_type: np.dtype
    hashing: TokenTerms

    @classmethod
    def of(cls, vocabulary: Vocabulary, eos_id: int) -> _TokenCodec:
        padding = pa.nulls(max(0, eos_id + 1 - len(vocabulary.tokens)), pa.binary())
        tokens = pa.concat_arrays([vocabulary.tokens, padding])
        return cls(eos_id, np.min_scalar_type(len(tokens)), TokenTerms.of(tokens))

    def content_of(self, ids: RaggedArray) -> pa.Array:
        with_eos = np.insert(
            ids.values.astype(self.id_type, copy=False), ids.bounds[1:], self.end_id
        )
        return TextArray(
            with_eos.view(np.uint8),
            with_eos.itemsize * lengths_to_bounds(ids.lengths + 1),
        ).to_arrow()

    def ids_of(self, content: pa.Array) -> RaggedArray:
        packed = TextArray.of(content)
        return RaggedArray(
            packed.values.view(self.id_type), packed.bounds // self.id_type.itemsize
        )

    def terms_of(self, content: pa.Array) -> RaggedArray:
        return self.hashing.terms(self.ids_of(content))

    def cut(
        self, batches: Iterator[pa.RecordBatch], window: int
    ) -> Iterator[pa.RecordBatch]:
        """Split runs at window boundaries and yield batches of `PIECE_SCHEMA` rows.

        Each document's `runs` must be in order and cover all of its `content`.
        """
        names = [field.split()[0] for field in PIECE_SCHEMA.split(",")]
        for batch in batches:
            for docs in (
                batch[row_slice]
                for row_slice in slice_by_size(batch["content"], SPLIT_BATCH_SIZE)
            ):
                ids, fields = (
                    self.ids_of(docs["content"]),
                    docs["runs"].flatten().flatten(),
                )
                sizes, positions, relevance = (field.to_numpy() for field in fields)
                n_pieces = (positions % window + sizes - 1) // window + 1
                run_idx = np.repeat(np.arange(len(sizes)), n_pieces)
                sequence_ids = concat_ranges(positions // window, n_pieces)
                starts = np.maximum(positions[run_idx], sequence_ids * window)
                lengths = (
                    np.minimum(
                        (positions + sizes)[run_idx], (sequence_ids + 1) * window
                    )
                    - starts
                )

                doc_idx = np.repeat(np.arange(len(docs)), docs["runs"].value_lengths())[
                    run_idx
                ]
                bounds = lengths_to_bounds(lengths)
                extent = (
                    bounds[:-1] - ids.bounds[doc_idx],
                    lengths,
                    ids.lengths[doc_idx],
                )
                placement = sequence_ids, starts % window, relevance[run_idx]
                token_bytes = serialize_ids(RaggedArray(ids.values, bounds))
                yield pa.record_batch(
                    [docs["doc_id"].take(doc_idx), *extent, *placement, token_bytes],
                    names,
                )


@dataclass(frozen=True)
class _PendingDocs:
    """Documents with unplaced tokens (`n_left`) or a partial window (`filled`), plus their totals."""

    rows: DataFrame
    n_docs: int
    n_tokens: int
    n_left: int
    weight: int

    @classmethod
    def of(cls, df: DataFrame) -> _PendingDocs:
        return cls(df, *df.agg(*cls._totals()).collect()[0])

    @classmethod
    def store(cls, df: DataFrame) -> _PendingDocs:
        """Materialise the DataFrame and compute its totals in the same pass."""
        observation = Observation()
        df = materialise(df.observe(observation, *cls._totals()))
        totals = observation.get
        return cls(
            df.coalesce(_estimate_task_count(df, totals["n_docs"], totals["n_tokens"])),
            **totals,
        )

    @staticmethod
    def _totals() -> list[Column]:
        names = ("n_docs", "n_tokens", "n_left", "weight")
        exprs = ("1", "doc_tokens", "n_left", "if(filled = 0, weight, 0)")
        return [
            F.expr(f"coalesce(sum({expr}), 0) AS {name}")
            for name, expr in zip(names, exprs)
        ]


def _estimate_task_count(df: DataFrame, n_docs: int, n_tokens: int) -> int:
    """Return the number of tasks for reading stored documents, regardless of their file count."""
    n_tasks = max(n_docs / ROWS_PER_TASK, n_tokens / TOKENS_PER_TASK)
    return max(math.ceil(n_tasks), df.sparkSession.sparkContext.defaultParallelism)


def _fill_windows(
    pending: _PendingDocs,
    codec: _TokenCodec,
    window: int,
    settings: SearchSettings,
    max_leftover: float,
) -> tuple[list[DataFrame], _PendingDocs]:
    """Run packing rounds and return each round's placements and the documents still pending.

    Stops when an exact round leaves at most `max_leftover` tokens, the remaining tokens fit in one
    window, or exact search stalls twice.
    """
    placed_dfs = []
    min_seed_prob = 0.0
    has_stalled = False
    was_exact = False
    while pending.n_left > (max_leftover if was_exact else window):
        # Length-weighted sampling gives each topic about as many seeds as it can fill windows. It
        # also favours long documents, which have the most rare terms to use in a query.
        mean_remaining = pending.n_left / pending.n_docs
        n_seeds = pending.n_left / (window + mean_remaining)
        seed_prob = greatest(
            col("weight") * (n_seeds / pending.weight), lit(min_seed_prob)
        )
        is_seed = (col("filled") > 0) | (
            ticket("item", lit(len(placed_dfs))) < seed_prob
        )
        docs_df = pending.rows.withColumns(
            {"is_seed": is_seed, "size": F.expr("n_left + filled")}
        )

        search = NeighbourSearch(
            codec.terms_of, pending.n_docs, pending.n_tokens, settings
        )
        # Each round places about half the tokens, so one starting at twice `max_leftover` is
        # likely the last.
        if has_stalled or was_exact or pending.n_left <= 2 * max_leftover:
            search = search.exact()
        was_exact = search.reads_all
        hits_df = search.hits(
            docs_df, depth=math.ceil(HIT_BUDGET_WINDOWS * window / mean_remaining)
        )
        placed_df, remaining_df = _apply_assignments(
            pending.rows, resolve_claims(hits_df, docs_df, window), window
        )
        placed_dfs.append(placed_df.withColumn("wave", lit(len(placed_dfs))))
        previous = pending
        pending = _PendingDocs.store(remaining_df)
        release_driver_memory(remaining_df.sparkSession)

        if pending.n_left <= (1 - MIN_PROGRESS) * previous.n_left:
            continue
        if not was_exact:
            has_stalled = True
        elif not min_seed_prob:
            # Short documents are rarely sampled as seeds, so small clusters of them remain unmatched.
            min_seed_prob = 0.5
        else:
            break
    return placed_dfs, pending


def _apply_assignments(
    pending_df: DataFrame, assignments_df: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Apply seed assignments and return the token placements and the rows still pending.

    A seed's own tokens go at the start of its window and are placed with its first assignment.
    """
    neighbours_sql = "collect_list(struct(doc AS item, offset, reach, score))"
    seed_sql = "struct(seed AS item, 0L AS offset, max(reach) AS reach, 0F AS score)"
    placements_df = (
        assignments_df.withColumn("reach", least(F.expr("offset + size"), lit(window)))
        .groupBy("seed")
        .agg(F.expr(f"array_append({neighbours_sql}, {seed_sql}) AS places"))
        .select("seed", inline("places"))
    )
    joined_df = Lookup.store(placements_df, ["item"]).join(
        pending_df, "seed", "offset", "reach", "score"
    )
    joined_df = joined_df.withColumn(
        "length", F.expr("least(n_left, coalesce(reach - offset, 0))")
    )
    placed_df = joined_df.where("seed IS NOT NULL").selectExpr(
        "item",
        "copy",
        "n_left",
        "length",
        "seed",
        "offset",
        "double(score) AS relevance",
    )
    filled = F.expr(f"if(seed = item, reach % {window}, filled)")
    remaining_df = joined_df.withColumns(
        {"n_left": F.expr("n_left - length"), "filled": filled}
    )
    return placed_df, remaining_df.where("n_left + filled > 0").select(
        *pending_df.columns
    )


def _encode_documents(
    texts_df: DataFrame, vocabulary: Vocabulary, codec: _TokenCodec
) -> DataFrame:
    """Tokenise documents and materialise `(doc_id, content, digest, item, copy, doc_tokens)`.

    Only `copy` is guaranteed to be unique.
    """
    limit_arrow_batch_size(texts_df.sparkSession)
    job_id = uuid4().hex

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs in (
                batch[row_slice]
                for row_slice in slice_by_size(batch["text"], ENCODE_BATCH_BYTES)
            ):
                ids = vocabulary.encode(docs["text"], codec.id_type, cache_for(job_id))
                yield pa.record_batch(
                    {"doc_id": docs["doc_id"], "content": codec.content_of(ids)}
                )
        release_memory()

    return materialise(
        texts_df.mapInArrow(encode_batches, "doc_id BIGINT, content BINARY")
        .withColumn("digest", xxhash64("content"))
        .withColumn("item", xxhash64("digest", "doc_id"))
        .withColumn("copy", monotonically_increasing_id() + 1)
        .withColumn(
            "doc_tokens", F.expr(f"length(content) DIV {codec.id_type.itemsize}")
        )
    )


def _mark_large_duplicate_groups(
    encoded_df: DataFrame, max_group_size: int, n_tasks: int
) -> DataFrame:
    """Set `copy` to 0, except in groups of identical texts that should skip the search.

    A group skips the search if it has more than `max_group_size` rows or any non-unique `item`.
    """
    duplicate_groups_df = (
        encoded_df.coalesce(n_tasks)
        .groupBy("item", "digest")
        .count()
        .withColumn("n", F.sum("count").over(Window.partitionBy("item")))
        .groupBy("digest")
        .agg(F.sum("n").alias("n"), F.max("n").alias("n_alike"))
        .where(f"n > {max_group_size} OR n_alike > 1")
    )
    lookup = Lookup.store(duplicate_groups_df, ["digest"])
    if not lookup.n_keys:
        return encoded_df.withColumn("copy", lit(0).cast("bigint"))
    marked_df = lookup.join(encoded_df, "n")
    return marked_df.withColumn("copy", F.expr("if(n IS NULL, 0L, copy)")).drop("n")


def _build_runs(
    remainders_df: DataFrame,
    placed_dfs: list[DataFrame],
    pending_df: DataFrame,
    window: int,
) -> DataFrame:
    """Union all token segments into runs, keyed by `seed`.

    Each row places the first `length` of a document's last `n_left` tokens at `offset` in a run.
    `full_since` is the round in which the run reached a whole number of windows, or null if it
    never did.
    """

    def build_standalone_runs(
        df: DataFrame, n_left: str, length: str, full_since: str
    ) -> DataFrame:
        extent = (
            f"{n_left} AS n_left",
            f"{length} AS length",
            f"int({full_since}) AS full_since",
        )
        placement = ("digest AS seed", "-1L AS offset", "0D AS relevance")
        return df.selectExpr("item", "copy", *extent, *placement)

    run_dfs = [
        build_standalone_runs(
            remainders_df, "doc_tokens", "doc_tokens - n_left", full_since="-1"
        ),
        build_standalone_runs(
            pending_df.unionByName(remainders_df.where("copy > 0")),
            "n_left",
            "n_left",
            full_since="NULL",
        ),
    ]
    if placed_dfs:
        fill_round = when(F.expr("offset + length") == window, col("wave"))
        run_fill_round = F.max(fill_round).over(Window.partitionBy("seed"))
        run_dfs.append(
            reduce(DataFrame.union, placed_dfs)
            .withColumn("full_since", run_fill_round)
            .drop("wave")
        )
    return reduce(DataFrame.unionByName, run_dfs).where("length > 0")


def _assign_positions(runs_df: DataFrame) -> Lookup:
    """Return a lookup of each document's segments and their `position` in the concatenated runs.

    Full runs sort first so that sequence boundaries align with their windows. They are ordered by
    the round that filled them, which keeps each document's pieces in order. The number of segments
    per document is at most the number of rounds plus two, regardless of document length.
    """
    sort_keys = [asc_nulls_last("full_since"), "seed", "offset", "item", "copy"]
    doc_window = Window.partitionBy("item", "copy").orderBy(desc("n_left"))
    unbounded_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segments = collect_list(struct("length", "position", "relevance")).over(
        unbounded_window
    )
    doc_runs_df = (
        with_prefix_sums(
            materialise(runs_df), [], sort_keys, {"position": col("length")}
        )
        .withColumns({"runs": segments, "rank": row_number().over(doc_window)})
        .where("rank = 1")
    )
    return Lookup.store(doc_runs_df.select("item", "copy", "runs"), ["item", "copy"])
