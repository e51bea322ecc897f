"""Reproducible stratified holdouts, and the handling of users and films unseen in training."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    expr,
    get,
    isnull,
    lit,
    md5,
    row_number,
    shiftright,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from halfstar.operators.copies import deduplicate_with_counts, repeat_rows
from halfstar.operators.lookup import Lookup, count_keys
from halfstar.operators.ordering import quantiles_from_bins, value_bin
from halfstar.session import run_concurrently
from halfstar.sources.site import USER_MOVIE_KEY
from halfstar.storage.scratch import materialise

HOLDOUT_FRACTION = Fraction(1, 10)
SEED = 1
SAMPLE_KEY_COLUMNS = ("_outer", "_inner")
RATING_RANGE = (0.5, 5.0)

# Strata lie between these quantiles of the target.
STRATUM_QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

# Rows are drawn in the order of their tickets, which are pseudo-random numbers of this many bits.
SAMPLE_KEY_BITS = 30
RADIX_SHIFTS = (20, 10, 0)

# The search for a stratum's cut ends once no more than this many rows are left to sort.
MAX_SORTED_ROWS = 250_000

# Rows with tickets up to this many times the share are stored apart, since only they can be drawn.
OVERSAMPLING_FACTOR = 1.2


@dataclass(frozen=True)
class Split:
    """Four disjoint sets that together hold every input row."""

    train: DataFrame
    test: DataFrame
    validation: DataFrame
    dropped: DataFrame


@dataclass(frozen=True)
class _SampleCutoff:
    """Per stratum, the bin of tickets (`ticket >> shift`) in which the draw ends.

    All lower bins are drawn, and `wanted` rows of this one, which has at most `n_close`.
    """

    shift: int
    bins: dict[int, int]
    wanted: dict[int, int]
    n_close: int


def stratified_holdout(
    rows: DataFrame,
    target: str = "rating",
    share: Fraction = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """A seeded `draw` in which every row, and every copy of a row, has a ticket of its own."""
    numbered = repeat_rows(deduplicate_with_counts(rows, "_copy"), "_copy")
    ticket = shiftrightunsigned(
        xxhash64(lit(seed), *numbered.columns), 64 - SAMPLE_KEY_BITS
    )
    entries = materialise(
        numbered.withColumn("_ticket", ticket.cast("int")).drop("_copy")
    )
    return draw(entries, "_ticket", target, share).drop("_ticket")


def draw(
    rows: DataFrame,
    ticket: str,
    target: str,
    share: Fraction,
    ties: Sequence[Column] = (),
) -> DataFrame:
    """Hold out the `ceil(n * share)` rows with the lowest tickets of each stratum's `n`.

    Adds `stratum_lo`, `stratum_hi` and `held_out`. Strata lie between the distinct quartiles of
    `target`, which must not be null; they are closed on the right, and the lowest also on the
    left. Equal tickets are ordered by `ties`, the target and the other columns, so the result does
    not depend on order or partitioning. `rows` is read several times and should be stored.

    Ranking a stratum would put a quarter of the table in one task. Instead, histograms of the
    tickets locate the cut, only the rows close to it are sorted, and no other row is shuffled.
    """
    low, high = _sample_with_prefilter(rows, ticket, target, share, ties)
    return high.unionByName(low)


def mark_known(
    holdout: DataFrame, train: DataFrame, keys: Sequence[str] = USER_MOVIE_KEY
) -> DataFrame:
    """Add `known`: whether each key of the row, taken on its own, occurs in `train`.

    A join that has to shuffle is salted by the holdout's counts, so an unseen key may be hot too.
    """
    marked = holdout.withColumn("known", lit(True))
    for seen in count_keys(train, keys).values():
        marked = (
            seen.derive(_seen=lit(1))
            .weighted_by(holdout)
            .join(marked, "_seen")
            .withColumn("known", expr("known AND _seen IS NOT NULL"))
            .drop("_seen")
        )
    return marked.select(*holdout.columns, "known")


def drop_cold_start_rows(
    holdout: DataFrame, train: DataFrame, keys: Sequence[str] = USER_MOVIE_KEY
) -> DataFrame:
    """The holdout rows whose keys each occur in `train`."""
    return mark_known(holdout, train, keys).where("known").drop("known")


def reassign_cold_start_rows(
    holdout: DataFrame, train: DataFrame, keys: Sequence[str] = USER_MOVIE_KEY
) -> DataFrame:
    """All rows of both sets, with `side` ('dev' or 'validation') and `returned`.

    Holdout rows that a model fitted on `train` could not score are returned to development.
    """
    from_holdout = mark_known(holdout, train, keys).withColumns(
        {"side": expr("if(known, 'validation', 'dev')"), "returned": ~col("known")}
    )
    from_train = train.withColumns({"side": lit("dev"), "returned": lit(False)})
    return from_train.unionByName(from_holdout.drop("known"))


def three_way_split(
    rows: DataFrame, share: Fraction = HOLDOUT_FRACTION, seed: int = SEED
) -> Split:
    """Draw validation ratings, then test ratings from the remaining development set.

    Cold validation rows return to development. Cold test rows are dropped. Each draw goes by the
    MD5 of `seed|salt|user_id|movie_id|ts_epoch`, which any other tool can reproduce. The salts
    differ, or the second draw would take the rows right behind those of the first.
    """
    return split_by_sample_keys(store_with_tickets(rows, share, seed), share, seed)


def store_with_tickets(rows: DataFrame, share: Fraction, seed: int) -> DataFrame:
    """The one pass of `three_way_split` over its input.

    Rows that may be drawn get files of their own, and so do any without a rating.
    """

    def leading_bits(salt: str) -> Column:
        first_32 = conv(substring(_row_hash(seed, salt), 1, 8), 16, 10).cast("long")
        return shiftright(first_32, 32 - SAMPLE_KEY_BITS).cast("int")

    tickets = {name: leading_bits(name.lstrip("_")) for name in SAMPLE_KEY_COLUMNS}
    low = OVERSAMPLING_FACTOR * float(share) * 2**SAMPLE_KEY_BITS
    zone = when(isnull("rating"), 3).when(col("_outer") < low, 1)
    zone = zone.when(col("_inner") < low, 2)
    return materialise(rows.withColumns(tickets), apart=zone.otherwise(0))


def split_by_sample_keys(stored: DataFrame, share: Fraction, seed: int) -> Split:
    """The rest of `three_way_split`, given the rated rows of `store_with_tickets`."""

    def draw_from(pool: DataFrame, salt: str) -> tuple[DataFrame, DataFrame]:
        low, high = _sample_with_prefilter(
            pool, f"_{salt}", "rating", share, [_row_hash(seed, salt)]
        )
        return low.select(*pool.columns, "held_out"), high.select(*pool.columns)

    first_steps = [
        partial(count_keys, stored, USER_MOVIE_KEY),
        partial(draw_from, stored, "outer"),
    ]
    totals, (outer, undrawn) = run_concurrently(stored.sparkSession, first_steps)
    outer = _mark_known_from_counts(outer, totals)
    validation = outer.where("known")
    development = undrawn.unionByName(outer.where("NOT known").select(*undrawn.columns))

    inner, undrawn = draw_from(development, "inner")
    train = undrawn.unionByName(inner.where("NOT held_out").drop("held_out"))
    drawn = _mark_known_from_counts(inner.where("held_out"), totals, validation)
    sets = train, drawn.where("known"), validation, drawn.where("NOT known")
    return Split(
        *(chosen.select(*stored.drop(*SAMPLE_KEY_COLUMNS).columns) for chosen in sets)
    )


def _row_hash(seed: int, salt: str) -> Column:
    return md5(concat_ws("|", lit(f"{seed}|{salt}"), *USER_MOVIE_KEY, "ts_epoch"))


def _sample_with_prefilter(
    rows: DataFrame, ticket: str, target: str, share: Fraction, ties: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """The result of `draw` in two parts: a stored one with all that is held out, and the rest."""
    share = Fraction(str(share))
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    counts = _count_by_target_and_sample_key(rows, ticket, target)
    bins = counts.groupby("slot").agg({"n": "sum", "low": "min", "high": "max"})
    breaks = sorted(
        set(
            quantiles_from_bins(
                rows, target, STRATUM_QUANTILES, list(bins.itertuples())
            )
        )
    )
    stratum = sum(((col(target) > edge).cast("int") for edge in breaks[1:-1]), lit(0))
    entries = rows.withColumn("_stratum", stratum)

    cut = _find_sample_cutoff(entries, ticket, share, _assign_strata(counts, breaks))
    own_bin = shiftright(ticket, cut.shift)
    cut_bin = _lookup_by_stratum(cut.bins)
    # This follows from the other tests, but only a plain comparison lets the scan skip files.
    near = entries.where(
        col(ticket) < (max(cut.bins.values(), default=0) + 1) << cut.shift
    )
    settled = _resolve_boundary_rows(
        near.where(own_bin == cut_bin), [ticket, *ties, target, *rows.columns], cut
    )
    low = (
        near.where(own_bin < cut_bin)
        .withColumn("held_out", lit(True))
        .unionByName(settled)
    )
    high = entries.where(own_bin > cut_bin).withColumn("held_out", lit(False))

    def bound(edges: list[float]) -> Column:
        return get(lit(edges or breaks).cast("array<double>"), "_stratum")

    bounds = bound(breaks[:-1]).alias("stratum_lo"), bound(breaks[1:]).alias(
        "stratum_hi"
    )
    columns = [*rows.columns, *bounds, "held_out"]
    return materialise(low).select(columns), high.select(columns)


def _resolve_boundary_rows(
    close: DataFrame, order: Sequence[str | Column], cut: _SampleCutoff
) -> DataFrame:
    """Add `held_out` to the rows of the bins in which the draw ends."""
    in_order = Window.partitionBy("_stratum").orderBy(*order)
    wanted = _lookup_by_stratum(cut.wanted)
    if cut.n_close <= MAX_SORTED_ROWS:
        return close.withColumn("held_out", row_number().over(in_order) <= wanted)

    # Only copies can crowd a single ticket. They are folded for sorting and then generated anew,
    # since the cut can fall among them.
    n_earlier = F.sum("_copy").over(in_order) - col("_copy")
    copies = repeat_rows(
        deduplicate_with_counts(close, "_copy").withColumn("_first", n_earlier), "_copy"
    )
    return copies.withColumn("held_out", expr("_first + _copy") < wanted).drop(
        "_first", "_copy"
    )


def _mark_known_from_counts(
    rows: DataFrame, totals: Mapping[str, Lookup], *gone: DataFrame
) -> DataFrame:
    """Store the rows with `known`: whether a row is held out and each of its keys has rows left.

    This is `mark_known` without a scan of the rest. `gone` are rows that earlier draws have taken.
    """
    taken = reduce(
        DataFrame.union,
        (own.select(*USER_MOVIE_KEY) for own in (rows.where("held_out"), *gone)),
    )
    each_key = "stack(2, user_id, NULL, NULL, movie_id) AS (user_id, movie_id)"
    counts = [table.rows.withColumnRenamed("n", "n_all") for table in totals.values()]
    counts.append(taken.selectExpr(each_key, "1L AS n"))
    left = Lookup.store(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
        .groupBy(*totals)
        .agg(F.sum("n").alias("n"), expr("sum(n) < sum(n_all)").alias("_is_left"))
        .where("n > 0"),
        list(totals),
    )
    marked = rows.withColumn("known", col("held_out"))
    for key in totals:
        own = replace(left, rows=left.rows.where(col(key).isNotNull()), keys=(key,))
        marked = own.join(marked, "_is_left").withColumn(
            "known", expr("known AND _is_left")
        )
        marked = marked.drop("_is_left")
    return materialise(marked.select(*rows.columns, "known"))


def _count_by_target_and_sample_key(
    rows: DataFrame, ticket: str, target: str
) -> pd.DataFrame:
    """One scan for both the strata and the first step to their cuts."""
    value = col(target).cast("double")
    first_bin = shiftright(ticket, RADIX_SHIFTS[0])
    counts = (
        rows.groupBy(
            value_bin(value, *RATING_RANGE).alias("slot"), first_bin.alias("bin")
        )
        .agg(
            count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        )
        .toArrow()
    )
    if counts["slot"].null_count:
        raise ValueError("rows without a target cannot be stratified")
    return counts.to_pandas()


def _assign_strata(
    counts: pd.DataFrame, breaks: Sequence[float]
) -> pd.DataFrame | None:
    """The counts with their `stratum`, unless some of them lie on both sides of a break."""
    lowest, highest = (
        np.searchsorted(breaks[1:-1], counts[end]) for end in ("low", "high")
    )
    return counts.assign(stratum=lowest) if (lowest == highest).all() else None


def _find_sample_cutoff(
    entries: DataFrame, ticket: str, share: Fraction, counts: pd.DataFrame | None
) -> _SampleCutoff:
    """Each step counts the rows by ten more bits of the ticket, and keeps one bin per stratum.

    `counts` are those of the first step, if they are known.
    """
    wanted: dict[int, int] = {}
    for shift in RADIX_SHIFTS:
        own_bin = shiftright(ticket, shift)
        bins = {}
        n_close = 0
        if counts is None:
            counted = (
                entries.groupBy("_stratum", own_bin).count().toDF("stratum", "bin", "n")
            )
            counts = counted.toArrow().to_pandas()
        for stratum, own in counts.groupby("stratum"):
            sizes = own.groupby("bin").n.sum()
            rank = wanted.get(stratum, math.ceil(int(sizes.sum()) * share))
            place = sizes.cumsum().searchsorted(rank)
            bins[stratum] = int(sizes.index[place])
            wanted[stratum] = rank - int(sizes.iloc[:place].sum())
            n_close = max(n_close, sizes.iloc[place])
        if n_close <= MAX_SORTED_ROWS:
            break
        entries = entries.where(own_bin == _lookup_by_stratum(bins))
        counts = None
    return _SampleCutoff(shift, bins, wanted, n_close)


def _lookup_by_stratum(values: Mapping[int, int]) -> Column:
    listed = [values.get(stratum, 0) for stratum in range(len(STRATUM_QUANTILES) - 1)]
    return get(lit(listed), "_stratum")
