"""Pairs of users who rated nearly the same films, such as second accounts.

1. Users with equal sets of films are folded into one, so copies cost nothing until the output.
2. MinHash bands put similar sets in the same bucket. This is the only step that can lose a pair.
3. Crowded buckets are split, again and again, by the next film that their sets could share.
4. Within a bucket, positions and bitmaps rule out nearly all pairs before a row is made for them.
5. The remaining candidates are checked against the whole sets.

Sets stay rows of `(set_id, movie_id)` throughout, so none has to fit in one value.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from halfstar.functions.vectors import array_from_sql
from halfstar.operators.lookup import Lookup
from halfstar.session import small_tasks
from halfstar.sources.site import USER_MOVIE_KEY
from halfstar.storage.scratch import materialise

MIN_FILMS = 20
MIN_JACCARD = Fraction(3, 5)

# The chance of missing a pair right at the threshold. More similar pairs are missed less often.
FALSE_NEGATIVE_RATE = 0.02

# The bands are the same at every size, so whether a pair is found depends on its two sets alone.
# Chance meetings grow with the data, and are dealt with by splitting crowded buckets without loss.
BAND_LENGTH = 4

# Bands are computed a few at a time, which keeps the aggregation narrow enough to be compiled.
BANDS_PER_BATCH = 5

BITMAP_WORDS = 8
MAX_BUCKET_SIZE = 256
MEMBERS_PER_SLICE = 256

# Placing a set in one more bucket costs about as much as this many comparisons.
ENTRY_COST = 4


def find_similar_users(
    ratings: DataFrame,
    min_jaccard: Fraction = MIN_JACCARD,
    min_films: int = MIN_FILMS,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """`(user_a, user_b, n_common, jaccard)` among the users with at least `min_films` films.

    All reported values are exact. A few qualifying pairs may be missed, but never equal sets.
    """
    threshold = Fraction(str(min_jaccard))
    if not 0 < threshold < 1:
        raise ValueError("min_jaccard must lie between 0 and 1")
    with small_tasks(ratings.sparkSession):
        rated = ratings.select(*USER_MOVIE_KEY).distinct().repartition("user_id")
        rated = materialise(rated.sortWithinPartitions("user_id"))
        members = _group_identical_sets(rated, min_films)
        sets = Lookup.measure(
            members.where("user_id = set_id").drop("user_id"), ["set_id"]
        )
        elements = rated.withColumnRenamed("user_id", "set_id")

        sized = sets.join(elements, col("n").alias("size"), how="inner")
        banded = _assign_lsh_buckets(sized, threshold).selectExpr(
            "*", "size AS room", "0L AS parent"
        )
        entries = _split_oversized_buckets(
            _filter_candidate_buckets(banded, threshold),
            elements,
            threshold,
            max_bucket_size,
        )
        described = materialise(sets.join(entries, "bitmap"))
        matches = _verify_candidates(
            _candidates(described, threshold), elements, threshold
        )

    twins = sets.rows.where("n_twins > 1").selectExpr(
        "set_id AS set_a", "set_id AS set_b", "n AS n_common", "1D AS jaccard"
    )
    return _expand_to_user_pairs(matches.unionByName(twins), members)


def _group_identical_sets(rated: DataFrame, min_films: int) -> DataFrame:
    """`(user_id, n, bitmap, set_id, n_twins)`: a set is named after the first user who has it.

    Each movie flips one bit of the bitmap, so two bitmaps differ in no more bits than their sets
    differ in films.
    """
    digests = [bit_xor(xxhash64("movie_id", lit(half))) for half in range(2)]
    bitmap = array_from_sql(
        f"bit_xor(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L))"
        for word in range(BITMAP_WORDS)
    )
    users = materialise(
        rated.withColumn("bit", pmod(F.hash("movie_id"), lit(64 * BITMAP_WORDS)))
        .groupBy("user_id")
        .agg(
            count("*").alias("n"),
            struct(*digests).alias("digest"),
            bitmap.alias("bitmap"),
        )
        .where(col("n") >= min_films)
    )
    groups = users.groupBy("digest").agg(
        F.min("user_id").alias("first"), count("*").alias("n")
    )
    shared = Lookup.store(groups.where("n > 1"), ["digest"])
    return shared.join(users, "first", col("n").alias("n_twins")).select(
        "user_id",
        "n",
        "bitmap",
        coalesce("first", "user_id").alias("set_id"),
        coalesce("n_twins", lit(1)).alias("n_twins"),
    )


def _assign_lsh_buckets(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """`(set_id, size, bucket)` for every set and band."""
    n_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log1p(-(float(threshold) ** BAND_LENGTH))
    )

    def bucket_sql(band: int) -> str:
        orders = range(band * BAND_LENGTH, (band + 1) * BAND_LENGTH)
        return f"xxhash64({', '.join(f'min(xxhash64(draw ^ {order}))' for order in orders)})"

    batches = sequence(lit(1), lit(math.ceil(n_bands / BANDS_PER_BATCH)))
    return (
        elements.withColumn("batch", explode(batches))
        .withColumn("draw", xxhash64("movie_id", "batch"))
        .groupBy("set_id", "size", "batch")
        .agg(array_from_sql(map(bucket_sql, range(BANDS_PER_BATCH))).alias("buckets"))
        .select("set_id", "size", explode("buckets").alias("bucket"))
    )


def _filter_candidate_buckets(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """The entries of the buckets that may hold a match, with `is_host`, `n_hosts` and `n_members`.

    An entry's `room` bounds the films that its set can share with a match in this bucket. A host
    has room for a match of its own size. The smaller set of a pair must be one (Xiao et al., 2008).
    The result is stored, since each split reads it many times.
    """
    is_host = _meets_threshold(col("room"), threshold, expr("2 * size - room"))
    entries = materialise(entries.withColumn("is_host", is_host))
    counts = count("*").alias("n"), count_if("is_host").alias("n_hosts")
    sizes = entries.groupBy("bucket").agg(*counts).where("n > 1 AND n_hosts > 0")
    n_members = col("n").alias("n_members")
    shared = Lookup.store(sizes, ["bucket"]).join(
        entries, "n_hosts", n_members, how="inner"
    )
    return materialise(shared)


def _split_oversized_buckets(
    entries: DataFrame, elements: DataFrame, threshold: Fraction, max_hosts: int
) -> DataFrame:
    """Split the buckets with over `max_hosts` hosts until none is left. No match is parted.

    A bucket stays whole only if its parts would take more comparisons, which means that its sets
    really are alike.
    """
    settled = []
    ordered = cache(
        partial(
            _rank_elements_by_frequency,
            elements,
            entries.where(col("n_hosts") > max_hosts),
        )
    )
    while not (crowded := entries.where(col("n_hosts") > max_hosts)).isEmpty():
        settled.append(entries.where(col("n_hosts") <= max_hosts))
        parts = _filter_candidate_buckets(
            _split(crowded, ordered(), len(settled), threshold), threshold
        )
        costs = crowded.selectExpr("bucket AS parent", "n_hosts AS saved").union(
            parts.selectExpr("parent", f"-n_hosts - {ENTRY_COST}")
        )
        balance = costs.groupBy("parent").agg(
            expr("count(*) n"), expr("sum(saved) saved")
        )
        in_vain = Lookup.store(balance.where("saved <= 0"), ["parent"])
        whole = in_vain.join(crowded.withColumn("parent", col("bucket")), how="semi")
        settled[-1], entries = settled[-1].unionByName(whole), in_vain.join(
            parts, how="anti"
        )
    return reduce(DataFrame.unionByName, settled, entries)


def _rank_elements_by_frequency(elements: DataFrame, crowded: DataFrame) -> DataFrame:
    """`(set_id, movie_id, n_after)`: the crowded sets' films, each with how many are commoner."""
    elements = materialise(elements.join(crowded, "set_id", "semi"))
    rarity = Lookup.store(
        elements.groupBy("movie_id").agg(count("*").alias("n")), ["movie_id"]
    )
    place = row_number().over(
        Window.partitionBy("set_id").orderBy(desc("n"), "movie_id")
    )
    counted = rarity.join(elements, "n", how="inner")
    return materialise(
        counted.select("set_id", "movie_id", (place - 1).alias("n_after"))
    )


def _split(
    crowded: DataFrame, ordered: DataFrame, depth: int, threshold: Fraction
) -> DataFrame:
    """An entry for each film that could be the `depth`-th rarest that a set shares with a match.

    Beyond those, the two can share only commoner films, which gives the entry its room. The popular
    films that crowded the bucket come last, where no room is left.
    """
    return (
        crowded.join(ordered, "set_id")
        .where(col("n_after") + depth <= col("room"))
        .withColumn("room", col("n_after").cast("bigint") + depth)
        .where(_meets_threshold(col("room"), threshold, col("size")))
        .withColumns(
            {"parent": col("bucket"), "bucket": xxhash64("bucket", "movie_id")}
        )
        .select("set_id", "size", "room", "parent", "bucket")
    )


def _candidates(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """`(set_a, set_b, both_sizes)`: a host and a larger set whose rooms and bitmaps allow a match.

    A bucket's hosts are cut into slices, which different tasks join.
    """
    n_slices = ceil(col("n_hosts") / MEMBERS_PER_SLICE)

    def side(name: str, rows: DataFrame, slices: Column) -> DataFrame:
        described = (
            f"{column} AS {column}_{name}" for column in ("size", "room", "bitmap")
        )
        return rows.withColumn("slice", slices).selectExpr(
            "bucket", "slice", f"set_id AS set_{name}", *described
        )

    hosts = side("a", entries.where("is_host"), pmod(xxhash64("set_id"), n_slices))
    members = side("b", entries, explode(sequence(lit(0), n_slices - 1)))
    flips = (f"bit_count(bitmap_a[{i}] ^ bitmap_b[{i}])" for i in range(BITMAP_WORDS))
    least_difference = expr(" + ".join(flips))
    both_sizes = expr("size_a + size_b")
    most_common = least("room_a", "room_b")
    return (
        hosts.join(members, ["bucket", "slice"])
        .where("size_a < size_b OR size_a = size_b AND set_a < set_b")
        .where(_meets_threshold(most_common, threshold, both_sizes - most_common))
        .where(
            _meets_threshold(
                both_sizes - least_difference, threshold, both_sizes + least_difference
            )
        )
        .select("set_a", "set_b", both_sizes.alias("both_sizes"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, elements: DataFrame, threshold: Fraction
) -> DataFrame:
    """`(set_a, set_b, n_common, jaccard)` of the candidates that qualify."""
    candidates = materialise(candidates)

    def films_of(side: str) -> DataFrame:
        involved = Lookup.of_keys(candidates, [side])
        return involved.join(elements.withColumnRenamed("set_id", side), how="semi")

    union = col("both_sizes") - col("n_common")
    return (
        candidates.join(films_of("set_a"), "set_a")
        .join(films_of("set_b"), ["set_b", "movie_id"], "semi")
        .groupBy("set_a", "set_b", "both_sizes")
        .agg(count("*").alias("n_common"))
        .where(_meets_threshold(col("n_common"), threshold, union))
        .select(
            "set_a", "set_b", "n_common", (col("n_common") / union).alias("jaccard")
        )
    )


def _expand_to_user_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """From pairs of sets to pairs of their users. The output of many twins is spread over tasks."""
    firsts = members.selectExpr("set_id AS set_a", "user_id AS one")
    n_slices = ceil(col("n_twins") / MEMBERS_PER_SLICE)
    seconds = members.withColumn(
        "slice", pmod(xxhash64("user_id"), n_slices)
    ).selectExpr("set_id AS set_b", "slice", "user_id AS other")
    return (
        matches.join(firsts, "set_a")
        .join(seconds.select("set_b", "slice").distinct(), "set_b")
        .repartition("set_b", "slice")
        .join(seconds, ["set_b", "slice"])
        .where("set_a != set_b OR one < other")
        .selectExpr(
            "least(one, other) AS user_a",
            "greatest(one, other) AS user_b",
            "n_common",
            "jaccard",
        )
    )


def _meets_threshold(part: Column, share: Fraction, whole: Column) -> Column:
    """`part >= share * whole`, in integers so that the boundary is exact."""
    return part * share.denominator >= whole * share.numerator
