"""Films in order of merit: best and worst lists, and personal lists with their evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
)

from halfstar.functions.numeric import double, shrunk_mean, snap_to_zero, stable
from halfstar.models.additive import DEFAULT_PENALTY, MOVIE, AdditiveModel, fit_effects
from halfstar.operators.lookup import Lookup, count_keys
from halfstar.operators.ordering import with_rank
from halfstar.sources.site import PAIR
from halfstar.storage.scratch import materialise

LIST_LENGTH = 10
LIKED_FROM_STARS = 4.0
RANKERS = ("raw", "shrunk", "popular")


def best_and_worst(
    model: AdditiveModel, catalogue: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """`(side, rank, movie_id, title, b_movie, n)` for the `k` highest and lowest movie effects.

    Ties go to the smaller id. Titles are joined after the cut; an unlisted movie has none.
    """
    effects = model.effect("movie").table.rows

    def side(name: str, sign: int) -> DataFrame:
        ordered = effects.withColumn("key", sign * stable(col("b_movie")))
        return ordered.orderBy("key", "movie_id").limit(k).withColumn("side", lit(name))

    in_order = Window.partitionBy("side").orderBy("key", "movie_id")
    return (
        side("best", -1)
        .unionByName(side("worst", 1))
        .withColumn("rank", row_number().over(in_order))
        .join(catalogue.select("movie_id", "title"), "movie_id", "left")
        .select("side", "rank", "movie_id", "title", "b_movie", "n")
    )


def film_chart(model: AdditiveModel, catalogue: DataFrame) -> DataFrame:
    """`best_and_worst` as a report prints it: without rounding noise, with the penalty `lam`."""
    ranked = snap_to_zero(best_and_worst(model, catalogue), "b_movie")
    return ranked.withColumn("lam", double(model.effect("movie").term.penalty))


def rank_films(
    train: DataFrame, rankers: Sequence[str] = RANKERS, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """`(ranker, rank, movie_id, n)`, stored: every rated movie under each ranker.

    'raw' and 'shrunk' order by the movie effect without and with the penalty, and 'popular' by the
    number of ratings. Ties go to the smaller id.
    """
    effects = fit_effects(train, [MOVIE]).effect("movie").table.rows
    n, effect = col("n"), col("b_movie")
    scores = effects.withColumns(
        {
            "raw": stable(effect),
            "shrunk": stable(shrunk_mean(effect * n, n, penalty)),
            "popular": n.cast("double"),
        }
    ).unpivot(["movie_id", "n"], list(rankers), "ranker", "score")
    ranked = with_rank(scores, ["ranker"], [desc("score"), "movie_id"])
    return materialise(ranked.select("ranker", "rank", "movie_id", "n"))


def recommend(
    train: DataFrame, ranker: str = "shrunk", k: int = LIST_LENGTH
) -> DataFrame:
    """`(user_id, position, movie_id)`: each user's first `k` unrated films under one ranker."""
    users = count_keys(train, ["user_id"])["user_id"]
    return personal_lists(train, users, [ranker], k).drop("ranker")


def personal_lists(
    train: DataFrame, users: Lookup, rankers: Sequence[str], k: int
) -> DataFrame:
    """`(ranker, user_id, position, movie_id)`: the first `k` films that a user has not rated.

    `users` says who gets lists, with an `n` no smaller than their number of rated films. Users are
    never paired with the catalogue. A list is read off the gaps between the ranks of the user's
    rated films, and no rank beyond `n + k` can bear on it.
    """
    ranking = rank_films(train, rankers)
    places = collect_list(struct("ranker", "rank")).alias("places")
    by_movie = Lookup.store(ranking.groupBy("movie_id", "n").agg(places), ["movie_id"])
    rated = (
        by_movie.join(users.join(train, "n", how="inner"), "places", how="inner")
        .select("user_id", "n", inline("places"))
        .where(col("rank") <= col("n") + k)
        .select("user_id", "ranker", "rank")
        .distinct()
    )
    before_the_first = users.rows.select("user_id", explode(lit(list(rankers))), lit(0))

    in_order = Window.partitionBy("user_id", "ranker").orderBy("rank")
    gaps = rated.union(before_the_first).withColumns(
        {
            "n_skipped": row_number().over(in_order) - 1,
            "next_rank": lead("rank", default=by_movie.n_keys + 1).over(in_order),
        }
    )
    first = expr("rank + 1 - n_skipped")
    last = least(expr("next_rank - 1 - n_skipped"), lit(k))
    listed = (
        gaps.where(first <= last)
        .withColumn("position", explode(sequence(first, last)))
        .withColumn("rank", expr("position + n_skipped"))
    )
    by_rank = Lookup.measure(ranking, ["ranker", "rank"]).weighted_by(listed)
    return by_rank.join(listed, "movie_id").select(
        "ranker", "user_id", col("position").cast("int"), "movie_id"
    )


def evaluate_rankers(
    train: DataFrame, test: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Precision, recall and reciprocal rank of each ranker's personal lists.

    A user likes the films that they rate highly in `test` and lack in `train`. Averages are over
    the `n_users` users of `train` who like something.
    """
    likes = test.where(col("rating") >= LIKED_FROM_STARS).selectExpr(*PAIR, "0 AS n")
    pairs = train.selectExpr(*PAIR, "1 AS n").unionByName(likes)
    pairs = materialise(pairs.groupBy(*PAIR).agg(F.sum("n").alias("n")))
    users = pairs.groupBy("user_id").agg(
        F.sum("n").alias("n"), count_if(col("n") == 0).alias("n_liked")
    )
    judged = Lookup.store(users.where("n > 0 AND n_liked > 0"), ["user_id"])
    liked = judged.join(pairs.where("n = 0"), "n_liked", how="inner")

    per_user = (
        personal_lists(train, judged, RANKERS, k)
        .join(liked, list(PAIR))
        .groupBy("ranker", "user_id", "n_liked")
        .agg(count("*").alias("n_hits"), F.min("position").alias("first_hit"))
    )
    measures = {
        f"precision_at_{k}": col("n_hits") / k,
        f"recall_at_{k}": col("n_hits") / col("n_liked"),
        "reciprocal_rank": 1 / col("first_hit"),
    }
    sums = per_user.groupBy("ranker").agg(
        *(F.sum(v).alias(name) for name, v in measures.items())
    )
    n_users = lit(judged.n_keys).cast("bigint")
    rankers = train.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(RANKERS))).alias("ranker")
    )
    return rankers.join(sums, "ranker", "left").select(
        "ranker",
        n_users.alias("n_users"),
        *(
            try_divide(coalesce(name, lit(0.0)), n_users).alias(name)
            for name in measures
        ),
    )
