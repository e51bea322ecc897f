"""Queries that rank movies globally or per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import rankings
from halfstar.models.additive import MOVIE, fit_effects
from halfstar.plans.training import fit_raw_and_tuned
from halfstar.queries.definitions import (
    FINAL_MODEL_CTES,
    PROBE_CTE,
    RAW_PENALTIES,
    TRAIN_CTE,
    fit_model_ctes,
    build_query,
)
from halfstar.sources.site import read_ratings, read_table


def best_worst_films(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top and bottom ten movies by raw effect. Most of them have a single rating."""
    model = fit_effects(read_ratings(spark, sf_dir), [MOVIE])
    return rankings.get_top_and_bottom_movies(
        model, read_table(spark, sf_dir, "movies")
    )


def best_worst_site_films_regularised(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top and bottom ten movies after the tuned penalty shrinks small-sample effects."""
    probe_df = read_ratings(spark, sf_dir, "probe_ratings")
    _, model = fit_raw_and_tuned(read_ratings(spark, sf_dir), probe_df, MOVIE)
    return rankings.get_top_and_bottom_movies(
        model, read_table(spark, sf_dir, "movies")
    )


def best_and_worst_sql(effects_table: str, movies_table: str = "movies") -> str:
    return f"""
        SELECT side,
               row_number() OVER (
                   PARTITION BY side ORDER BY sign * round(b_movie, 9), movie_id)::INT AS rank,
               movie_id, title, b_movie, n_movie AS n
        FROM {effects_table} LEFT JOIN {movies_table} USING (movie_id),
             (VALUES ('best', -1), ('worst', 1)) AS sides(side, sign)
        QUALIFY rank <= 10"""


BEST_WORST_FILMS_SQL = build_query(
    TRAIN_CTE, fit_model_ctes(RAW_PENALTIES), best_and_worst_sql("fit_movie")
)
BEST_WORST_SITE_FILMS_REGULARISED_SQL = build_query(
    FINAL_MODEL_CTES, best_and_worst_sql("final_movie")
)


def recommend_films(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten movies each user has not rated, ranked by regularised effect."""
    return rankings.recommend(read_ratings(spark, sf_dir))


_RECOMMENDATION_CTES = """seen AS (SELECT DISTINCT user_id, movie_id FROM train),
    totals AS (
        SELECT movie_id, count(*) AS n, sum(rating - (SELECT avg(rating) FROM train)) AS total
        FROM train GROUP BY movie_id),
    scores AS (
        SELECT movie_id, unnest(['raw', 'shrunk', 'popular']) AS ranker,
               unnest([round(total / n, 9), round(total / (n + 5), 9), n]) AS score
        FROM totals),
    ranking AS (
        SELECT *, row_number() OVER (PARTITION BY ranker ORDER BY score DESC, movie_id) AS place
        FROM scores),
    lists AS (
        SELECT ranker, user_id, movie_id,
               row_number() OVER (PARTITION BY ranker, user_id ORDER BY place)::INT AS position
        FROM (SELECT user_id, count(*) AS n_seen FROM seen GROUP BY user_id)
            JOIN ranking ON place <= n_seen + 10 ANTI JOIN seen USING (user_id, movie_id)
        QUALIFY position <= 10)"""

RECOMMEND_FILMS_SQL = build_query(
    TRAIN_CTE,
    _RECOMMENDATION_CTES,
    "SELECT user_id, position, movie_id FROM lists WHERE ranker = 'shrunk'",
)


def evaluate_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and MRR at 10 for the raw, regularised and popularity rankers."""
    probe_df = read_ratings(spark, sf_dir, "probe_ratings")
    return rankings.evaluate_rankers(read_ratings(spark, sf_dir), probe_df)


EVALUATE_RECOMMENDATIONS_SQL = build_query(
    TRAIN_CTE,
    PROBE_CTE,
    _RECOMMENDATION_CTES,
    """liked AS (
        SELECT DISTINCT user_id, movie_id
        FROM probe SEMI JOIN seen USING (user_id) ANTI JOIN seen AS own USING (user_id, movie_id)
        WHERE rating >= 4)""",
    "rankers AS (SELECT unnest(['raw', 'shrunk', 'popular']) AS ranker)",
    """per_user AS (
        SELECT ranker, user_id, count(position) AS hits, count(*) AS n_liked,
               coalesce(1 / min(position), 0) AS reciprocal
        FROM (FROM liked, rankers) LEFT JOIN lists USING (ranker, user_id, movie_id)
        GROUP BY ranker, user_id)""",
    """SELECT ranker, count(user_id) AS n_users, avg(hits / 10) AS precision_at_10,
              avg(hits / n_liked) AS recall_at_10, avg(reciprocal) AS reciprocal_rank
       FROM rankers LEFT JOIN per_user USING (ranker) GROUP BY ranker""",
)
