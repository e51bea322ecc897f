"""Queries that profile the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds

from halfstar.functions.periods import with_periods
from halfstar.operators import profiles
from halfstar.operators.circles import find_rating_components
from halfstar.operators.similar_users import find_similar_users
from halfstar.queries.definitions import (
    TIMESTAMP_EXPR,
    PERIOD_EXPRS,
    TRAIN_CTE,
    build_query,
)
from halfstar.sources.site import read_ratings, read_table


def profile_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rating, user and movie counts and the mean rating."""
    return profiles.profile(read_ratings(spark, sf_dir))


PROFILE_RATINGS_SQL = build_query(
    TRAIN_CTE,
    """SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
              count(DISTINCT movie_id) AS n_films, avg(rating) AS mean_rating
       FROM train""",
)


def rating_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count incomplete rows, duplicates, re-ratings, unset timestamps and unmatched movie IDs."""
    return profiles.audit(
        read_table(spark, sf_dir, "ratings"), read_table(spark, sf_dir, "movies")
    )


RATING_QUALITY_SQL = build_query(
    TRAIN_CTE,
    """SELECT (SELECT count(*) FROM ratings) AS n_rows,
              (SELECT count(*) FROM ratings) - count(*) AS n_incomplete,
              count(*) - count(DISTINCT (user_id, movie_id, rating, ts_epoch)) AS n_copies,
              count(*) - n_copies - count(DISTINCT (user_id, movie_id)) AS n_rerated,
              count(*) FILTER (ts_epoch <= 0) AS n_unset_clock,
              count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS n_unlisted
       FROM train""",
)


def most_rated_films(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most-rated movies, including ties."""
    return profiles.most_rated(
        read_ratings(spark, sf_dir), read_table(spark, sf_dir, "movies")
    )


MOST_RATED_FILMS_SQL = build_query(
    TRAIN_CTE,
    """SELECT movie_id, title, count(*) AS n FROM train LEFT JOIN movies USING (movie_id)
       GROUP BY movie_id, title QUALIFY rank() OVER (ORDER BY n DESC) <= 5""",
)


def user_movie_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot each user's mean ratings of the five most-rated movies into one column per movie."""
    return profiles.top_movie_matrix(read_ratings(spark, sf_dir))


USER_MOVIE_MATRIX_SQL = build_query(
    TRAIN_CTE,
    """places AS (
        SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
        FROM train GROUP BY movie_id)""",
    f"""SELECT user_id,
            {", ".join(f"avg(rating) FILTER (place = {i}) AS movie_{i}" for i in range(1, 6))}
        FROM train JOIN places USING (movie_id) WHERE place <= 5 GROUP BY user_id""",
)


def user_activity_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of rating counts per user, with 30 log-scale bins."""
    return profiles.activity_histogram(
        read_ratings(spark, sf_dir), "user_id", "n_users"
    )


def movie_popularity_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of rating counts per movie, with 30 log-scale bins."""
    return profiles.activity_histogram(
        read_ratings(spark, sf_dir), "movie_id", "n_films"
    )


def _histogram_sql(key: str, count_alias: str) -> str:
    return build_query(
        TRAIN_CTE,
        f"counts AS (SELECT count(*) AS n, log10(n) AS x FROM train GROUP BY {key})",
        "width AS (SELECT if(max(x) = min(x), 0.1, (max(x) - min(x)) / 29) AS w FROM counts)",
        "binned AS (SELECT n, w, ceil(round(x / w, 9) - 0.5)::INT AS bin FROM counts, width)",
        f"""SELECT bin, pow(10, (bin - 0.5) * w) AS lo, pow(10, (bin + 0.5) * w) AS hi,
                   count(*) AS {count_alias}, sum(n)::BIGINT AS n_ratings
            FROM binned GROUP BY bin, w""",
    )


USER_ACTIVITY_HISTOGRAM_SQL = _histogram_sql("user_id", "n_users")
MOVIE_POPULARITY_HISTOGRAM_SQL = _histogram_sql("movie_id", "n_films")


def rating_time_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every row with its timestamp and its nearest day, week, month and year."""
    ratings_df = read_table(spark, sf_dir, "ratings")
    return with_periods(ratings_df.withColumn("ts", timestamp_seconds("ts_epoch")))


RATING_TIME_BUCKETS_SQL = (
    f"SELECT *, {TIMESTAMP_EXPR} AS ts, {PERIOD_EXPRS} FROM ratings"
)


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use sketches to find heavy hitters: users and movies with at least 0.5% of all ratings."""
    keys = {"user": "user_id", "movie": "movie_id"}
    return profiles.heavy_keys(read_ratings(spark, sf_dir), keys)


def approx_similar_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of active users who rated nearly the same movies, such as duplicate accounts."""
    return find_similar_users(read_ratings(spark, sf_dir))


def closed_rating_circles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the connected components of the user-movie rating graph, with their sizes."""
    return find_rating_components(read_ratings(spark, sf_dir))
