"""Queries that use the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import traits
from halfstar.operators.catalogue import apply_edits, enrich
from halfstar.queries.definitions import (
    BASELINE_PENALTIES,
    PROBE_CTE,
    TEST_CTE,
    TRAIN_CTE,
    fit_model_ctes,
    join_effects_sql,
    rmse,
    build_query,
)
from halfstar.sources.site import read_ratings, read_table

_GENRES_SQL = """list_sort(list_distinct(
    [trim(name, ' ') FOR name IN split(lower(genres), '|') IF trim(name, ' ') != '']))"""


def enrich_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add title and genres to every rating. Both are null for movies missing from the catalogue."""
    return enrich(
        read_table(spark, sf_dir, "ratings"), read_table(spark, sf_dir, "movies")
    )


ENRICH_RATINGS_SQL = "SELECT * FROM ratings LEFT JOIN movies USING (movie_id)"


def rated_movie_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct rated movie with its title and whether it is in the catalogue."""
    rated_movies = read_ratings(spark, sf_dir).select("movie_id").distinct()
    catalogue = read_table(spark, sf_dir, "movies").selectExpr(
        "movie_id", "title", "true AS listed"
    )
    return rated_movies.join(catalogue, "movie_id", "left").fillna(False, "listed")


RATED_MOVIE_TITLES_SQL = build_query(
    TRAIN_CTE,
    """SELECT DISTINCT train.movie_id, title, movies.movie_id IS NOT NULL AS listed
       FROM train LEFT JOIN movies USING (movie_id)""",
)


def apply_movie_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the catalogue after applying all upserts and deletes."""
    edits = read_table(spark, sf_dir, "movie_edits")
    return apply_edits(read_table(spark, sf_dir, "movies"), edits)


APPLY_MOVIE_EDITS_SQL = build_query(
    """latest AS (
        SELECT DISTINCT ON (movie_id) * FROM movie_edits ORDER BY edited_at DESC, edit_id DESC)""",
    """SELECT movie_id, title, genres, edit_id FROM latest WHERE NOT removed
       UNION ALL SELECT *, NULL FROM movies ANTI JOIN latest USING (movie_id)""",
)


def genre_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the difference between each genre's mean rating and the global mean."""
    return traits.genre_effects(
        read_ratings(spark, sf_dir), read_table(spark, sf_dir, "movies")
    )


GENRE_EFFECTS_SQL = build_query(
    TRAIN_CTE,
    f"tags AS (SELECT movie_id, unnest({_GENRES_SQL}) AS genre FROM movies)",
    """SELECT genre, count(DISTINCT movie_id) AS n_films, count(*) AS n,
              avg(rating) - (SELECT avg(rating) FROM train) AS effect
       FROM train JOIN tags USING (movie_id) GROUP BY genre""",
)


def compare_catalogue_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the baseline's test RMSE with models that add a genre or release year effect."""
    train = read_ratings(spark, sf_dir)
    probe = read_ratings(spark, sf_dir, "probe_ratings")
    metrics = traits.compare_attribute_models(
        train, probe, read_table(spark, sf_dir, "movies")
    )
    return metrics.select("position", "method", "rmse", "n_scored")


def _with_attributes_sql(table: str) -> str:
    return rf"""(
        SELECT {table}.*, coalesce(array_to_string({_GENRES_SQL}, '|'), '') AS genre_set,
               coalesce(regexp_extract(title, '\(([0-9]{{4}})\) *$', 1), '') AS release_year
        FROM {table} LEFT JOIN movies USING (movie_id))"""


_ATTRIBUTE_MODELS = {
    "baseline": BASELINE_PENALTIES,
    "genres": {"genre_set": "5", **BASELINE_PENALTIES},
    "release_year": {"release_year": "5", **BASELINE_PENALTIES},
}

COMPARE_CATALOGUE_MODELS_SQL = build_query(
    TRAIN_CTE,
    PROBE_CTE,
    TEST_CTE,
    *(
        fit_model_ctes(terms, method, _with_attributes_sql("train"))
        for method, terms in _ATTRIBUTE_MODELS.items()
    ),
    " UNION ALL ".join(
        f"""SELECT {position} AS position, '{method}' AS method, {rmse(terms)} AS rmse,
                   count(*) AS n_scored
            FROM {join_effects_sql(_with_attributes_sql("test"), terms, method)}"""
        for position, (method, terms) in enumerate(_ATTRIBUTE_MODELS.items(), start=1)
    ),
)
