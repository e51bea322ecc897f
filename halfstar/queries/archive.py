"""Queries over the raw archive lines in the `rating_lines` and `movie_lines` tables."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count

from halfstar.models.additive import MOVIE
from halfstar.models.genre_tastes import compute_genre_preferences
from halfstar.models.rankings import build_ranking_report
from halfstar.operators.catalogue import deduplicate_movies
from halfstar.operators.profiles import panel_cells, panel_pages
from halfstar.operators.splits import three_way_split
from halfstar.plans.ingest import convert_to_tsv
from halfstar.plans.tastes import write_preference_clusters
from halfstar.plans.training import fit_raw_and_tuned
from halfstar.queries.definitions import (
    ARCHIVE_CTES,
    BASELINE_PENALTIES,
    TUNING_CURVE_CTES,
    TEST_CTE,
    TUNED_PENALTIES,
    fit_model_ctes,
    join_effects_sql,
    predicted,
    snap_to_zero_sql,
    build_query,
    valid_ratings_cte,
)
from halfstar.queries.holdouts import split_sql
from halfstar.queries.recommendations import best_and_worst_sql
from halfstar.sources.archive import parse_movie_lines, parse_rating_lines
from halfstar.sources.site import read_table
from halfstar.storage.files import join_path
from halfstar.storage.scratch import materialise, new_scratch_path
from halfstar.storage.tables import Table


def _load_ratings_and_catalogue(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid ratings, materialised to avoid reparsing, and the deduplicated catalogue."""
    ratings = materialise(parse_rating_lines(read_table(spark, sf_dir, "rating_lines")))
    return ratings, deduplicate_movies(
        parse_movie_lines(read_table(spark, sf_dir, "movie_lines"))
    )


def convert_rating_files_to_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every rating file as TSV and return the lines with their field counts."""
    lines = read_table(spark, sf_dir, "rating_lines")
    tsv_lines = convert_to_tsv(lines, new_scratch_path(spark, "tsv"), source="file_id")
    return tsv_lines.withColumn("n_fields", regexp_count("tsv_line", lit("\t")) + 1)


CONVERT_RATING_FILES_TO_TSV_SQL = """
    SELECT file_id, replace(line, '::', chr(9)) AS tsv_line,
           len(split(tsv_line, chr(9)))::INT AS n_fields
    FROM rating_lines"""


def panel_rating_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all users' ratings of the most-rated movies, and write a wide table for panel users."""
    cells = materialise(panel_cells(*_load_ratings_and_catalogue(spark, sf_dir)))
    output = new_scratch_path(spark, "panel")
    for name, page in panel_pages(cells):
        Table(spark, join_path(output, name)).replace(page)
    return cells


PANEL_RATING_MATRIX_SQL = build_query(
    ARCHIVE_CTES,
    """top AS (
        SELECT movie_id FROM archived GROUP BY movie_id
        QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 5)""",
    "users AS (SELECT DISTINCT user_id FROM archived JOIN top USING (movie_id))",
    """SELECT user_id, movie_id, title, count(rating) AS n, avg(rating) AS rating,
              user_id BETWEEN 1 AND 20 AS in_panel
       FROM (FROM users, top) LEFT JOIN archived USING (user_id, movie_id)
           LEFT JOIN catalogue USING (movie_id)
       GROUP BY user_id, movie_id, title""",
)


def best_worst_films_regularised(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the train split's top and bottom ten movies, with the penalty tuned on the test split."""
    ratings, catalogue = _load_ratings_and_catalogue(spark, sf_dir)
    split = three_way_split(ratings)
    _, model = fit_raw_and_tuned(split.train, split.test, MOVIE)
    return build_ranking_report(model, catalogue)


BEST_WORST_FILMS_REGULARISED_SQL = build_query(
    ARCHIVE_CTES,
    split_sql("archived"),
    valid_ratings_cte("train", "(FROM labelled WHERE split = 'train')"),
    valid_ratings_cte("probe", "(FROM labelled WHERE split = 'test')"),
    TEST_CTE,
    TUNING_CURVE_CTES,
    fit_model_ctes({"movie": TUNED_PENALTIES["movie"]}, "final"),
    f"SELECT *, {TUNED_PENALTIES['movie']} AS lam FROM ({best_and_worst_sql('final_movie', 'catalogue')})",
)


def user_genre_tastes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's genre preferences from the residuals after movie and user effects."""
    return compute_genre_preferences(*_load_ratings_and_catalogue(spark, sf_dir))


USER_GENRE_TASTES_SQL = build_query(
    ARCHIVE_CTES,
    fit_model_ctes(BASELINE_PENALTIES, rows="archived"),
    f"""genres AS (
        SELECT DISTINCT movie_id,
               translate(trim(piece, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS genre
        FROM (SELECT movie_id, unnest(split(genres, '|')) AS piece FROM catalogue))""",
    f"""SELECT user_id, genre, count(*) AS n,
               {snap_to_zero_sql(f"sum(rating - {predicted(BASELINE_PENALTIES)}) / (count(*) + 5)")} AS taste
        FROM {join_effects_sql("archived", BASELINE_PENALTIES)} JOIN genres USING (movie_id)
        WHERE genre != '' AND NOT contains(genre, ':') GROUP BY user_id, genre""",
)


def user_taste_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each user to one of eight genre preference clusters, with the distance to its centroid."""
    output = new_scratch_path(spark, "taste-groups")
    return write_preference_clusters(
        *_load_ratings_and_catalogue(spark, sf_dir), output
    )
