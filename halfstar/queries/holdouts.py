"""Queries that build holdout sets for model evaluation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.functions.periods import with_day
from halfstar.operators import splits
from halfstar.operators.copies import null_safe_anti_join
from halfstar.plans.splitting import split_ratings, write_core
from halfstar.queries.definitions import (
    AUDIT_CTE,
    NOT_NULL_PREDICATE,
    PROBE_CTE,
    RATING_COLUMNS,
    TEST_CTE,
    TRAIN_CTE,
    known,
    build_query,
)
from halfstar.sources.site import USER_MOVIE_KEY, read_ratings, read_table, table_path
from halfstar.storage.scratch import new_scratch_path


def stratified_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all ratings, flagging a seeded 10% holdout stratified by rating value."""
    return splits.stratified_holdout(read_ratings(spark, sf_dir))


def split_train_test_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the train, test and validation sets, and label every rating with its split."""
    split = split_ratings(
        spark, table_path(sf_dir, "ratings"), new_scratch_path(spark, "split")
    )
    labelled_dfs = (
        df.withColumn("split", lit(name)) for name, df in vars(split).items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def _sample_sql(source: str, salt: str) -> str:
    """Build the CTEs for `<salt>_draw`, which flags a stratified sample of `source` as `drawn`."""
    return f"""{salt}_breaks AS (
        SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS breaks
        FROM {source}),
    {salt}_strata AS (
        SELECT {RATING_COLUMNS},
               greatest(1, len([edge FOR edge IN breaks IF edge < rating])) AS stratum
        FROM {source}, {salt}_breaks),
    {salt}_draw AS MATERIALIZED (
        SELECT {RATING_COLUMNS},
               row_number() OVER (
                   PARTITION BY stratum
                   ORDER BY md5(concat_ws('|', 1, '{salt}', user_id, movie_id, ts_epoch)), rating
               ) <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS drawn
        FROM {salt}_strata)"""


def split_sql(source: str) -> str:
    """Build the CTEs for `labelled`, which assigns each row of `source` to a `split`."""
    has_known_keys = {
        salt: known("user_id", "movie_id", train=f"{salt}_draw WHERE NOT drawn")
        for salt in ("outer", "inner")
    }
    return f"""{_sample_sql(source, "outer")},
    sides AS (SELECT *, drawn AND {has_known_keys["outer"]} AS is_validation FROM outer_draw),
    {_sample_sql("(FROM sides WHERE NOT is_validation)", "inner")},
    labelled AS (
        SELECT {RATING_COLUMNS}, 'validation' AS split FROM sides WHERE is_validation
        UNION ALL
        SELECT {RATING_COLUMNS}, if(drawn, if({has_known_keys["inner"]}, 'test', 'dropped'), 'train')
        FROM inner_draw)"""


SPLIT_TRAIN_TEST_VALIDATION_SQL = build_query(
    split_sql(f"(FROM ratings WHERE {NOT_NULL_PREDICATE})"), "SELECT * FROM labelled"
)


def holdout_return_cold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return training and holdout ratings, moving rows with unseen users or movies to training."""
    holdout_df = read_ratings(spark, sf_dir, "audit_ratings")
    return splits.reassign_cold_start_rows(holdout_df, read_ratings(spark, sf_dir))


HOLDOUT_RETURN_COLD_SQL = build_query(
    TRAIN_CTE,
    AUDIT_CTE,
    f"marked AS (SELECT *, {known('user_id', 'movie_id')} AS warm FROM audit)",
    f"""SELECT {RATING_COLUMNS}, 'dev' AS side, false AS returned FROM train
        UNION ALL SELECT {RATING_COLUMNS}, if(warm, 'validation', 'dev'), NOT warm FROM marked""",
)


def holdout_drop_cold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the test set: probe ratings whose user and movie both occur in training."""
    holdout_df = read_ratings(spark, sf_dir, "probe_ratings")
    return splits.drop_cold_start_rows(holdout_df, read_ratings(spark, sf_dir))


HOLDOUT_DROP_COLD_SQL = build_query(
    TRAIN_CTE, PROBE_CTE, TEST_CTE, f"SELECT {RATING_COLUMNS} FROM test"
)


def align_validation_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation ratings whose movie, user and day all occur in training."""
    holdout_df = with_day(read_ratings(spark, sf_dir, "audit_ratings"))
    train_df = with_day(read_ratings(spark, sf_dir))
    return splits.drop_cold_start_rows(
        holdout_df, train_df, ["movie_id", "day", "user_id"]
    )


ALIGN_VALIDATION_SET_SQL = build_query(
    TRAIN_CTE,
    AUDIT_CTE,
    f"SELECT {RATING_COLUMNS}, day FROM audit WHERE {known('user_id', 'movie_id', 'day')}",
)


def holdout_rows_not_in_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the probe rows with no exact, null-safe match in the training data."""
    holdout_df = read_table(spark, sf_dir, "probe_ratings")
    return null_safe_anti_join(holdout_df, read_table(spark, sf_dir, "ratings"))


HOLDOUT_ROWS_NOT_IN_TRAINING_SQL = """
    SELECT * FROM probe_ratings p ANTI JOIN ratings r
    ON p.user_id IS NOT DISTINCT FROM r.user_id AND p.movie_id IS NOT DISTINCT FROM r.movie_id
    AND p.rating IS NOT DISTINCT FROM r.rating AND p.ts_epoch IS NOT DISTINCT FROM r.ts_epoch"""


def dense_rating_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the 5-core (at least five movies per user and users per movie) and flag its ratings."""
    return write_core(
        read_ratings(spark, sf_dir), new_scratch_path(spark, "core"), 5, 5
    )


_IS_DENSE = " AND ".join(
    f"count(*) OVER (PARTITION BY {key}) >= 5" for key in USER_MOVIE_KEY
)

DENSE_RATING_CORE_SQL = build_query(
    f"RECURSIVE {TRAIN_CTE}",
    f"""peeled AS (
        SELECT 0 AS step, user_id, movie_id, {_IS_DENSE} AS is_dense
        FROM (SELECT DISTINCT user_id, movie_id FROM train)
        UNION ALL
        SELECT step + 1, user_id, movie_id, {_IS_DENSE}
        FROM (FROM peeled QUALIFY is_dense AND NOT bool_and(is_dense) OVER ()))""",
    "core AS (FROM peeled QUALIFY bool_and(is_dense) OVER (PARTITION BY step))",
    f"""SELECT {RATING_COLUMNS}, step IS NOT NULL AS in_core
        FROM train LEFT JOIN core USING (user_id, movie_id)""",
)
