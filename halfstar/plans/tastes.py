"""Write user recommendations, cold-start factors and genre preference clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import transform

from halfstar.functions.numeric import snap_to_zero, snapped_to_zero
from halfstar.models.additive import DEFAULT_PENALTY
from halfstar.models.factors import FactorModel
from halfstar.models.genre_tastes import (
    MAX_GENRES,
    N_GROUPS,
    compute_genre_preferences,
    taste_groups,
)
from halfstar.models.newcomers import fit_cold_start_factors, add_cold_start_factors
from halfstar.models.personal import recommend_for_all_users
from halfstar.models.rankings import DEFAULT_TOP_K
from halfstar.sources.site import load_ratings
from halfstar.storage.files import join_path
from halfstar.storage.scratch import materialise
from halfstar.storage.stages import read_or_build_table
from halfstar.storage.tables import Table


def write_recommendations(
    spark: SparkSession,
    ratings_path: str,
    model_path: str,
    output: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Write top-k recommendations per user from a saved factor model, overwriting earlier output."""

    def build() -> DataFrame:
        model = FactorModel.load(spark, model_path)
        return recommend_for_all_users(model, load_ratings(spark, ratings_path), k)

    return read_or_build_table(
        spark, output, [ratings_path, model_path], build, job="lists", k=k
    )


def fold_in(
    ratings: DataFrame, model_path: str, output: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit and return cold-start factors from `ratings`, saving the extended model to `output`."""
    model = FactorModel.load(ratings.sparkSession, model_path)
    fitted = snap_to_zero(fit_cold_start_factors(model, ratings, penalty), "effect")
    new_factors = materialise(
        fitted.withColumn("factors", transform("factors", snapped_to_zero))
    )
    add_cold_start_factors(model, new_factors).save(ratings.sparkSession, output)
    return new_factors


def write_preference_clusters(
    ratings: DataFrame,
    catalogue: DataFrame,
    output: str,
    k: int = N_GROUPS,
    max_genres: int = MAX_GENRES,
) -> DataFrame:
    """Cluster users and write the `tastes`, `centres` and `members` tables. Returns `members`."""

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        table = Table(ratings.sparkSession, join_path(output, name))
        table.replace(df)
        return table.read()

    clusters = taste_groups(
        write_and_reload("tastes", compute_genre_preferences(ratings, catalogue)),
        k,
        max_genres,
    )
    write_and_reload("centres", clusters.centres)
    return write_and_reload("members", clusters.members)
