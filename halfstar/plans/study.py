"""End-to-end study pipeline, from the raw archive to the leaderboard and report data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import cache, cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, lit

from halfstar.functions.periods import with_day
from halfstar.models.additive import AdditiveModel
from halfstar.models.evaluation import compare_unpenalised, validate
from halfstar.models.grid import PENALTY_GRID
from halfstar.models.rankings import build_ranking_report
from halfstar.models.summaries import compare_shrinkage
from halfstar.models.time_effects import COARSE_UNITS
from halfstar.operators.profiles import (
    PANEL_USERS,
    activity_histogram,
    panel_cells,
    panel_pages,
    profile,
)
from halfstar.operators.splits import (
    HOLDOUT_FRACTION,
    SEED,
    Split,
    split_by_sample_keys,
    store_with_tickets,
)
from halfstar.plans.ingest import read_catalogue
from halfstar.plans.splitting import write_split
from halfstar.plans.training import METHODS, Training
from halfstar.session import run_concurrently
from halfstar.sources.archive import validate_rating_lines, read_lines
from halfstar.storage.stages import BuildFn, StageCache

LEADERBOARD_ORDER = (
    "mean",
    "movie",
    "user",
    "day",
    *COARSE_UNITS,
    *METHODS,
    "validation",
)


@dataclass(frozen=True)
class StudySettings:
    """The random seed and fraction used for each of the two holdouts, and the penalty grid."""

    seed: int = SEED
    share: Fraction = HOLDOUT_FRACTION
    grid: tuple[float, ...] = PENALTY_GRID


def run_study(
    spark: SparkSession,
    rating_files: str,
    catalogue_file: str,
    output: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Split, fit, tune and validate. Returns `(position, method, lam, rmse, n_scored)`."""
    return Study(spark, rating_files, catalogue_file, output, settings).leaderboard


def write_report(
    spark: SparkSession,
    rating_files: str,
    catalogue_file: str,
    output: str,
    settings: StudySettings = StudySettings(),
    panel: Sequence[int] = PANEL_USERS,
) -> DataFrame:
    """Write the data for every table and chart under `report/`. Returns `(section, n_rows)`.

    Ratings by the users in `panel` are also written to the wide table `panel` for display.
    """
    return Study(spark, rating_files, catalogue_file, output, settings).write_report(
        panel
    )


class Study:
    """Study pipeline. Each property is a stage, written to `output` once and reused on restart.

    The splits contain only the four rating columns. Titles are joined from `catalogue` onto the
    few rows that need them, rather than carried through every scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        rating_files: str,
        catalogue_file: str,
        output: str,
        settings: StudySettings = StudySettings(),
    ) -> None:
        self._spark = spark
        self._rating_files = rating_files
        self._catalogue_file = catalogue_file
        self._settings = settings
        self._stages = StageCache(
            spark, output, [rating_files, catalogue_file], **asdict(settings)
        )

    @cached_property
    def catalogue(self) -> DataFrame:
        read = partial(read_catalogue, self._spark, self._catalogue_file)
        return self._stages.table("catalogue", read)

    @cached_property
    def split(self) -> Split:
        """The splits of the valid ratings. The same file scan also populates `quarantine`."""
        lines = validate_rating_lines(read_lines(self._spark, self._rating_files))
        seed = self._settings.seed
        holdout_fraction = self._settings.share
        get_keyed_rows = cache(
            partial(store_with_tickets, lines, holdout_fraction, seed)
        )

        def get_bad_lines() -> DataFrame:
            return get_keyed_rows().where("rating IS NULL").select("bad_line")

        def build_split() -> Split:
            valid_ratings = (
                get_keyed_rows().where("rating IS NOT NULL").drop("bad_line")
            )
            return split_by_sample_keys(valid_ratings, holdout_fraction, seed)

        def write_quarantine_and_split() -> Split:
            self._stages.table("quarantine", get_bad_lines, "text")
            return write_split(self._stages, build_split)

        return run_concurrently(
            self._spark, [write_quarantine_and_split, lambda: self.catalogue]
        )[0]

    @cached_property
    def training(self) -> Training:
        return Training(
            self.split.train, self.split.test, self._stages, self._settings.grid
        )

    @cached_property
    def raw_model(self) -> AdditiveModel:
        """The unregularised model with movie, user and day effects."""
        return self.training.model([0] * len(METHODS))

    @property
    def final_model(self) -> AdditiveModel:
        return self.training.final_model

    @cached_property
    def comparison(self) -> DataFrame:
        """The test errors of the seven unregularised models."""

        def build_comparison() -> DataFrame:
            base_model = self.raw_model.up_to("user")
            return compare_unpenalised(base_model, self.split.train, self.split.test)

        return self._stages.table("comparison", build_comparison)

    @cached_property
    def leaderboard(self) -> DataFrame:
        return self._stages.table("leaderboard", self._build_leaderboard)

    def write_report(self, panel: Sequence[int]) -> DataFrame:
        """Write all report sections, then write and return a manifest of their row counts."""
        stages = self._stages.also_by(panel=sorted(panel))
        builders = self._sections(panel)
        tables = stages.tables(
            {f"report/{name}": build for name, build in builders.items()}
        )
        sections = dict(zip(builders, tables.values()))
        for name, page in panel_pages(sections["panel_rating_matrix"]):
            stages.table(name, partial(page.coalesce, 1))

        def count_rows() -> DataFrame:
            counts = (
                df.agg(lit(name).alias("section"), count("*").alias("n_rows"))
                for name, df in sections.items()
            )
            return reduce(DataFrame.unionByName, counts).coalesce(1)

        return stages.table("report/manifest", count_rows)

    def _build_leaderboard(self) -> DataFrame:
        # Tune first, because the grid fit also produces the unregularised effects.
        tuning_results = self.training.penalties
        jobs = [lambda: self.comparison, lambda: self.final_model]
        comparison, final_model = run_concurrently(self._spark, jobs)
        validation = validate(final_model, with_day(self.split.validation))
        results = [
            comparison,
            tuning_results,
            validation.withColumn("method", lit("validation")),
        ]
        position = array_position(lit(list(LEADERBOARD_ORDER)), col("method")).cast(
            "int"
        )
        return (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
            .select(position.alias("position"), "method", "lam", "rmse", "n_scored")
            .coalesce(1)
            .sortWithinPartitions("position")
        )

    def _sections(self, panel: Sequence[int]) -> dict[str, BuildFn]:
        train = self.split.train
        training = self.training
        catalogue = self.catalogue

        def make_shrinkage_builder(term: str) -> BuildFn:
            return lambda: compare_shrinkage(self.raw_model, self.final_model, term)

        return {
            "profile_ratings": lambda: profile(train),
            "panel_rating_matrix": lambda: panel_cells(train, catalogue, panel),
            "movie_popularity_histogram": lambda: activity_histogram(
                train, "movie_id", "n_films"
            ),
            "user_activity_histogram": lambda: activity_histogram(
                train, "user_id", "n_users"
            ),
            "sweep_movie": lambda: training.curves["movie_reg"],
            "sweep_movie_user": lambda: training.curves["user_reg"],
            "sweep_movie_user_day": lambda: training.curves["day_reg"],
            "compare_additive_models": lambda: self.comparison,
            "best_worst_films": lambda: build_ranking_report(self.raw_model, catalogue),
            "best_worst_films_regularised": lambda: build_ranking_report(
                self.final_model, catalogue
            ),
            "shrinkage_films": make_shrinkage_builder("movie"),
            "shrinkage_users": make_shrinkage_builder("user"),
            "shrinkage_days": make_shrinkage_builder("day"),
            "conclusion": lambda: self.leaderboard.where(
                ~col("method").isin(*COARSE_UNITS)
            ),
        }
