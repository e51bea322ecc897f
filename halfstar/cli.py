"""Run a job from the command line. Inputs are Parquet, except for '::'-delimited archive files."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.additive import DEFAULT_PENALTY, fit_baseline
from halfstar.models.factors import FactorSettings, fit_factors
from halfstar.models.genre_tastes import MAX_GENRES, N_GROUPS
from halfstar.models.grid import PENALTY_GRID
from halfstar.models.rankings import DEFAULT_TOP_K, recommend
from halfstar.models.store import load_model
from halfstar.models.three_way import ThreeWaySettings
from halfstar.operators.catalogue import deduplicate_movies
from halfstar.operators.cores import MIN_SUPPORT
from halfstar.operators.profiles import PANEL_USERS, panel_cells, panel_pages
from halfstar.operators.splits import HOLDOUT_FRACTION, SEED
from halfstar.plans import (
    ingest,
    promotion,
    refinement,
    scoring,
    splitting,
    study,
    tastes,
    updates,
)
from halfstar.plans.sensitivity import run_sensitivity
from halfstar.plans.training import Training
from halfstar.session import build_session
from halfstar.sources.site import FEED_SCHEMA, MOVIE_SCHEMA, load, load_ratings
from halfstar.storage.files import join_path
from halfstar.storage.scratch import materialise, release_scratch
from halfstar.storage.tables import Table
from halfstar.streaming import monitors, profiles
from halfstar.streaming.ingest import start_ingest
from halfstar.streaming.requests import start_outcomes, start_scoring
from halfstar.streaming.runtime import (
    await_queries,
    read_feed_stream,
    read_line_stream,
    read_request_stream,
)

# A command returns a short summary DataFrame to print, or None.
Command = Callable[..., DataFrame | None]

Numbers = tuple[float, ...]

COMMANDS: dict[str, Command] = {}


def command(function: Command) -> Command:
    """Register a function as a subcommand. Parameters with defaults become options."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def ingest_ratings(spark: SparkSession, rating_files: str, output: str) -> DataFrame:
    """Ingest '::'-delimited rating files, quarantine invalid lines, and print the output paths."""
    result = ingest.ingest_ratings(spark, rating_files, output)
    folders = [
        ("ratings", result.ratings_folder),
        ("quarantine", result.quarantine_folder),
    ]
    return spark.createDataFrame(folders, "table STRING, folder STRING")


@command
def ingest_catalogue(spark: SparkSession, catalogue_file: str, output: str) -> None:
    """Ingest the '::'-delimited catalogue into a typed table."""
    ingest.ingest_catalogue(spark, catalogue_file, output)


@command
def enrich(
    spark: SparkSession, rating_files: str, catalogue_file: str, output: str
) -> None:
    """Write the archive's ratings enriched with titles and genres."""
    ingest.build_enriched(spark, rating_files, catalogue_file, output)


@command
def to_tsv(spark: SparkSession, rating_files: str, output: str) -> None:
    """Convert '::'-delimited files to tab-separated text."""
    ingest.convert_files_to_tsv(spark, rating_files, output)


@command
def show_panel(
    spark: SparkSession, ratings: str, catalogue: str, panel: Numbers = PANEL_USERS
) -> None:
    """Print the panel users' ratings of the most-rated movies, one column per title."""
    movies_df = deduplicate_movies(load(spark, catalogue, MOVIE_SCHEMA))
    cells_df = materialise(panel_cells(load_ratings(spark, ratings), movies_df, panel))
    for _, page_df in panel_pages(cells_df):
        page_df.orderBy("user_id").show(len(panel), truncate=False)


@command
def split(
    spark: SparkSession,
    ratings: str,
    output: str,
    seed: int = SEED,
    share: Fraction = HOLDOUT_FRACTION,
) -> None:
    """Write stratified train, test and validation sets."""
    splitting.split_ratings(spark, ratings, output, seed, share)


@command
def dense_core(
    spark: SparkSession,
    ratings: str,
    output: str,
    min_films: int = MIN_SUPPORT,
    min_users: int = MIN_SUPPORT,
) -> None:
    """Write the k-core of the ratings, given the minimum movies per user and users per movie."""
    splitting.write_core(load_ratings(spark, ratings), output, min_films, min_users)


@command
def tune(
    spark: SparkSession,
    train_set: str,
    test_set: str,
    output: str,
    grid: Numbers = PENALTY_GRID,
) -> DataFrame:
    """Write the tuning curves and select the regularization penalties."""
    return Training.from_paths(spark, train_set, test_set, output, grid).penalties


@command
def train(
    spark: SparkSession,
    train_set: str,
    test_set: str,
    output: str,
    grid: Numbers = PENALTY_GRID,
) -> DataFrame:
    """Tune, fit and save the final model as OUTPUT/model."""
    pipeline = Training.from_paths(spark, train_set, test_set, output, grid)
    pipeline.save_final_model()
    return pipeline.penalties


@command
def retrain(
    spark: SparkSession,
    model: str,
    train_set: str,
    test_set: str,
    validation_set: str,
    output: str,
) -> DataFrame:
    """Train a candidate model, and save either it or the given model as OUTPUT/in_service."""
    return promotion.retrain_and_promote(
        spark, model, train_set, test_set, validation_set, output
    )


@command
def train_factors(
    spark: SparkSession,
    train_set: str,
    output: str,
    penalty: float = FactorSettings.penalty,
) -> None:
    """Fit and save a latent factor model on top of the regularized movie and user baseline."""
    ratings_df = load_ratings(spark, train_set)
    fit_factors(
        fit_baseline(ratings_df), ratings_df, FactorSettings(penalty=penalty)
    ).save(spark, output)


@command
def train_three_way(
    spark: SparkSession,
    train_set: str,
    test_set: str,
    validation_set: str,
    output: str,
    rank: int = ThreeWaySettings.rank,
) -> DataFrame:
    """Save the final model with user, movie and day factors as OUTPUT/model; print its errors."""
    split_paths = train_set, test_set, validation_set
    return refinement.train_three_way(
        spark, *split_paths, output, ThreeWaySettings(rank)
    )


@command
def blend(
    spark: SparkSession, train_set: str, test_set: str, validation_set: str, output: str
) -> DataFrame:
    """Blend the additive, neighbour and factor models, and print per-model and blended errors."""
    refinement.blend_models(spark, train_set, test_set, validation_set, output)
    return Table(spark, join_path(output, "errors")).read()


@command
def fold_in(
    spark: SparkSession,
    ratings: str,
    model: str,
    output: str,
    penalty: float = DEFAULT_PENALTY,
) -> None:
    """Fold new users and movies from RATINGS into a factor model and save the result."""
    tastes.fold_in(load_ratings(spark, ratings), model, output, penalty)


@command
def publish_lists(
    spark: SparkSession, ratings: str, model: str, output: str, k: int = DEFAULT_TOP_K
) -> None:
    """Write each user's top-k unrated movies, ranked by a saved latent factor model."""
    tastes.write_recommendations(spark, ratings, model, output, k)


@command
def group_users(
    spark: SparkSession,
    ratings: str,
    catalogue: str,
    output: str,
    k: int = N_GROUPS,
    max_genres: int = MAX_GENRES,
) -> None:
    """Write each user's genre preferences, and clusters of users with similar preferences."""
    movies_df = deduplicate_movies(load(spark, catalogue, MOVIE_SCHEMA))
    tastes.write_preference_clusters(
        load_ratings(spark, ratings), movies_df, output, k, max_genres
    )


@command
def validate(spark: SparkSession, validation_set: str, model: str) -> DataFrame:
    """Evaluate a saved model on the validation set."""
    return scoring.validate_saved_model(load_ratings(spark, validation_set), model)


@command
def score(spark: SparkSession, requests: str, model: str, output: str) -> None:
    """Write a saved model's prediction for every request."""
    scoring.score_requests(spark, requests, model, output)


@command
def recommend_films(
    spark: SparkSession, ratings: str, output: str, k: int = DEFAULT_TOP_K
) -> None:
    """Write each user's top-k unrated movies."""
    Table(spark, output).replace(recommend(load_ratings(spark, ratings), k=k))


@command
def run_study(
    spark: SparkSession,
    rating_files: str,
    catalogue_file: str,
    output: str,
    seed: int = SEED,
    share: Fraction = HOLDOUT_FRACTION,
    grid: Numbers = PENALTY_GRID,
) -> DataFrame:
    """Run the study end to end from '::'-delimited files and print the leaderboard."""
    settings = study.StudySettings(seed, share, grid)
    return study.run_study(spark, rating_files, catalogue_file, output, settings)


@command
def write_report(
    spark: SparkSession,
    rating_files: str,
    catalogue_file: str,
    output: str,
    seed: int = SEED,
    share: Fraction = HOLDOUT_FRACTION,
    grid: Numbers = PENALTY_GRID,
    panel: Numbers = PANEL_USERS,
) -> DataFrame:
    """Write the data behind the study's tables and charts, and print the manifest."""
    settings = study.StudySettings(seed, share, grid)
    return study.write_report(
        spark, rating_files, catalogue_file, output, settings, panel
    )


@command
def vary_study(
    spark: SparkSession,
    rating_files: str,
    output: str,
    seeds: Numbers = (1, 2, 3),
    shares: Numbers = (HOLDOUT_FRACTION,),
    grid: Numbers = PENALTY_GRID,
) -> DataFrame:
    """Tune and validate for each combination of seed and holdout fraction; print the results."""
    runs = [
        study.StudySettings(seed, fraction, grid)
        for seed, fraction in product(seeds, shares)
    ]
    return run_sensitivity(spark, rating_files, output, runs).orderBy("run")


@command
def merge_feed(spark: SparkSession, history: str, feed: str, output: str) -> None:
    """Merge a feed batch into the current ratings table."""
    updates.merge_feed(
        load_ratings(spark, history), [load(spark, feed, FEED_SCHEMA)], output
    )


@command
def export_current(spark: SparkSession, merged: str, output: str) -> None:
    """Export the active ratings from a merge-feed table as a plain table for downstream jobs."""
    Table(spark, output).replace(updates.CurrentRatings(spark, merged).read())


@command
def refresh_effects(spark: SparkSession, history: str, feed: str, output: str) -> None:
    """Incrementally update the saved movie totals from a feed batch."""
    updates.refresh_effects(
        load_ratings(spark, history), [load(spark, feed, FEED_SCHEMA)], output
    )


@command
def stream_ingest(
    spark: SparkSession, rating_files: str, output: str, every: str = ""
) -> None:
    """Ingest '::'-delimited rating files as they arrive in a directory."""
    await_queries(
        *start_ingest(read_line_stream(spark, rating_files), output, every=every)
    )


@command
def stream_movie_effects(
    spark: SparkSession, feed: str, output: str, every: str = ""
) -> None:
    """Update each movie's regularized effect from the feed stream."""
    await_queries(
        monitors.start_movie_effects(read_feed_stream(spark, feed), output, every=every)
    )


@command
def stream_daily_activity(
    spark: SparkSession, feed: str, output: str, every: str = ""
) -> None:
    """Maintain daily counts of ratings, withdrawals and late-arriving events."""
    await_queries(
        monitors.start_daily_activity(
            read_feed_stream(spark, feed), output, every=every
        )
    )


@command
def stream_errors(
    spark: SparkSession, feed: str, model: str, output: str, every: str = ""
) -> None:
    """Monitor a saved model's daily prediction error."""
    events_df = read_feed_stream(spark, feed)
    saved_model = load_model(spark, model)
    await_queries(
        monitors.start_error_monitor(events_df, saved_model, output, every=every)
    )


@command
def stream_user_profiles(
    spark: SparkSession, feed: str, output: str, every: str = ""
) -> None:
    """Maintain the count and mean of each user's active ratings."""
    await_queries(
        profiles.start_user_profiles(read_feed_stream(spark, feed), output, every=every)
    )


@command
def stream_scores(
    spark: SparkSession, requests: str, model: str, output: str, every: str = ""
) -> None:
    """Score incoming requests with a saved model."""
    requests_df = read_request_stream(spark, requests)
    saved_model = load_model(spark, model)
    await_queries(start_scoring(requests_df, saved_model, output, every=every))


@command
def stream_outcomes(
    spark: SparkSession, requests: str, feed: str, output: str, every: str = ""
) -> None:
    """Join each request to the rating that followed within a day."""
    requests_df = read_request_stream(spark, requests)
    events_df = read_feed_stream(spark, feed)
    await_queries(start_outcomes(requests_df, events_df, output, every=every))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    parser.add_argument("--master", help="Spark master; spark-submit sets its own")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, metavar=parameter.name.upper())
            else:
                option = parameter.name.replace("_", "-")
                option_parser = _get_option_parser(parameter.default)
                subparser.add_argument(
                    f"--{option}", type=option_parser, default=parameter.default
                )
    return parser


def _get_option_parser(default: object) -> Callable[[str], object]:
    """Return a parser for the default value's type. Tuples are parsed as comma-separated values."""
    if isinstance(default, tuple):
        return lambda text: tuple(map(type(default[0]), text.split(",")))
    return type(default)


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    spark_conf = dict(setting.split("=", 1) for setting in args.pop("conf"))
    spark = build_session(args.pop("master"), spark_conf)
    try:
        summary_df = COMMANDS[args.pop("command")](spark, **args)
        if summary_df is not None:
            summary_df.show(truncate=False)
    finally:
        release_scratch(spark)
