"""Each user's best unrated films under their own taste vector, without scoring most of them.

A film's score is its effect plus a dot product, which cannot exceed the product of the two vectors'
lengths (Teflioudi et al., 2015). Films are tried in falling order of that bound, and a user stops
once it drops below their `k`-th score. The lists are exactly those of the full product.

The same bound works across tasks. The catalogue is cut into shelves, most promising first. Every
user visits the first shelf, and a later one only if it could still improve their list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from halfstar.functions.numeric import double
from halfstar.models.factors import FactorModel
from halfstar.models.rankings import LIST_LENGTH
from halfstar.operators.blocks import ship_with_tasks, to_matrix
from halfstar.operators.lookup import Lookup
from halfstar.operators.ordering import with_rank
from halfstar.sources.site import PAIR
from halfstar.storage.scratch import materialise

ship_with_tasks(__name__)

TILE = ("tile_row", "shelf")
USERS_PER_TILE = 50_000
FILMS_PER_SHELF = 50_000

# Users with vectors of similar length share one order of the films, and try those in growing steps.
USERS_AT_ONCE = 512
FIRST_STEP, LONGEST_STEP = 32, 2048

# A bound must fall short by more than rounding could explain.
SLACK = 1e-9

LIST_SCHEMA = "user_id BIGINT, movie_id BIGINT, b_user DOUBLE, b_movie DOUBLE, merit DOUBLE, rank INT"


def personal_lists(
    model: FactorModel, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """`(user_id, rank, movie_id, baseline, score)`: the `k` best films that `ratings` lacks.

    Every user and film of the model takes part. `score` is `baseline` plus their affinity, and ties
    go to the smaller id.
    """
    n_tasks = ratings.sparkSession.sparkContext.defaultParallelism
    n_rows = max(n_tasks, math.ceil(model.users.n_keys / USERS_PER_TILE))
    tile_row = pmod(xxhash64("user_id"), lit(n_rows)).cast("int")
    users = Lookup.store(
        _described(model, "user", model.users), ["user_id"], sums=["length"]
    )
    films = _shelved(_described(model, "movie", model.films), users)
    rated = films.join(ratings.select(*PAIR).distinct(), "shelf", how="inner")
    fixtures = rated.withColumn("tile_row", tile_row).unionByName(
        films.rows.withColumn("tile_row", explode(sequence(lit(0), lit(n_rows - 1)))),
        allowMissingColumns=True,
    )

    def visit(visitors: DataFrame, needed: DataFrame) -> DataFrame:
        tiles = visitors.unionByName(needed, allowMissingColumns=True).groupBy(*TILE)
        return tiles.applyInArrow(lambda tile: _best_of_tile(tile, k), LIST_SCHEMA)

    everyone = users.rows.withColumn("tile_row", tile_row)
    newcomers = everyone.withColumns({"shelf": lit(0), "floor": lit(-math.inf)})
    lists = visit(newcomers, fixtures.where("shelf = 0"))
    if films.n_keys > FILMS_PER_SHELF:
        lists = materialise(lists)
        visitors = materialise(
            _later_visits(everyone, lists.where(col("rank") == k), films.rows)
        )
        needed = Lookup.of_keys(visitors, TILE).join(fixtures, how="semi")
        lists = _ranked(visit(visitors, needed).unionByName(lists), k)

    level = double(model.base.mean) + col("b_user")
    scores = {"baseline": level + col("b_movie"), "score": level + col("merit")}
    return lists.withColumns(scores).select("user_id", "rank", "movie_id", *scores)


def _described(model: FactorModel, name: str, vectors: Lookup) -> DataFrame:
    squares = " + ".join(
        f"factors[{i}] * factors[{i}]" for i in range(model.settings.rank)
    )
    columns = (f"b_{name} AS effect", "factors", f"sqrt({squares}) AS length")
    return (
        model.base.effect(name)
        .attach(vectors.rows)
        .selectExpr(f"{name}_id", "n", *columns)
    )


def _shelved(films: DataFrame, users: Lookup) -> Lookup:
    """Add `shelf`, by the bound for a user of average length."""
    promise = col("effect") + col("length") * (
        users.sums["length"] / max(1, users.n_keys)
    )
    ranked = with_rank(films, [], [promise.desc(), "movie_id"])
    shelf = expr(f"int((rank - 1) DIV {FILMS_PER_SHELF})")
    return Lookup.store(ranked.withColumn("shelf", shelf).drop("rank"), ["movie_id"])


def _later_visits(
    users: DataFrame, last_listed: DataFrame, films: DataFrame
) -> DataFrame:
    """A user for each later `shelf` that could reach their `floor`, their last film's merit."""
    tops = (
        films.where("shelf > 0").groupBy("shelf").agg(F.max("effect"), F.max("length"))
    )
    shelves, effects, lengths = (lit(list(column)) for column in zip(*tops.collect()))
    floor = coalesce("floor", lit(-math.inf))
    reach = col("length")
    worth_it = F.filter(
        shelves, lambda _, i: effects[i] + lengths[i] * reach + SLACK >= floor
    )
    floors = last_listed.selectExpr("user_id", "merit AS floor")
    visits = users.join(floors, "user_id", "left").withColumn(
        "shelf", explode(worth_it)
    )
    return visits.withColumn("floor", floor)


def _ranked(lists: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("user_id").orderBy(desc("merit"), "movie_id")
    return lists.withColumn("rank", row_number().over(best_first)).where(
        col("rank") <= k
    )


def _best_of_tile(tile: pa.Table, k: int) -> pa.Table:
    """A tile holds users without a film, films without a user, and the rated pairs."""
    users = tile.filter(tile["movie_id"].is_null()).sort_by("length")
    films = tile.filter(tile["user_id"].is_null()).sort_by("movie_id")
    if not len(users) or not len(films):
        return pa.table({})
    places = [
        pc.index_in(tile[key], own[key]) for key, own in zip(PAIR, (users, films))
    ]
    rated = np.array(
        pa.table(places, PAIR).drop_null().sort_by("user_id").columns, np.intp
    )
    rows, columns, merits = map(np.concatenate, zip(*_search(users, films, rated, k)))
    return pa.table(
        {
            "user_id": users["user_id"].take(rows),
            "movie_id": films["movie_id"].take(columns),
            "b_user": users["effect"].take(rows),
            "b_movie": films["effect"].take(columns),
            "merit": merits,
            "rank": (_places_in_runs(rows) + 1).astype(np.int32),
        }
    )


def _search(
    users: pa.Table, films: pa.Table, rated: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The row, the column and the merit of every listed pair. `rated` has rows and columns."""
    tastes = to_matrix(users["factors"])
    traits = to_matrix(films["factors"])
    reaches = users["length"].to_numpy()
    floors = users["floor"].to_numpy()
    effects = films["effect"].to_numpy()
    lengths = films["length"].to_numpy()
    for first in range(0, len(users), USERS_AT_ONCE):
        rows = np.arange(first, min(first + USERS_AT_ONCE, len(users)))
        bounds = effects + reaches[rows[-1]] * lengths + SLACK
        order = np.argsort(-bounds)
        seen_by, seen = rated[
            :, slice(*np.searchsorted(rated[0], [first, rows[-1] + 1]))
        ]
        seen = np.argsort(order)[seen]

        columns = np.zeros((len(rows), k), np.intp)
        merits = np.full((len(rows), k), -np.inf)
        start = 0
        while start < len(order):
            is_open = np.maximum(floors[rows], merits[:, -1]) <= bounds[order[start]]
            if not is_open.any():
                break
            tried = order[
                start : start + min(max(FIRST_STEP, start // 2), LONGEST_STEP)
            ]
            found = merits_of(tastes[rows[is_open]], traits[tried], effects[tried])
            hit = (
                is_open[seen_by - first] & (seen >= start) & (seen < start + len(tried))
            )
            found[np.cumsum(is_open)[seen_by[hit] - first] - 1, seen[hit] - start] = (
                -np.inf
            )
            _admit(columns, merits, np.flatnonzero(is_open), tried, found)
            start += len(tried)
        listed = np.nonzero((merits > -np.inf) & (merits >= floors[rows, None]))
        yield rows[listed[0]], columns[listed], merits[listed]


def _admit(
    columns: np.ndarray,
    merits: np.ndarray,
    rows: np.ndarray,
    tried: np.ndarray,
    found: np.ndarray,
) -> None:
    """Update the lists of `rows` in place. Only the few films that reach a list are sorted."""
    owners, places = np.nonzero((found >= merits[rows, -1:]) & (found > -np.inf))
    if not len(owners):
        return
    improved, lines = np.unique(rows[owners], return_inverse=True)
    k = merits.shape[1]
    slots = _places_in_runs(owners)
    shape = len(improved), k + slots.max() + 1
    all_columns = np.zeros(shape, np.intp)
    all_merits = np.full(shape, -np.inf)
    all_columns[:, :k], all_merits[:, :k] = columns[improved], merits[improved]
    all_columns[lines, k + slots] = tried[places]
    all_merits[lines, k + slots] = found[owners, places]
    best = np.c_[: len(improved)], np.lexsort((all_columns, -all_merits))[:, :k]
    columns[improved], merits[improved] = all_columns[best], all_merits[best]


def _places_in_runs(ordered: np.ndarray) -> np.ndarray:
    """For each of some sorted numbers, how many equal ones come before it."""
    return np.arange(len(ordered)) - np.searchsorted(ordered, ordered)


def merits_of(
    tastes: np.ndarray, traits: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """By user and film, the part of the score that depends on the film."""
    return tastes @ traits.T + effects
