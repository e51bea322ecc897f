"""Circles: groups of users and films that are linked by ratings, directly or through others.

Between two circles nothing tells generous users from good films, so their effects cannot be
compared. A small closed circle with high ratings is also what vote rigging looks like.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from halfstar.operators.lookup import Lookup
from halfstar.storage.scratch import materialise


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """`(circle, n_films, n_users, n_ratings, mean_rating)`; a circle is its smallest movie id.

    Each user links their films to one of them, the anchor. That keeps the circles as they are and
    leaves a graph of films alone, so the iterations never touch the ratings.
    """
    anchors = ratings.groupBy("user_id").agg(
        F.count("*").alias("n"), F.min("movie_id").alias("anchor")
    )
    users = Lookup.store(anchors, ["user_id"])
    links = materialise(
        users.join(ratings, "anchor", how="inner")
        .groupBy("movie_id", "anchor")
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
    per_movie = (
        links.selectExpr("movie_id AS node", "n", "total", "0L AS n_users")
        .union(users.rows.selectExpr("anchor", "0L", "0D", "1L"))
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in ("n", "total", "n_users")))
    )
    return (
        per_movie.join(connected_components(links.select("movie_id", "anchor")), "node")
        .groupBy("component")
        .agg(
            F.min("node").alias("circle"),
            F.count("*").alias("n_films"),
            F.sum("n_users").alias("n_users"),
            F.sum("n").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
        .drop("component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """`(node, component)` for the nodes of a two-column table of undirected edges.

    This is randomised contraction (Bögeholz, Brand and Todor, 2020). In each step every node
    becomes the one that comes first, in a fresh random order, among itself and its neighbours. The
    graph shrinks by a constant share each time, so even a long chain takes few steps. Every other
    step leaves the node itself out of the choice, which merges all that hangs on a hub at once.
    """
    edges = edges.toDF("node", "other")
    labels = edges.select(explode(array("node", "other")).alias("start")).distinct()
    labels = labels.withColumn("node", col("start"))
    for step in count():
        edges = edges.where("node != other")
        if edges.isEmpty():
            return labels.selectExpr("start AS node", "node AS component")
        around = edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        if step % 2:
            around = around.union(around.selectExpr("node", "node AS other"))
        first = min_by("other", xxhash64("other", lit(step)))
        choices = around.groupBy("node").agg(
            F.count("*").alias("n"), first.alias("into")
        )
        moves = Lookup.store(choices, ["node"])
        swapped = _relabel_nodes(edges, moves).selectExpr(
            "other AS node", "node AS other"
        )
        edges = materialise(_relabel_nodes(swapped, moves).distinct())
        labels = materialise(_relabel_nodes(labels, moves.weighted_by(labels)))


def _relabel_nodes(rows: DataFrame, moves: Lookup) -> DataFrame:
    return (
        moves.join(rows, "into")
        .withColumn("node", coalesce("into", "node"))
        .drop("into")
    )
