"""Connected components of a graph that is too large for one machine, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.stored import stored, without_shuffles


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges in the first two columns.

    The component is its smallest node; nodes can be of any type that can be
    ordered. Each round hangs all larger neighbours of a node, and then the node
    with all smaller ones, under the smallest neighbour, which keeps components
    intact and ends in stars after a logarithmic number of rounds. Minima are
    combined before the shuffle and a hub is only ever joined to one row, so its
    edges can be split over tasks. Each round is written to the shared
    folder. Loops and NULL ends are ignored; an empty input gives no rows.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    edges = stored(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "edges")
    while not _are_stars(edges):
        edges = stored(_hang_smaller(_hang_larger(edges)), "edges")
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(edges.select("low", "low").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either has smaller neighbours, exactly one, or larger ones."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        edges.select("low", F.lit(0), F.lit(1)))
    roles = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    with without_shuffles(edges.sparkSession):
        return roles.where("below + above > 1").isEmpty()


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    smallest = edges.groupBy(F.col("high").alias("hub")).agg(F.min("low").alias("least"))
    moved = edges.join(smallest, F.col("low") == F.col("hub"), "left")
    return moved.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("high").alias("hub")).agg(F.min("low").alias("least"))
    moved = edges.join(smallest, F.col("high") == F.col("hub"))
    return (moved.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high != low")
            .union(smallest.select("hub", "least")).distinct())
