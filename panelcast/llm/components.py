"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.workspace import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns node and component, for every node that has a link to another.

    The component is the smallest node reachable by links.  Each round moves
    every node to its neighbour (or itself) of lowest rank, where ranks are a
    new hash of the nodes in each round, and replaces links by links between
    the places moved to; a constant share of nodes disappears per round.
    Neighbours are only ever reduced to a minimum, never gathered, so a node
    may have any number of links.  Every round's tables are written to the
    shared checkpoint folder.
    """
    links = cut_lineage(
        links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a <> b").distinct(),
        "links",
    )
    spark = links.sparkSession
    moves: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(moves)

        def ranked(c: str):
            return F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"), F.col(c).alias("node"))

        either_way = links.union(links.select("b", "a"))
        lowest = either_way.groupBy("a").agg(F.min(ranked("b")).alias("low"))
        move = cut_lineage(
            lowest.select(F.col("a").alias("node"), F.least(ranked("a"), "low")["node"].alias("to")),
            "moves",
        )
        moves.append(move)
        at_a = move.select(F.col("node").alias("a"), F.col("to").alias("a_to"))
        at_b = move.select(F.col("node").alias("b"), F.col("to").alias("b_to"))
        links = cut_lineage(
            links.join(at_a, "a")
            .join(at_b, "b")
            .where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct(),
            "links",
        )
    if not moves:
        return spark.createDataFrame([], links.select(F.col("a").alias("node"), F.col("b").alias("component")).schema)
    places = moves[0].withColumnRenamed("to", "place")
    for move in moves[1:]:
        onward = move.select(F.col("node").alias("place"), "to")
        places = places.join(onward, "place", "left").select("node", F.coalesce("to", "place").alias("place"))
    places = cut_lineage(places, "places")
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")
