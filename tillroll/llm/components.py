"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns node and component.

    ``links`` has the columns a and b. In each round every node moves to its
    smallest neighbour and takes its links along, which keeps what is connected
    connected while the graph shrinks; a few rounds are enough even for large
    components. Minima are combined before the shuffle, so a node with very many
    links does no harm. Each round is a written table. Nodes without a link to
    another node are left out.
    """
    links = written(links.where("a != b").select("a", "b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        move = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("to")), "moves")
        moves.append(move)
        links = written(
            links.join(move.toDF("a", "a_to"), "a").join(move.toDF("b", "b_to"), "b")
            .where("a_to != b_to").select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = moves[0].toDF("node", "component")
    for move in moves[1:]:
        result = result.join(move.toDF("component", "next"), "component", "left").select(
            "node", F.coalesce("next", "component").alias("component"))
    return result
