"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; one component has one label.

    In each pass every node moves to the neighbour (or itself) that comes
    first in an order drawn anew for the pass, and the links are contracted
    to those neighbours.  A constant share of the nodes goes in each pass,
    so the number of passes grows with the logarithm of the graph, and no
    component is gathered in one place.  Self-links and repeated links are
    harmless; links with a null end are ignored.
    """
    links = written(links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b").distinct(), "links")
    labels = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"), F.col(c).alias("node"))
        moves = written(
            both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("best"))
            .select("node", F.least(F.col("best"), order("node"))["node"].alias("to")), "moves")
        if labels is None:
            labels = moves.select("node", F.col("to").alias("component"))
        else:
            # A label that took no part in this pass keeps its name.
            labels = written(
                labels.join(moves.select(F.col("node").alias("component"), "to"), "component", "left")
                .select("node", F.coalesce("to", "component").alias("component")), "labels")
        ends = (links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("a_to")), "a")
                .join(moves.select(F.col("node").alias("b"), F.col("to").alias("b_to")), "b"))
        links = written(ends.where("a_to <> b_to")
                        .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                        .distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
