"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_signals.sinks.tables import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, from links (a, b).

    Returns id and component for every id but the smallest of its component.
    Each round ties a node's larger neighbours to its smallest one, then its
    smaller neighbours to theirs, until only stars are left. Links stay in
    Spark tables; a round is checkpointed, so lineage stays short.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
        .where("id <> component")
        .distinct()
    )
    state = _digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("component").alias("id"), F.col("id").alias("component")))
        smallest = both.groupBy("id").agg(F.min("component").alias("least"))
        larger = (
            both.join(smallest, "id")
            .where("component > id")
            .select(F.col("component").alias("id"), F.least("least", "id").alias("component"))
            .distinct()
        )
        smallest = larger.groupBy("id").agg(F.min("component").alias("least"))
        smaller = larger.join(smallest, "id").where("component <> least")
        edges = materialize(
            smaller.select(F.col("component").alias("id"), F.col("least").alias("component"))
            .unionByName(smallest.withColumnRenamed("least", "component"))
            .distinct()
        )
        before, state = state, _digest(edges)
        if state == before:
            return edges


def _digest(edges: DataFrame) -> tuple:
    # Half the hash, so that the sum of any number of edges fits a decimal.
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(20,0)"))).first())
