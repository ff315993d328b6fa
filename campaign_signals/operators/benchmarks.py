"""Compare clients with each other: where each one's figures stand among its peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_signals.operators.digest import latest_metric_snapshot
from campaign_signals.operators.ranking import count_below

COMPARED = ("cpa", "bounce_rate", "mql_rate")


def client_benchmarks(snapshots: DataFrame, workspaces: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each current ratio of a client with the exact median of its peers and the share of them below it.

    Peers are all clients with the same channel, metric and week; for costs only
    those with the same currency, since amounts are not converted. Clients without
    a workspace take no part. Equal values share their place.
    """
    current = latest_metric_snapshot(snapshots.where(F.col("metric").isin(*COMPARED))).where("value IS NOT NULL")
    currency = F.when(F.col("metric") == "cpa", F.col("currency"))
    rows = current.join(workspaces.select("client_id", "currency"), "client_id").select(
        "client_id", "channel", "metric", "period_start", "value",
        F.struct("channel", "metric", "period_start", currency.alias("currency")).alias("peers"),
    )
    places = count_below(rows.select("peers", "value"), "peers", "value", partitions)

    def at(position):
        """The group's value at a place of its order, counted from 0."""
        return F.max(F.when((F.col("below") <= position) & (position < F.col("below") + F.col("same")), F.col("value")))

    middle = (at(F.floor((F.col("total") - 1) / 2)) + at(F.floor(F.col("total") / 2))) / 2
    medians = places.groupBy("peers").agg(middle.alias("median_value"))
    return rows.join(places, ["peers", "value"]).join(medians, "peers").select(
        "client_id", "channel", "metric", "period_start", "value", F.col("total").alias("clients"),
        "median_value", (F.col("below") / F.col("total")).alias("lower_share"),
    )
