"""Attribute a client's CRM leads and pipeline value to its paid channels.

For clients whose contacts are not tracked, channel totals give a proportional
attribution: each paid channel's share of the week's paid conversions receives
the same share of the week's CRM leads and pipeline value. The current view of every metric is the latest version over the snapshot
history and the channel data not yet snapshotted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.operators.digest import (
    PAID_CHANNELS,
    VALUE_DECIMAL,
    latest_metric_snapshot,
    normalize_channel_metrics,
)
from campaign_signals.schemas import METRIC_SNAPSHOT_COLUMNS


def current_metrics(snapshots: DataFrame, channel_rows: DataFrame | None = None) -> DataFrame:
    """Latest version of every metric over snapshots and not-yet-snapshotted channel data."""
    rows = snapshots.select(*METRIC_SNAPSHOT_COLUMNS)
    if channel_rows is not None:
        rows = rows.unionByName(normalize_channel_metrics(channel_rows))
    return latest_metric_snapshot(rows)


def conversion_share_attribution(current: DataFrame) -> DataFrame:
    """Per client, week and paid channel: conversions, their share, and the
    leads and pipeline value attributed by that share."""
    week = ["client_id", "period_start"]
    paid = current.where(F.col("channel").isin(*PAID_CHANNELS) & (F.col("metric") == "conversions")).select(
        *week, "channel", F.col("value").alias("conversions")
    )
    totals = paid.groupBy(*week).agg(
        F.sum(F.col("conversions").try_cast(VALUE_DECIMAL)).cast(T.DoubleType()).alias("_total")
    )
    crm = (
        current.where((F.col("channel") == "hubspot") & F.col("metric").isin("leads", "pipeline_value"))
        .groupBy(*week)
        .agg(
            F.max(F.when(F.col("metric") == "leads", F.col("value"))).alias("_leads"),
            F.max(F.when(F.col("metric") == "pipeline_value", F.col("value"))).alias("_pipeline"),
        )
    )
    share = F.when(F.col("_total") != 0, F.col("conversions") / F.col("_total"))
    return (
        paid.join(totals, on=week, how="left")
        .join(crm, on=week, how="left")
        .select(
            *week,
            "channel",
            "conversions",
            share.alias("conversion_share"),
            (share * F.col("_leads")).alias("attributed_leads"),
            (share * F.col("_pipeline")).alias("attributed_pipeline_value"),
        )
    )
