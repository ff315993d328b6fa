"""Next week's value of every client channel metric, from its recent trend.

Each run stores a trailing seven-day window, so a series holds one window per
day. The forecast fits a least-squares line through the windows that start in
the latest ``days`` days of the series (x in days) and reads it one week past
the latest window; with a single window it repeats that value. The line is
fitted with the ``regr_slope`` and ``regr_intercept`` aggregates, so no series
is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.operators.digest import latest_metric_snapshot

SERIES_KEY = ["client_id", "channel", "metric"]


def performance_forecast(snapshots: DataFrame, days: int = 28, horizon_days: int = 7) -> DataFrame:
    """One forecast row per client, channel and metric with a value in its history."""
    current = latest_metric_snapshot(snapshots).where(F.col("value").isNotNull())
    latest = current.groupBy(*SERIES_KEY).agg(F.max("period_start").alias("_latest"))
    recent = (
        current.join(latest, SERIES_KEY)
        .where(F.date_diff("_latest", "period_start") < days)
        .withColumn("_x", F.unix_date("period_start").cast(T.DoubleType()))
    )
    fit = recent.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("points_used"),
        F.max("period_start").alias("last_period_start"),
        F.max_by("value", "period_start").alias("_last_value"),
        F.regr_slope("value", "_x").alias("_slope"),
        F.regr_intercept("value", "_x").alias("_intercept"),
    )
    target = F.date_add("last_period_start", horizon_days)
    trend = F.col("_intercept") + F.col("_slope") * F.unix_date(target).cast(T.DoubleType())
    use_trend = (F.col("points_used") >= 2) & F.col("_slope").isNotNull()
    return fit.select(
        *SERIES_KEY,
        "last_period_start",
        target.alias("forecast_period_start"),
        F.when(use_trend, trend).otherwise(F.col("_last_value")).alias("forecast_value"),
        F.when(use_trend, F.lit("trend")).otherwise(F.lit("last_value")).alias("method"),
        "points_used",
    )
