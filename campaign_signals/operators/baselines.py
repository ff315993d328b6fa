"""Anomaly baselines beyond the previous week, and thresholds fitted from history.

- :func:`baseline_28day_anomalies` compares each current metric with the mean of
  its four prior weekly windows (28 days) instead of the previous week alone, so
  a one-off dip last week does not make this week look anomalous.
- :func:`fit_anomaly_thresholds` proposes a threshold per client and metric
  from the spread of its observed week-over-week changes, once four weeks of
  changes exist.

Both work on the current snapshot rows and join by equality on shifted period
starts (a fixed fan-out of four), never by ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.operators.digest import (
    THRESHOLD_DECIMAL,
    VALUE_DECIMAL,
    latest_metric_snapshot,
    with_thresholds,
    wow_delta,
)

BASELINE_WEEKS = 4
SERIES_KEY = ["client_id", "channel", "metric"]


def _exact(x):
    return x.try_cast(VALUE_DECIMAL)


def baseline_28day_anomalies(snapshots: DataFrame, thresholds: DataFrame, weeks: int = BASELINE_WEEKS) -> DataFrame:
    """Current metrics whose value departs from their 28-day baseline by the threshold.

    The baseline is the mean of the current values of the same client, channel
    and metric exactly 7, 14, 21 and 28 days earlier; it needs all four. The
    test ``|N*value - S| >= threshold * |S|`` (S the sum, N the number of weeks)
    is the ratio test with both sides multiplied by N, made on exact decimals.
    """
    current = latest_metric_snapshot(snapshots)
    priors = current.select(
        *SERIES_KEY,
        F.explode(F.array(*[F.lit(7 * k) for k in range(1, weeks + 1)])).alias("_lag"),
        F.col("value").alias("_prior"),
        "period_start",
    ).select(*SERIES_KEY, F.date_add("period_start", F.col("_lag")).alias("period_start"), "_prior")
    base = priors.groupBy(*SERIES_KEY, "period_start").agg(
        F.sum(_exact(F.col("_prior"))).alias("_sum"),
        F.count("_prior").alias("baseline_weeks"),
    )
    joined = current.join(base, on=[*SERIES_KEY, "period_start"], how="inner").where(
        F.col("baseline_weeks") == weeks
    )
    scored = with_thresholds(joined, thresholds)
    n = F.col("baseline_weeks").cast(T.DecimalType(4, 0))
    value = _exact(F.col("value"))
    total = F.col("_sum")
    departs = F.abs(value * n - total) >= F.col("threshold").try_cast(THRESHOLD_DECIMAL) * F.abs(total.cast(VALUE_DECIMAL))
    baseline = (total / n).cast(T.DoubleType())
    flagged = scored.where(F.col("value").isNotNull() & (total != 0) & departs)
    return flagged.select(
        "run_id",
        "client_id",
        "channel",
        "metric",
        "period_start",
        "value",
        baseline.alias("baseline_value"),
        F.col("baseline_weeks").cast(T.LongType()).alias("baseline_weeks"),
        ((F.col("value") - baseline) / F.abs(baseline)).alias("delta_pct"),
        "threshold",
        F.when(F.col("value") > baseline, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def fit_anomaly_thresholds(
    snapshots: DataFrame,
    thresholds: DataFrame,
    min_weeks: int = BASELINE_WEEKS,
    z: float = 2.0,
) -> DataFrame:
    """Proposed threshold per client and metric from its normal weekly variation.

    Uses fresh week-over-week changes (both weeks fetched, prior not zero),
    pooled over the client's channels. With at least ``min_weeks`` changes the
    proposal is ``z`` standard deviations of the change; ``current_threshold``
    is the one in force today.
    """
    deltas = wow_delta(snapshots).where(F.col("delta_pct").isNotNull() & ~F.col("is_stale"))
    stats = deltas.groupBy("client_id", "metric").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("weeks_observed"),
        F.avg("delta_pct").alias("mean_change"),
        F.stddev_pop("delta_pct").alias("change_stddev"),
    )
    enough = stats.where(F.col("weeks_observed") >= min_weeks)
    fitted = enough.withColumn("fitted_threshold", F.col("change_stddev") * F.lit(z))
    return with_thresholds(fitted, thresholds).select(
        "client_id",
        "metric",
        "weeks_observed",
        "mean_change",
        "change_stddev",
        "fitted_threshold",
        F.col("threshold").alias("current_threshold"),
    )
