"""Digest queries over a folder of tables: read, then run one operator.

The snapshot history (``metric_snapshots``) feeds the weekly changes, flags,
panels and the run log; ``channel_rows`` holds the raw channel data of runs not
yet turned into snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_signals.operators import attribution, baselines, digest, digest_changes, forecast
from campaign_signals.sources.tables import read_table


def _snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_snapshots")


def _anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    deltas = digest.wow_delta(_snapshots(spark, base_dir))
    return digest.flag_anomalies(deltas, read_table(spark, base_dir, "anomaly_thresholds"))


def normalize_channel_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical metric rows of every landed channel run."""
    return digest.normalize_channel_metrics(read_table(spark, base_dir, "channel_rows"))


def digest_change_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each summed metric's change since the previous run, by days added, dropped and revised."""
    return digest_changes.digest_change_breakdown(read_table(spark, base_dir, "channel_rows"))


def latest_metric_snapshot(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The current version of each client channel metric and period."""
    return digest.latest_metric_snapshot(_snapshots(spark, base_dir), as_of)


def wow_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week-over-week change of every current metric."""
    return digest.wow_delta(_snapshots(spark, base_dir))


def flag_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics whose weekly change reaches their threshold."""
    return _anomalies(spark, base_dir)


def tag_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last successful fetch and staleness per digest run and expected channel."""
    return digest.tag_freshness(
        read_table(spark, base_dir, "fetch_attempts"),
        read_table(spark, base_dir, "workspaces"),
        read_table(spark, base_dir, "channel_rows"),
    )


def summary_bar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend, conversions and blended CPA per client and week, with changes."""
    return digest.summary_bar(digest.wow_delta(_snapshots(spark, base_dir)))


def channel_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline metrics per channel card with change, anomaly mark and staleness."""
    snapshots = _snapshots(spark, base_dir)
    deltas = digest.wow_delta(snapshots)
    anomalies = digest.flag_anomalies(deltas, read_table(spark, base_dir, "anomaly_thresholds"))
    return digest.channel_cards(deltas, anomalies)


def digest_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One log row per digest run."""
    return digest.digest_run_log(
        read_table(spark, base_dir, "fetch_attempts"), _snapshots(spark, base_dir), _anomalies(spark, base_dir)
    )


def recent_runs(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The latest ``n`` digest runs as the run-log panel shows them."""
    return digest.recent_runs(digest_run_log(spark, base_dir), n)


def channel_fetch_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How reliably each client channel fetches."""
    return digest.channel_fetch_reliability(read_table(spark, base_dir, "fetch_attempts"))


def snapshot_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics whose value for a period changed between fetches."""
    return digest.snapshot_revisions(_snapshots(spark, base_dir))


def client_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One structured digest payload per client and run."""
    snapshots = _snapshots(spark, base_dir)
    deltas = digest.wow_delta(snapshots)
    anomalies = digest.flag_anomalies(deltas, read_table(spark, base_dir, "anomaly_thresholds"))
    return digest.client_digest(
        snapshots, digest.summary_bar(deltas), digest.channel_cards(deltas, anomalies), anomalies
    )


def baseline_28day_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics departing from the mean of their four prior weeks."""
    return baselines.baseline_28day_anomalies(
        _snapshots(spark, base_dir), read_table(spark, base_dir, "anomaly_thresholds")
    )


def fit_anomaly_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposed thresholds per client and metric from their weekly variation."""
    return baselines.fit_anomaly_thresholds(
        _snapshots(spark, base_dir), read_table(spark, base_dir, "anomaly_thresholds")
    )


def performance_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next week's value of every client channel metric from its recent trend."""
    return forecast.performance_forecast(_snapshots(spark, base_dir))


def conversion_share_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM leads and pipeline value attributed to paid channels by conversion share."""
    current = attribution.current_metrics(
        _snapshots(spark, base_dir), read_table(spark, base_dir, "channel_rows")
    )
    return attribution.conversion_share_attribution(current)


def portfolio_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend, conversions, anomalies and stale channels of every client in the latest run."""
    return digest.portfolio_health(
        client_digest(spark, base_dir), _snapshots(spark, base_dir), read_table(spark, base_dir, "workspaces")
    )
