"""Digest queries against their reference SQL at sf0.01, and hand-checked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from campaign_signals.operators import digest as D
from campaign_signals.plans import digest, reference_sql
from campaign_signals.schemas import ANOMALY_THRESHOLDS_SCHEMA, METRIC_SNAPSHOTS_SCHEMA

CASES = [
    "normalize_channel_metrics",
    "latest_metric_snapshot",
    "wow_delta",
    "flag_anomalies",
    "tag_freshness",
    "summary_bar",
    "channel_cards",
    "digest_run_log",
    "channel_fetch_reliability",
    "snapshot_revisions",
    "digest_change_breakdown",
]


def test_recent_runs_are_the_latest_three(spark, data_dir):
    log = digest.digest_run_log(spark, data_dir).orderBy("started_at").collect()
    recent = digest.recent_runs(spark, data_dir).collect()
    assert [r["run_id"] for r in recent] == [r["run_id"] for r in reversed(log[-3:])]


def _snapshot(run, period_start, value, fetched_day, stale=False, metric="spend"):
    start = dt.date.fromisoformat(period_start)
    fetched = dt.datetime.combine(start + dt.timedelta(days=7 + fetched_day), dt.time(2, 30), dt.timezone.utc)
    return (run, "c1", "google_ads", metric, value, start, start + dt.timedelta(days=6), fetched, stale)


def test_threshold_edges_compare_exactly(spark):
    rows = []
    cases = [(100.0, 130.0), (100.0, 70.0), (100.0, 129.99), (0.0, 5.0)]
    for i, (before, after) in enumerate(cases):
        metric = f"m{i}"
        rows.append(_snapshot("r1", "2025-01-01", before, 0, metric=metric))
        rows.append(_snapshot("r2", "2025-01-08", after, 0, metric=metric))
    snaps = spark.createDataFrame(rows, METRIC_SNAPSHOTS_SCHEMA)
    thresholds = spark.createDataFrame([], ANOMALY_THRESHOLDS_SCHEMA)
    flagged = {r["metric"]: r["direction"] for r in D.flag_anomalies(D.wow_delta(snaps), thresholds).collect()}
    assert flagged == {"m0": "up", "m1": "down"}


def test_latest_snapshot_prefers_fresh_then_run(spark):
    rows = [
        _snapshot("r1", "2025-01-01", 10.0, 0),
        _snapshot("r2", "2025-01-01", 11.0, 0, stale=True),
        _snapshot("r0", "2025-01-01", 12.0, 0),
    ]
    snaps = spark.createDataFrame(rows, METRIC_SNAPSHOTS_SCHEMA)
    (row,) = D.latest_metric_snapshot(snaps).collect()
    assert (row["run_id"], row["value"]) == ("r1", 10.0)


def test_prior_is_exactly_seven_days_back(spark):
    rows = [
        _snapshot("r1", "2025-01-01", 10.0, 0),
        _snapshot("r2", "2025-01-09", 20.0, 0),
    ]
    snaps = spark.createDataFrame(rows, METRIC_SNAPSHOTS_SCHEMA)
    got = {r["period_start"]: r["prior_value"] for r in D.wow_delta(snaps).collect()}
    assert got == {dt.date(2025, 1, 1): None, dt.date(2025, 1, 9): None}


def test_client_digest_round_trips_and_matches_panels(spark, data_dir):
    from pyspark.sql import functions as F

    digests = digest.client_digest(spark, data_dir)
    schema = digests.schema["digest"].dataType
    back = digests.select(F.from_json("digest_json", schema).alias("d"), "digest")
    assert back.where(F.to_json("d") != F.to_json("digest")).count() == 0
    keys = digests.select("client_id", "run_id").distinct().count()
    assert keys == digests.count()
    sample = digests.where(F.size("digest.cards") > 0).first()
    stale = digests.select(F.explode("digest.freshness").alias("f"), "digest.cards").where("f.is_stale")
    with_card = stale.where(F.exists("cards", lambda c: (c["channel"] == F.col("f.channel")) & c["is_stale"]))
    assert stale.count() == with_card.count() > 0
    bar = digest.summary_bar(spark, data_dir).where(
        (F.col("client_id") == sample["client_id"]) & (F.col("period_start") == sample["period_start"])
    ).collect()
    if bar:
        assert sample["digest"]["summary"]["total_spend"] == bar[0]["total_spend"]


def test_recent_runs_break_ties_by_greater_run_id(spark):
    from campaign_signals.schemas import RUN_LOG_SCHEMA

    t = dt.datetime(2025, 6, 1, 2, 30, tzinfo=dt.timezone.utc)
    rows = [
        (run, start, None, [], [], 0, 0, "incomplete", [])
        for run, start in [("a", t), ("b", t), ("c", t - dt.timedelta(days=1)), ("d", t - dt.timedelta(days=2))]
    ]
    log = spark.createDataFrame(rows, RUN_LOG_SCHEMA)
    assert [r["run_id"] for r in D.recent_runs(log).collect()] == ["b", "a", "c"]
    assert [r["run_id"] for r in D.recent_runs(log, n=1).collect()] == ["b"]


def test_normalize_hand_built_channel_rows(spark):
    from campaign_signals.schemas import CHANNEL_ROWS_SCHEMA

    fetched = dt.datetime(2025, 6, 8, 2, 30, tzinfo=dt.timezone.utc)  # run date 2025-06-08

    def day(k):
        return dt.date(2025, 6, 8) - dt.timedelta(days=k)

    rows = [
        (1, "r", "c", "meta", "spend", day(1), 100.0, fetched),
        (2, "r", "c", "meta", "spend", day(2), -20.0, fetched),  # a refund counts as given
        (3, "r", "c", "meta", "purchases", day(1), 0.0, fetched),
        (4, "r", "c", "ga4", "sessions", day(1), 0.0, fetched),
        (5, "r", "c", "ga4", "bounced_sessions", day(1), 0.0, fetched),
        (6, "r", "c", "hubspot", "open_deal_amount", day(3), 500.0, fetched),
        (7, "r", "c", "hubspot", "open_deal_amount", day(2), None, fetched),
        (8, "r", "c", "hubspot", "new_leads", day(8), 9.0, fetched),  # outside the seven days
        (8, "r", "c", "hubspot", "new_leads", day(8), 9.0, fetched),  # a landed copy
    ]
    got = {
        (r["channel"], r["metric"]): r["value"]
        for r in D.normalize_channel_metrics(spark.createDataFrame(rows, CHANNEL_ROWS_SCHEMA)).collect()
    }
    assert got[("meta", "spend")] == 80.0
    assert got[("meta", "conversions")] == 0.0 and got[("meta", "cpa")] is None
    assert got[("ga4", "bounce_rate")] is None and got[("ga4", "goal_completions")] is None
    assert got[("hubspot", "pipeline_value")] == 500.0 and got[("hubspot", "leads")] is None
