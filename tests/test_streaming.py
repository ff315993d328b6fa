"""Streams against the batch results they must end at.

Each test lands a table in two halves (split by a hash, so rows arrive out of
order) and runs the stream after each half with one checkpoint, which is a stop
and a restart.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from campaign_signals.operators import digest as D
from campaign_signals.operators import flatten
from campaign_signals.sources.tables import read_table
from campaign_signals.streaming import anomaly_alerts, payload_ingest, reference_sql, running_figures
from tests.compare import assert_same


def land_in_halves(df, source, keys, run):
    half = F.abs(F.xxhash64(*keys)) % 2
    for part in (0, 1):
        df.where(half == part).repartition(3).write.mode("append").parquet(source)
        run()


def test_weekly_risk_stream_ends_at_batch_result(spark, small_dir, scratch):
    daily = read_table(spark, small_dir, "daily_weather")
    source, ckpt, out = f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/out"
    land_in_halves(
        daily, source, ["pipeline_run_id", "location"],
        lambda: running_figures.run_weekly_risk_stream(spark, source, ckpt, out, files_per_batch=2),
    )
    # A further run with nothing new changes nothing.
    again = running_figures.run_weekly_risk_stream(spark, source, ckpt, out)
    assert_same(again, small_dir, reference_sql("stream_weekly_risk"))


def test_anomaly_alert_stream_ends_at_batch_flags(spark, small_dir, scratch):
    snaps = read_table(spark, small_dir, "metric_snapshots")
    thresholds = read_table(spark, small_dir, "anomaly_thresholds")
    source, ckpt, state = f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/state"
    land_in_halves(
        snaps, source, ["run_id", "channel"],
        lambda: anomaly_alerts.run_anomaly_alert_stream(spark, source, thresholds, ckpt, state, files_per_batch=2),
    )
    streamed = anomaly_alerts.run_anomaly_alert_stream(spark, source, thresholds, ckpt, state)
    batch = D.flag_anomalies(D.wow_delta(snaps), thresholds)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_payload_stream_loads_what_the_batch_quarantine_loads(spark, small_dir, scratch):
    from campaign_signals.plans import ingest
    from campaign_signals.sinks import tables

    wp = read_table(spark, small_dir, "weather_payloads")
    locs = read_table(spark, small_dir, "locations")
    folders = payload_ingest.StreamFolders(f"{scratch}/daily", f"{scratch}/dead", f"{scratch}/ckpt")
    source = f"{scratch}/src"
    land_in_halves(
        wp, source, ["run_id"],
        lambda: payload_ingest.run_payload_stream(spark, source, locs, folders, files_per_batch=3),
    )
    streamed = payload_ingest.read_loaded(spark, folders).drop("ingested_at")
    batch_table = tables.daily_weather_table(f"{scratch}/batch_daily")
    ingest.ingest_with_quarantine(
        wp, locs, batch_table, ingest.dead_letter_table(f"{scratch}/batch_dead"),
        clock=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
    )
    batch = tables.read(spark, batch_table).drop("ingested_at")
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))
    stream_letters = {r["payload_id"]: r["rule"] for r in spark.read.parquet(folders.dead_letter_dir).collect()}
    batch_letters = {r["payload_id"]: r["rule"] for r in tables.read(spark, ingest.dead_letter_table(f"{scratch}/batch_dead")).collect()}
    assert stream_letters == batch_letters


def test_payload_stream_shares_its_table_and_repeats_no_batch(spark, small_dir, scratch, monkeypatch):
    from campaign_signals.sinks import tables

    wp = read_table(spark, small_dir, "weather_payloads")
    locs = read_table(spark, small_dir, "locations")
    stored = read_table(spark, small_dir, "daily_weather").limit(500)
    folders = payload_ingest.StreamFolders(f"{scratch}/daily", f"{scratch}/dead", f"{scratch}/ckpt")
    table, source = tables.daily_weather_table(folders.daily_dir), f"{scratch}/src"
    tables.append(stored, table)
    wp.write.parquet(source)

    append = tables.append
    with monkeypatch.context() as patched:

        def stops_after_the_rows(df, spec):
            append(df, spec)
            if spec.path == folders.daily_dir:
                raise RuntimeError("stopped part-way")

        patched.setattr(tables, "append", stops_after_the_rows)
        with pytest.raises(StreamingQueryException):
            payload_ingest.run_payload_stream(spark, source, locs, folders)
    loaded = payload_ingest.run_payload_stream(spark, source, locs, folders)
    tables.append(stored, table)

    checked = payload_ingest.checked_payload_stream(wp, locs).where(F.col("rule").isNull())
    clock = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    expected = flatten.flatten_payloads(checked, locs, clock).count()
    assert expected > 0 and loaded.count() == expected
    assert tables.read(spark, table).count() == expected + 2 * 500


def test_weekly_figures_rewrite_only_changed_weeks_and_survive_a_repeat(spark, scratch):
    from campaign_signals.schemas import DAILY_WEATHER_SCHEMA

    def figures(*days):
        empty = dict.fromkeys(DAILY_WEATHER_SCHEMA.names)
        rows = [empty | {"location": place, "fetch_date": day, "campaign_risk_index": risk} for place, day, risk in days]
        daily = spark.createDataFrame([tuple(r.values()) for r in rows], DAILY_WEATHER_SCHEMA)
        return running_figures.weekly_risk_stream(daily)

    def published():
        latest = running_figures.latest_weekly_figures(spark, out)
        return {(r["location"], str(r["week_start"])): r["avg_risk_score"] for r in latest.collect()}

    def files():
        stored = spark.read.parquet(out).select("week_start", F.input_file_name()).distinct()
        return {tuple(r) for r in stored.collect()}

    out = f"{scratch}/weekly"
    table = running_figures.weekly_figures_table(spark, out)
    early, late = dt.date(2025, 6, 2), dt.date(2025, 6, 10)
    running_figures.merge_changed_weeks(figures(("A", early, 0.1), ("B", early, 0.2), ("A", late, 0.3)), 0, table)
    before = files()
    for _ in range(2):
        running_figures.merge_changed_weeks(figures(("A", early, 0.5)), 1, table)
        assert published() == {("A", "2025-06-01"): 0.5, ("B", "2025-06-01"): 0.2, ("A", "2025-06-08"): 0.3}
    assert {week for week, _ in files() - before} == {dt.date(2025, 6, 1)}
    running_figures.merge_changed_weeks(figures(("B", early, 0.6)), 2, table)
    assert published()[("A", "2025-06-01")] == 0.5 and published()[("B", "2025-06-01")] == 0.6
