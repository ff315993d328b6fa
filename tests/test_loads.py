"""Laws of the write jobs, on the sf0.001 tables written into fresh folders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campaign_signals.operators import reports
from campaign_signals.plans import ingest, loads
from campaign_signals.schemas import DAILY_WEATHER_COLUMNS, WEATHER_PAYLOADS_SCHEMA
from campaign_signals.sinks import tables
from campaign_signals.sources.tables import read_table

CLOCK = dt.datetime(2025, 7, 14, 3, 0, tzinfo=dt.timezone.utc)


def rows_of(df):
    return sorted(map(repr, df.select(*DAILY_WEATHER_COLUMNS).collect()))


def latest_runs(daily, n):
    ordered = daily.groupBy("pipeline_run_id").agg(F.min("ingested_at").alias("t")).orderBy(F.desc("t"))
    return [r["pipeline_run_id"] for r in ordered.limit(n).collect()]


def test_append_twice_stores_twice_and_refuses_nulls(spark, small_dir, scratch):
    daily = read_table(spark, small_dir, "daily_weather")
    spec = tables.daily_weather_table(f"{scratch}/daily")
    batch = daily.where(F.col("pipeline_run_id").isin(latest_runs(daily, 2)))
    n = batch.count()
    first = {r["pipeline_run_id"]: r["rows_written"] for r in tables.append_daily_weather(batch, spec).collect()}
    tables.append_daily_weather(batch, spec)
    stored = tables.read(spark, spec)
    assert stored.count() == 2 * n and sum(first.values()) == n
    assert stored.columns == list(DAILY_WEATHER_COLUMNS)
    bad = batch.withColumn("country", F.when(F.col("location") == F.col("location"), None).cast("string"))
    with pytest.raises(tables.NullRequiredColumns):
        tables.append_daily_weather(bad, spec)
    assert tables.read(spark, spec).count() == 2 * n


def test_idempotent_append_writes_nothing_twice(spark, small_dir, scratch):
    daily = read_table(spark, small_dir, "daily_weather")
    latest = latest_runs(daily, 3)
    spec = tables.daily_weather_table(f"{scratch}/daily")
    tables.append(daily.where(~F.col("pipeline_run_id").isin(latest)), spec)
    batch = daily.where(F.col("pipeline_run_id").isin(latest))
    first = loads.idempotent_daily_append(batch, tables.read(spark, spec), spec).collect()
    assert all(r["rows_written"] + r["rows_skipped"] == r["rows_in_batch"] for r in first)
    assert sum(r["rows_in_batch"] for r in first) == batch.count()
    second = loads.idempotent_daily_append(batch, tables.read(spark, spec), spec).collect()
    assert sum(r["rows_written"] for r in second) == 0


def test_restart_completes_a_run_exactly_once(spark, small_dir, scratch):
    daily = read_table(spark, small_dir, "daily_weather")
    run_id = latest_runs(daily, 1)[0]
    in_run = F.col("pipeline_run_id") == run_id
    spec = tables.daily_weather_table(f"{scratch}/daily")
    tables.append(daily.where(~(in_run & (F.xxhash64("location", "fetch_date") % 3 == 0))), spec)
    batch = daily.where(in_run)
    (result,) = loads.restart_interrupted_load(batch, tables.read(spark, spec), spec).collect()
    assert result["rows_final"] == batch.count() and result["rows_found"] < result["rows_final"]
    (again,) = loads.restart_interrupted_load(batch, tables.read(spark, spec), spec).collect()
    assert again["rows_found"] == again["rows_final"] == batch.count()
    stored = tables.read(spark, spec)
    assert rows_of(stored.where(in_run)) == rows_of(batch)
    assert rows_of(stored.where(~in_run)) == rows_of(daily.where(~in_run))


def test_merge_is_order_free_and_idempotent(spark, small_dir, scratch):
    daily = read_table(spark, small_dir, "daily_weather")
    month = F.month("ingested_at")
    months = sorted(r[0] for r in daily.select(month).distinct().collect())
    results = []
    for label, order in (("forward", months), ("backward", list(reversed(months)))):
        current = loads.current_table(f"{scratch}/{label}/current")
        history = tables.daily_weather_table(f"{scratch}/{label}/history")
        for m in order:
            loads.merge_current_weather(daily.where(month == m), tables.read_or_empty(spark, current), current, history)
        results.append(rows_of(tables.read(spark, current)))
    assert results[0] == results[1] == rows_of(reports.latest_daily_weather(daily))
    current = loads.current_table(f"{scratch}/forward/current")
    history = tables.daily_weather_table(f"{scratch}/forward/history")
    loads.merge_current_weather(daily.where(month == months[0]), tables.read(spark, current), current, history)
    assert rows_of(tables.read(spark, current)) == results[0]


def _payloads(spark, small_dir):
    return read_table(spark, small_dir, "weather_payloads")


def test_ingest_is_all_or_nothing(spark, small_dir, scratch):
    wp = _payloads(spark, small_dir)
    locs = read_table(spark, small_dir, "locations")
    run_id = wp.groupBy("run_id").count().orderBy(F.desc("count"), "run_id").first()["run_id"]
    spec = tables.daily_weather_table(f"{scratch}/daily")
    good = wp.where(F.col("run_id") == run_id)
    # Made-up damage: one payload of the run gets a body that is not JSON.
    victim = good.where(F.col("http_status") == 200).first()["payload_id"]
    broken = good.withColumn("body", F.when(F.col("payload_id") == victim, F.lit("<html>")).otherwise(F.col("body")))
    rejected = ingest.ingest_weather_run(broken, locs, spec, run_id, clock=CLOCK)
    assert rejected.status == "rejected" and rejected.rows.count() == 0
    assert tables.read_or_empty(spark, spec).count() == 0
    assert rejected.violations.where(F.col("rule") == "check_payload_object").count() == 1
    clean = good.where(F.col("payload_id") != victim)
    result = ingest.ingest_with_quarantine(
        clean, locs, spec, ingest.dead_letter_table(f"{scratch}/dead"), run_id=run_id, clock=CLOCK
    )
    loaded_ids = [r["payload_id"] for r in result.rows.where(F.col("outcome") == "LOADED").collect()]
    assert loaded_ids
    only_loaded = clean.where(F.col("payload_id").isin(loaded_ids) | (F.col("http_status") != 200))
    spec2 = tables.daily_weather_table(f"{scratch}/daily2")
    loaded = ingest.ingest_weather_run(only_loaded, locs, spec2, run_id, clock=CLOCK)
    assert loaded.status == "loaded"
    assert rows_of(tables.read(spark, spec2)) == rows_of(loaded.rows)


def test_all_failed_fetches_fail_the_run(spark, small_dir, scratch):
    wp = _payloads(spark, small_dir).withColumn("http_status", F.lit(503))
    locs = read_table(spark, small_dir, "locations")
    run_id = wp.first()["run_id"]
    with pytest.raises(ingest.AllFetchesFailed):
        ingest.ingest_weather_run(wp, locs, tables.daily_weather_table(f"{scratch}/d"), run_id, clock=CLOCK)


def test_quarantine_then_replay(spark, small_dir, scratch):
    wp = _payloads(spark, small_dir)
    locs = read_table(spark, small_dir, "locations")
    daily = tables.daily_weather_table(f"{scratch}/daily")
    dead = ingest.dead_letter_table(f"{scratch}/dead")
    log = ingest.replay_log_table(f"{scratch}/log")
    result = ingest.ingest_with_quarantine(wp, locs, daily, dead, clock=CLOCK)
    outcomes = result.rows.collect()
    quarantined = [r for r in outcomes if r["outcome"] == "QUARANTINED"]
    assert quarantined and all(r["rows_loaded"] == 0 and r["rule"] for r in quarantined)
    assert sum(r["rows_loaded"] for r in outcomes) == tables.read(spark, daily).count()
    letters = tables.read(spark, dead)
    assert letters.count() == len(quarantined)
    before = tables.read(spark, daily).count()
    replayed = ingest.replay_quarantined_payloads(letters, tables.read_or_empty(spark, log), locs, daily, log, clock=CLOCK)
    assert all(r["outcome"] == "QUARANTINED" for r in replayed.collect())
    assert tables.read(spark, daily).count() == before
    # Made-up repair: give one dead letter the body of a payload that loaded.
    good_body = wp.where(F.col("http_status") == 200).join(
        result.rows.where(F.col("outcome") == "LOADED").select("payload_id"), "payload_id"
    ).first()["body"]
    target = quarantined[0]["payload_id"]
    repaired = letters.withColumn("body", F.when(F.col("payload_id") == target, F.lit(good_body)).otherwise(F.col("body")))
    ingest.replay_quarantined_payloads(repaired, tables.read(spark, log), locs, daily, log, clock=CLOCK)
    once = tables.read(spark, daily).count()
    assert once > before
    again = ingest.replay_quarantined_payloads(repaired, tables.read(spark, log), locs, daily, log, clock=CLOCK)
    assert tables.read(spark, daily).count() == once
    assert {r["payload_id"]: r["outcome"] for r in again.collect()}[target] == "LOADED"


def test_payload_table_schema_is_kept(spark, small_dir):
    assert _payloads(spark, small_dir).schema == WEATHER_PAYLOADS_SCHEMA


def test_ensure_table_creates_once_and_combines(spark, small_dir, scratch):
    from campaign_signals.sinks import catalog

    daily = read_table(spark, small_dir, "daily_weather")
    spec = tables.daily_weather_table(f"{scratch}/daily")
    name = catalog.ensure_table(spark, "cs_test", "daily_weather", spec, catalog.DAILY_WEATHER_COMMENT)
    assert spark.table(name).count() == 0
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert described.get("Comment") == catalog.DAILY_WEATHER_COMMENT
    assert "# Partition Information" in described
    runs = latest_runs(daily, 2)
    both = tables.combine_batches(*[daily.where(F.col("pipeline_run_id") == r) for r in runs])
    tables.append(both, spec)
    catalog.ensure_table(spark, "cs_test", "daily_weather", spec, catalog.DAILY_WEATHER_COMMENT)
    assert spark.table(name).count() == both.count()
    assert spark.table(name).where(F.col("fetch_date") >= F.lit(dt.date(2025, 6, 1))).count() >= 0
    spark.sql("DROP TABLE IF EXISTS cs_test.daily_weather")


def test_fetch_and_ingest_end_to_end(spark, small_dir, scratch):
    from campaign_signals.sources import fetch

    wp = read_table(spark, small_dir, "weather_payloads")
    locs = read_table(spark, small_dir, "locations")
    good_body = wp.where(F.col("http_status") == 200).first()["body"]

    def factory():
        def send(request, timeout_s):
            return fetch.Response(200, good_body)

        return send

    result = ingest.fetch_and_ingest(
        locs, "run-e2e", factory, fetch.weather_payloads_table(f"{scratch}/wp"),
        tables.daily_weather_table(f"{scratch}/daily"), clock=CLOCK,
    )
    assert result.status == "loaded"
    assert tables.read(spark, tables.daily_weather_table(f"{scratch}/daily")).count() == result.rows.count() > 0


def test_out_of_range_risk_rejects_the_run_with_its_values(spark, scratch):
    import json

    from campaign_signals.schemas import LOCATIONS_SCHEMA

    # Made up for the test: one day with a rain chance of 150%, which scores 1.25.
    daily = {
        "time": ["2026-05-20"],
        "temperature_2m_max": [40.0],
        "temperature_2m_min": [25.0],
        "precipitation_sum": [0.0],
        "precipitation_probability_max": [150],
        "windspeed_10m_max": [60.0],
        "weathercode": [61],
    }
    landed = [(7, "run-v9", "Mumbai", CLOCK, CLOCK, 200, 1, None, json.dumps({"daily": daily}))]
    wp = spark.createDataFrame(landed, WEATHER_PAYLOADS_SCHEMA)
    places = spark.createDataFrame([(1, "Mumbai", 19.0, 72.8, "India", "Asia/Kolkata", CLOCK)], LOCATIONS_SCHEMA)
    spec = tables.daily_weather_table(f"{scratch}/daily")
    result = ingest.ingest_weather_run(wp, places, spec, "run-v9", clock=CLOCK)
    assert result.status == "rejected"
    (row,) = result.violations.collect()
    assert (row["rule"], row["violations"], row["detail"]) == ("check_risk_bounds", 1, "values from 1.25 to 1.25")
    assert tables.read_or_empty(spark, spec).count() == 0


def test_incremental_plan_lists_only_missing_window_dates(spark):
    from campaign_signals.schemas import DAILY_WEATHER_SCHEMA, LOCATIONS_SCHEMA

    as_of = dt.date(2025, 6, 29)
    window = [as_of + dt.timedelta(days=k) for k in range(-7, 7)]
    added = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up places: A has nothing stored, B has the whole window, C lacks its
    # last three days, D is configured twice, E has no coordinates.
    places = [
        (1, "A", 1.0, 1.0, "India", "Asia/Kolkata", added),
        (2, "B", 2.0, 2.0, "India", "Asia/Kolkata", added),
        (3, "C", 3.0, 3.0, "India", "Asia/Kolkata", added),
        (4, "D", 4.0, 4.0, "India", "Asia/Kolkata", added),
        (5, "D", 4.5, 4.5, "India", "Asia/Kolkata", added),
        (6, "E", None, 6.0, "India", "Asia/Kolkata", added),
    ]

    def row(place, day):
        return (day, place, "India", 0.0, 0.0, 30.0, 35.0, 25.0, 10.0, 0.0, 10.0, 5.0, 1.0, 0.3, "LOW", "r1", CLOCK)

    stored = [row("B", d) for d in window] + [row("C", d) for d in window[:-3]] + [row("b", d) for d in window]
    plan = loads.incremental_fetch_plan(
        spark.createDataFrame(places, LOCATIONS_SCHEMA), spark.createDataFrame(stored, DAILY_WEATHER_SCHEMA), as_of
    )
    got = sorted((r["location"], r["latitude"], r["start_date"], r["end_date"], r["missing_days"]) for r in plan.collect())
    assert got == [
        ("A", 1.0, window[0], window[-1], 14),
        ("C", 3.0, window[-3], window[-1], 3),
        ("D", 4.0, window[0], window[-1], 14),
        ("D", 4.5, window[0], window[-1], 14),
    ]
