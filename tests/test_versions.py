"""The version history and the figures noted at loads, against reading everything."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from campaign_signals.operators import reports
from campaign_signals.plans import load_audit, reference_sql, versions
from campaign_signals.sinks import tables
from campaign_signals.sources.tables import read_table
from tests.compare import assert_same


def sorted_rows(df):
    return sorted(map(repr, df.collect()))


def batches_by_run(daily, n):
    return [daily.where(F.pmod(F.xxhash64("pipeline_run_id"), F.lit(n)) == i) for i in range(n)]


def test_history_from_batches_in_any_order_answers_for_past_dates(spark, small_dir, scratch):
    daily = read_table(spark, small_dir, "daily_weather")
    history = versions.version_history_table(f"{scratch}/history")
    first, second, third = batches_by_run(daily, 3)
    for batch in (third, first, third, second, daily.limit(0)):
        versions.add_versions(batch, history)
    stored = tables.read(spark, history)
    assert_same(stored, small_dir, reference_sql("weather_version_history"))

    begin, end = daily.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    moments = [begin + (end - begin) * i / 4 for i in range(5)] + [begin - dt.timedelta(days=1)]
    for moment in (m.replace(tzinfo=dt.timezone.utc) for m in moments):
        expected = reports.latest_daily_weather(daily, moment)
        assert sorted_rows(versions.weather_as_of(stored, moment)) == sorted_rows(expected)


def test_audit_of_noted_loads_equals_the_full_scan(spark, small_dir, scratch):
    daily = read_table(spark, small_dir, "daily_weather")
    noted = load_audit.load_figures_table(f"{scratch}/figures")
    # Every run comes in two loads, one of which is noted twice.
    half = F.pmod(F.xxhash64("location", "fetch_date"), F.lit(2))
    for load in (1, 0, 1):
        load_audit.note_load(daily.where(half == load), f"load-{load}", noted)
    figures = tables.read(spark, noted)
    audited = load_audit.audit_noted_loads(figures, limit=None)
    assert sorted_rows(audited) == sorted_rows(reports.run_audit(daily, limit=None))
    assert load_audit.audit_noted_loads(figures).collect() == reports.run_audit(daily).collect()
