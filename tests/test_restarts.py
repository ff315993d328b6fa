"""Jobs stopped between any two writes store every row once when they run again."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest
from pyspark.sql import functions as F

from campaign_signals.plans import ingest, loads
from campaign_signals.schemas import DAILY_WEATHER_SCHEMA, LOCATIONS_SCHEMA, WEATHER_PAYLOADS_SCHEMA
from campaign_signals.sinks import tables
from campaign_signals.sources import fetch

NOON = dt.datetime(2025, 7, 1, 12, tzinfo=dt.timezone.utc)
PLACES = [(1, "Aa", 1.0, 2.0, "X", "UTC", NOON), (2, "Aa", 3.0, 4.0, "Y", "UTC", NOON + dt.timedelta(1)),
          (3, "Bb", 5.0, 6.0, "X", "UTC", NOON), (4, "Cc", None, 6.0, "X", "UTC", NOON)]


class Stopped(RuntimeError):
    """The made-up loss of the job's process."""


def body(days: list[dt.date], *dropped: str) -> str:
    """A made-up forecast for some days, without the dropped fields."""
    fields = {"temperature_2m_max": 30, "temperature_2m_min": 20, "precipitation_sum": 0,
              "precipitation_probability_max": 50, "windspeed_10m_max": 30, "weathercode": 1}
    daily = {"time": [d.isoformat() for d in days]} | {f: [v] * len(days) for f, v in fields.items() if f not in dropped}
    return json.dumps({"daily": daily})


@pytest.fixture(scope="module")
def locations(spark):
    return spark.createDataFrame(PLACES, LOCATIONS_SCHEMA)


@pytest.mark.parametrize("stop_after", range(8))
def test_quarantine_and_replay_survive_a_stop(spark, locations, scratch, monkeypatch, stop_after):
    days = [dt.date(2025, 7, 1), dt.date(2025, 7, 2)]
    payloads = spark.createDataFrame(
        [(1, "r", "Aa", NOON, NOON, 200, 1, None, body(days)), (2, "r", "Bb", NOON, NOON, 200, 1, None, body(days, "weathercode"))],
        WEATHER_PAYLOADS_SCHEMA,
    )
    daily = tables.daily_weather_table(f"{scratch}/daily")
    dead, log = ingest.dead_letter_table(f"{scratch}/dead"), ingest.replay_log_table(f"{scratch}/log")

    def quarantine(clock):
        ingest.ingest_with_quarantine(payloads, locations, daily, dead, "r", clock)

    def replay(clock):
        letters = tables.read(spark, dead).withColumn("body", F.lit(body(days)))
        ingest.replay_quarantined_payloads(letters, tables.read_or_empty(spark, log), locations, daily, log, clock)

    waiting = [quarantine, replay]

    def run_jobs(clock):
        while waiting:
            waiting[0](clock)
            waiting.pop(0)

    writes, append = itertools.count(), tables.append

    def stopping(df, table):
        if next(writes) == stop_after:
            raise Stopped
        append(df, table)

    monkeypatch.setattr(tables, "append", stopping)
    with pytest.raises(Stopped):
        run_jobs(NOON)
    monkeypatch.setattr(tables, "append", append)
    run_jobs(NOON + dt.timedelta(hours=1))
    stored = tables.read(spark, daily)
    assert sorted((r["location"], r["fetch_date"]) for r in stored.collect()) == [(p, d) for p in ("Aa", "Bb") for d in days]
    assert [r["payload_id"] for r in tables.read(spark, dead).collect()] == [2]
    assert [r["outcome"] for r in tables.read(spark, log).collect()] == ["LOADED"]


def test_incremental_load_fetches_only_missing_days(spark, locations, scratch):
    as_of = dt.date(2025, 7, 10)
    window = [as_of + dt.timedelta(i) for i in range(-7, 7)]
    row = (None, "Bb", "X", 5.0, 6.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.1, "LOW", "old", NOON)
    held = [(d, *row[1:]) for d in window[2:5] + window[8:]]
    daily, landed = tables.daily_weather_table(f"{scratch}/daily"), fetch.weather_payloads_table(f"{scratch}/landed")
    tables.append(spark.createDataFrame(held, DAILY_WEATHER_SCHEMA), daily)

    def service():
        def send(request, timeout_s):
            first, last = request["start_date"], request["end_date"]
            return fetch.Response(200, body([first + dt.timedelta(i) for i in range((last - first).days + 1)]))
        return send

    def load(run_id):
        return ingest.incremental_weather_load(locations, tables.read(spark, daily), run_id, service, landed, daily, as_of)

    rows = load("new").collect()
    missing = [("Aa", d) for d in window] + [("Bb", d) for d in window if d not in {h[0] for h in held}]
    assert sorted((r["location"], r["fetch_date"]) for r in rows) == missing
    assert {(r["campaign_risk_index"], r["pipeline_run_id"]) for r in rows} == {(0.55, "new")}
    assert {(r["location"], r["country"], r["latitude"]) for r in rows} == {("Aa", "X", 1.0), ("Bb", "X", 5.0)}
    assert tables.read(spark, daily).count() == 28 and tables.read(spark, landed).count() == 2
    assert load("again").count() == 0 and tables.read(spark, landed).count() == 2


def test_table_is_created_once_and_loaded_by_column_name(spark, scratch):
    good = spark.createDataFrame([(dt.date(2025, 7, 1), *["x"] * 2, *[1.0] * 11, "LOW", run, NOON) for run in "aab"], DAILY_WEATHER_SCHEMA)
    spec = tables.daily_weather_table(f"{scratch}/made")
    batches = [good.select(*reversed(good.columns)), good.where("pipeline_run_id = 'b'")]
    for times in (1, 2):
        found = loads.create_and_load_weather_table(spark, "made", "daily", spec, batches).collect()
        assert [tuple(r) for r in found] == [(dt.date(2025, 7, 1), 4 * times, 2)]
    with pytest.raises(tables.NullRequiredColumns):
        loads.create_and_load_weather_table(spark, "made", "daily", spec, [good, good.withColumn("country", F.lit(None).cast("string"))])
    assert tables.read(spark, spec).count() == 8
    spark.sql("DROP TABLE made.daily")
