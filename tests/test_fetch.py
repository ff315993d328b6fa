"""The fetch job's retry policy, with scripted transports and no network."""

from __future__ import annotations

import http.client
import json

import pytest
from pyspark.sql import functions as F

from campaign_signals.plans import loads
from campaign_signals.schemas import LOCATIONS_SCHEMA
from campaign_signals.sources import fetch, requests


def scripted(*steps):
    """A transport answering with ``steps`` in order: a status or an exception class."""
    calls = []

    def send(request, timeout_s):
        step = steps[len(calls)]
        calls.append(step)
        if isinstance(step, type) and issubclass(step, Exception):
            raise step("scripted")
        return fetch.Response(step, '{"daily": {}}' if step == 200 else None)

    return send, calls


def run(*steps):
    send, calls = scripted(*steps)
    waits = []
    outcome = fetch.fetch_with_retry({"location": "Mumbai"}, send, fetch.RetryPolicy(), waits.append)
    return outcome, waits, calls


def test_success_first_time():
    outcome, waits, _ = run(200)
    assert (outcome.http_status, outcome.attempts, waits) == (200, 1, [])


def test_server_errors_then_success():
    outcome, waits, _ = run(503, 503, 200)
    assert (outcome.http_status, outcome.attempts, waits) == (200, 3, [2.0, 4.0])


def test_retries_exhausted_without_a_final_wait():
    outcome, waits, calls = run(503, 503, 503)
    assert (outcome.http_status, outcome.attempts, waits, len(calls)) == (503, 3, [2.0, 4.0], 3)
    assert outcome.body is None and "exhausted" in outcome.error


@pytest.mark.parametrize("status", [400, 401, 403, 404, 422])
def test_request_errors_fail_at_once(status):
    outcome, waits, _ = run(status)
    assert (outcome.http_status, outcome.attempts, waits) == (status, 1, [])


def test_timeouts_and_connection_errors_are_retried():
    outcome, _, _ = run(TimeoutError, TimeoutError, 200)
    assert (outcome.http_status, outcome.attempts) == (200, 3)
    outcome, _, _ = run(ConnectionError, 200)
    assert (outcome.http_status, outcome.attempts) == (200, 2)


def test_too_many_requests_is_retried():
    outcome, _, _ = run(429, 200)
    assert (outcome.http_status, outcome.attempts) == (200, 2)


def test_request_plan_and_fetch_job(spark, scratch):
    import datetime as dt

    added = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "Mumbai", 19.076, 72.8777, "India", "Asia/Kolkata", added),
        (2, "Delhi", 28.6139, 77.209, "India", "Asia/Kolkata", added),
        (3, "Nowhere", None, 77.0, "India", "Asia/Kolkata", added),
    ]
    plan = requests.request_plan(spark.createDataFrame(rows, LOCATIONS_SCHEMA))
    assert plan.count() == 2
    first = plan.first()
    assert first["daily"] == [
        "temperature_2m_max", "temperature_2m_min", "precipitation_sum",
        "precipitation_probability_max", "windspeed_10m_max", "weathercode",
    ]
    assert (first["timezone"], first["past_days"]) == ("Asia/Kolkata", 7)

    def factory():
        def send(request, timeout_s):
            if request["location"] == "Delhi":
                return fetch.Response(404, None)
            return fetch.Response(200, '{"daily": {"time": []}}')

        return send

    fetched = fetch.fetch_payloads(plan, "run-1", factory, sleep=lambda s: None, concurrency=2)
    landed = fetch.land_payloads(fetched, fetch.weather_payloads_table(f"{scratch}/payloads"))
    got = {r["location"]: (r["http_status"], r["attempts"]) for r in landed.collect()}
    assert got == {"Mumbai": (200, 1), "Delhi": (404, 1)}
    assert fetch.ensure_some_fetched(landed).count() == 1
    failing = landed.withColumn("http_status", F.lit(503))
    with pytest.raises(fetch.AllLocationsFailed):
        fetch.ensure_some_fetched(failing)


def test_missing_request_numbers_reach_the_transport_as_none(spark):
    rows = [("A", 1.0, 2.0, None), ("B", 1.0, 2.0, 503)]
    plan = spark.createDataFrame(rows, "location string, latitude double, longitude double, canned int")
    seen = []

    def factory():
        def send(request, timeout_s):
            if request["canned"] is None:
                raise TimeoutError("made up for the test: no answer")
            return fetch.Response(int(request["canned"]), None)

        return send

    out = fetch.fetch_payloads(plan, "run-x", factory, sleep=seen.append, concurrency=1).collect()
    got = {r["location"]: (r["http_status"], r["attempts"], r["error"]) for r in out}
    assert got["A"][0] is None and got["A"][1] == 3 and "timeout" in got["A"][2]
    assert got["B"][:2] == (503, 3)


def test_threads_per_task_fetch_every_request_once(spark):
    rows = [(f"P{i}", float(i), float(i), 200 if i % 3 else 404) for i in range(60)]
    plan = spark.createDataFrame(rows, "location string, latitude double, longitude double, canned int")

    def factory():
        def send(request, timeout_s):
            return fetch.Response(int(request["canned"]), "{}" if request["canned"] == 200 else None)

        return send

    out = fetch.fetch_payloads(plan, "run-t", factory, sleep=lambda s: None, concurrency=3, threads_per_task=4)
    got = sorted((r["location"], r["http_status"], r["attempts"]) for r in out.collect())
    assert got == sorted((f"P{i}", 200 if i % 3 else 404, 1) for i in range(60))


def test_broken_responses_fail_only_their_own_request():
    def cut_off(request, timeout_s):
        raise http.client.IncompleteRead(b"{")

    def unforeseen(request, timeout_s):
        raise ValueError("no such place")

    waits = []
    retried = fetch.fetch_with_retry({}, cut_off, sleep=waits.append)
    assert (retried.http_status, retried.attempts, retried.body, len(waits)) == (None, 3, None, 2)
    failed = fetch.fetch_with_retry({}, unforeseen, sleep=waits.append)
    assert (failed.http_status, failed.attempts, failed.error) == (None, 1, "ValueError: no such place")


def test_incremental_plan_fetches_only_missing_dates(spark):
    """Of the two weeks around the 10th only the 5th and later are missing."""
    import datetime as dt

    added = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    places = spark.createDataFrame([(1, "Porto", 41.15, -8.61, "Portugal", "Europe/Lisbon", added)], LOCATIONS_SCHEMA)
    held = spark.sql("select 'Porto' location, explode(sequence(date'2025-09-03', date'2025-09-04')) fetch_date")
    plan = loads.incremental_fetch_plan(places, held, dt.date(2025, 9, 10))

    def factory():
        def send(request, timeout_s):
            days = (request["end_date"] - request["start_date"]).days + 1
            dates = [str(request["start_date"] + dt.timedelta(days=i)) for i in range(days)]
            return fetch.Response(200, json.dumps({"daily": {"time": dates}}))

        return send

    fetched = fetch.fetch_payloads(requests.missing_days_requests(plan), "run-2", factory, sleep=lambda s: None)
    arrived = fetched.select("location", F.explode(F.from_json("body", "daily struct<time array<date>>")["daily"]["time"]).alias("fetch_date"))
    assert [str(r["fetch_date"]) for r in arrived.orderBy("fetch_date").collect()] == [
        str(dt.date(2025, 9, 5) + dt.timedelta(days=i)) for i in range(12)
    ]
    assert loads.incremental_fetch_plan(places, held.unionByName(arrived), dt.date(2025, 9, 10)).isEmpty()
