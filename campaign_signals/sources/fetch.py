"""Fetch forecast payloads for a table of requests, as a Spark job.

Requests are spread over ``concurrency`` partitions; each partition opens one
transport (one HTTP session) and fetches its requests with retries, in turn or
with a small thread pool. Partitions times threads is the number of requests
in flight, which is how a large location list is fetched quickly without
overrunning the service.

Failures are returned as rows (status, attempts, error), never raised, so one
location cannot fail a task. Task retries can repeat requests, so the result
should be landed once (:func:`land_payloads`) and everything downstream read
from the landed rows.

Retry policy: up to ``max_attempts`` attempts, each with a timeout; waits of
``first_wait_s`` doubling after each failed attempt, none after the last; the
statuses 400, 401, 403, 404 and 422 fail at once; any other HTTP error, a
timeout or a connection error is retried.
"""

from __future__ import annotations

import datetime as dt
import http.client
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_signals.schemas import WEATHER_PAYLOADS_COLUMNS, WEATHER_PAYLOADS_SCHEMA
from campaign_signals.sinks import tables
from campaign_signals.sinks.tables import TableSpec

# Statuses that will not succeed on a retry: the request itself is wrong.
FATAL_STATUSES = frozenset({400, 401, 403, 404, 422})


class Response(NamedTuple):
    status: int
    body: str | None


# A transport takes one request (a dict of the request row's fields) and a
# timeout in seconds, and returns a Response or raises TimeoutError,
# ConnectionError or HTTPException. Any other exception fails the request at once.
Transport = Callable[[dict, float], Response]


@dataclass(frozen=True)
class RetryPolicy:
    max_attempts: int = 3
    timeout_s: float = 10.0
    first_wait_s: float = 2.0


@dataclass(frozen=True)
class FetchOutcome:
    http_status: int | None
    attempts: int
    error: str | None
    body: str | None


def fetch_with_retry(
    request: dict,
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
    sleep: Callable[[float], None] = time.sleep,
) -> FetchOutcome:
    """Fetch one request under the retry policy."""
    wait = policy.first_wait_s
    status: int | None = None
    error: str | None = None
    for attempt in range(1, policy.max_attempts + 1):
        try:
            response = transport(request, policy.timeout_s)
        except TimeoutError:
            status, error = None, "timeout"
        except (ConnectionError, http.client.HTTPException) as err:
            status, error = None, f"connection error: {err!r}" if not str(err) else f"connection error: {err}"
        except Exception as err:  # an unforeseen fault of one place must not fail the others
            return FetchOutcome(None, attempt, f"{type(err).__name__}: {err}", None)
        else:
            status = response.status
            if status == 200:
                return FetchOutcome(200, attempt, None, response.body)
            error = f"HTTP {status}"
            if status in FATAL_STATUSES:
                return FetchOutcome(status, attempt, error, None)
        if attempt < policy.max_attempts:
            sleep(wait)
            wait *= 2
    return FetchOutcome(status, policy.max_attempts, f"retries exhausted: {error}", None)


def http_transport(base_url: str) -> Transport:
    """A transport issuing GET ``base_url`` with the request's forecast parameters.

    A request with ``start_date`` and ``end_date`` asks for those days only,
    any other for its ``past_days``.
    """

    def send(request: dict, timeout_s: float) -> Response:
        params = {
            "latitude": request["latitude"],
            "longitude": request["longitude"],
            "daily": ",".join(request["daily"]),
            "timezone": request["timezone"],
        }
        if request.get("start_date") is not None:
            params |= {"start_date": request["start_date"], "end_date": request["end_date"]}
        else:
            params["past_days"] = request["past_days"]
        url = f"{base_url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=timeout_s) as resp:
                return Response(resp.status, resp.read().decode("utf-8", errors="replace"))
        except urllib.error.HTTPError as err:
            return Response(err.code, None)
        except (TimeoutError, urllib.error.URLError) as err:
            if isinstance(getattr(err, "reason", None), TimeoutError) or isinstance(err, TimeoutError):
                raise TimeoutError(str(err)) from err
            raise ConnectionError(str(err)) from err

    return send


def fetch_payloads(
    requests: DataFrame,
    run_id: str,
    transport_factory: Callable[[], Transport],
    policy: RetryPolicy = RetryPolicy(),
    sleep: Callable[[float], None] = time.sleep,
    concurrency: int = 8,
    threads_per_task: int = 1,
) -> DataFrame:
    """One raw payload row per request, in the ``weather_payloads`` schema.

    ``transport_factory`` is called once per partition on the executors.
    Request rows may carry extra columns; they are passed to the transport.
    Requests in flight are ``concurrency`` partitions times
    ``threads_per_task`` threads; with more than one thread the transport
    must be safe to share between threads.
    """
    keyed = requests.withColumn(
        "payload_id", F.xxhash64(F.lit(run_id), "location", "latitude", "longitude")
    ).withColumn("run_id", F.lit(run_id))
    fields = keyed.columns

    def fetch_one(transport: Transport, raw: dict) -> dict:
        # pandas holds a missing number as NaN; transports see None.
        record = {k: None if isinstance(v, float) and math.isnan(v) else v for k, v in raw.items()}
        if record.get("daily") is not None:
            record["daily"] = list(record["daily"])
        requested = dt.datetime.now(dt.timezone.utc)
        outcome = fetch_with_retry(record, transport, policy, sleep)
        return {
            "payload_id": int(record["payload_id"]),
            "run_id": record["run_id"],
            "location": record["location"],
            "requested_at": pd.Timestamp(requested),
            "landed_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
            "http_status": outcome.http_status,
            "attempts": outcome.attempts,
            "error": outcome.error,
            "body": outcome.body,
        }

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        pool = ThreadPoolExecutor(max_workers=threads_per_task) if threads_per_task > 1 else None
        try:
            for batch in batches:
                records = batch[fields].to_dict("records")
                if pool is None:
                    out = [fetch_one(transport, r) for r in records]
                else:
                    out = list(pool.map(lambda r: fetch_one(transport, r), records))
                frame = pd.DataFrame(out, columns=list(WEATHER_PAYLOADS_COLUMNS))
                frame["http_status"] = frame["http_status"].astype("Int32")
                frame["attempts"] = frame["attempts"].astype("Int32")
                yield frame
        finally:
            if pool is not None:
                pool.shutdown(wait=True)

    return keyed.repartition(concurrency).mapInPandas(fetch_partition, WEATHER_PAYLOADS_SCHEMA)


def land_payloads(fetched: DataFrame, table: TableSpec) -> DataFrame:
    """Append fetched payloads once to the landing table and return the landed rows.

    The fetch runs exactly once here (the rows are checkpointed before the
    write), so the rows written are the rows returned.
    """
    landed = tables.materialize(fetched.select(*WEATHER_PAYLOADS_COLUMNS))
    tables.append(landed, table)
    return landed


class AllLocationsFailed(RuntimeError):
    """No location of the run could be fetched."""


def ensure_some_fetched(landed: DataFrame) -> DataFrame:
    """Raise when every fetch of the run failed; otherwise return the successes."""
    counts = landed.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("http_status") == 200).alias("ok")
    ).first()
    if counts["n"] > 0 and counts["ok"] == 0:
        raise AllLocationsFailed(f"all {counts['n']} locations failed to fetch")
    return landed.where(F.col("http_status") == 200)


def weather_payloads_table(path: str) -> TableSpec:
    """The landing table of raw payloads."""
    return TableSpec(path, WEATHER_PAYLOADS_SCHEMA)


__all__ = [
    "FATAL_STATUSES",
    "AllLocationsFailed",
    "FetchOutcome",
    "Response",
    "RetryPolicy",
    "Transport",
    "ensure_some_fetched",
    "fetch_payloads",
    "fetch_with_retry",
    "http_transport",
    "land_payloads",
    "weather_payloads_table",
]

