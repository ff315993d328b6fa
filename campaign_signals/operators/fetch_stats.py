"""Fetch bookkeeping over landed forecast payloads.

Landed rows that share a ``payload_id`` are copies of one fetch, so each
summary first keeps one row per ``payload_id`` (a partial aggregation keyed by
the id, which spreads evenly over tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# HTTP statuses that are not worth retrying: the request itself is wrong.
NON_RETRYABLE_STATUSES = (400, 401, 403, 404, 422)


def unique_payloads(payloads: DataFrame) -> DataFrame:
    """One row per ``payload_id``."""
    return payloads.dropDuplicates(["payload_id"])


def fetch_retry_stats(payloads: DataFrame) -> DataFrame:
    """Per location: successes, failures by kind, and retries behind successes."""
    status = F.col("http_status")
    ok = status == 200
    return unique_payloads(payloads).groupBy("location").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("payloads"),
        F.count_if(ok).cast(T.LongType()).alias("ok_payloads"),
        F.count_if(~F.coalesce(ok, F.lit(False))).cast(T.LongType()).alias("failed_payloads"),
        F.count_if(status.isNull()).cast(T.LongType()).alias("timeouts"),
        F.count_if(status.isin(*NON_RETRYABLE_STATUSES)).cast(T.LongType()).alias("non_retryable"),
        F.count_if(ok & (F.col("attempts") > 1)).cast(T.LongType()).alias("retried_ok"),
        F.max("attempts").cast(T.IntegerType()).alias("max_attempts"),
        F.avg("attempts").alias("mean_attempts"),
    )


def fetch_outcomes(payloads: DataFrame) -> DataFrame:
    """Per run: locations requested, fetched and failed, and whether all failed.

    A location succeeded in a run if any of its payloads has status 200. The
    failed list holds at most the run's configured locations.
    """
    per_location = unique_payloads(payloads).groupBy("run_id", "location").agg(
        F.max(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("_ok")
    )
    per_run = per_location.groupBy("run_id").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("locations_requested"),
        F.count_if(F.col("_ok")).cast(T.LongType()).alias("locations_ok"),
        F.count_if(~F.col("_ok")).cast(T.LongType()).alias("locations_failed"),
        F.array_sort(F.collect_list(F.when(~F.col("_ok"), F.col("location")))).alias(
            "failed_locations"
        ),
    )
    return per_run.withColumn("all_failed", F.col("locations_ok") == 0)


def payload_landing_delays(payloads: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Per run: payloads, those landed more than ``late_after_minutes`` after
    their request, and the longest delay in minutes.

    A payload that lands late still loads, but reports built before it landed
    were missing it; this is where to look when a run's figures moved later.
    """
    delay = (F.unix_micros("landed_at") - F.unix_micros("requested_at")) / F.lit(60_000_000.0)
    return unique_payloads(payloads).groupBy("run_id").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("payloads"),
        F.count_if(delay > F.lit(float(late_after_minutes))).cast(T.LongType()).alias("landed_late"),
        F.max(delay).alias("max_delay_minutes"),
        F.min("requested_at").alias("first_requested_at"),
    )
