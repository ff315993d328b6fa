"""Forecast requests: one per configured place with coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.schemas import REQUESTED_DAILY_VARIABLES

DEFAULT_TIMEZONE = "Asia/Kolkata"
DEFAULT_PAST_DAYS = 7
DEFAULT_FORECAST_DAYS = 7


def request_plan(
    locations: DataFrame, past_days: int = DEFAULT_PAST_DAYS, timezone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """One request row per location with both coordinates.

    The six daily variables limit the response to what the fact table stores,
    and ``past_days`` sets how far back the service looks (it returns as many
    forecast days again). Repeated names give repeated requests.
    """
    return locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("name").alias("location"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.array(*[F.lit(v) for v in REQUESTED_DAILY_VARIABLES]).alias("daily"),
        F.lit(timezone).alias("timezone"),
        F.lit(past_days).cast(T.IntegerType()).alias("past_days"),
    )


def missing_days_requests(plan: DataFrame, timezone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """One request per row of an incremental fetch plan, for its dates only."""
    return plan.select(
        "location",
        "latitude",
        "longitude",
        F.array(*[F.lit(v) for v in REQUESTED_DAILY_VARIABLES]).alias("daily"),
        F.lit(timezone).alias("timezone"),
        "start_date",
        "end_date",
    )
