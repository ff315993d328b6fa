"""Weather queries over a folder of tables: read, then run one operator.

Each function takes the session and the folder holding the tables, plus the
query's parameters with the defaults a daily schedule uses. When ``as_of`` is
not given it is the UTC date of the latest load in ``daily_weather``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_signals.operators import fetch_stats, flatten, locations, quality, reports
from campaign_signals.plans import loads, versions
from campaign_signals.sources import payloads, requests
from campaign_signals.sources.tables import read_table


def _daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_weather")


def _as_of(daily: DataFrame, as_of: dt.date | str | None) -> dt.date | str:
    return reports.default_as_of(daily) if as_of is None else as_of


def weekly_risk_summary(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Weekly campaign risk per location over the last 30 days."""
    daily = _daily(spark, base_dir)
    return reports.weekly_risk_summary(daily, _as_of(daily, as_of))


def location_risk_ranking(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Locations ranked by this week's mean campaign risk."""
    daily = _daily(spark, base_dir)
    return reports.location_risk_ranking(daily, _as_of(daily, as_of))


def risk_trend(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily risk of the last 14 days with a rolling mean and a change."""
    daily = _daily(spark, base_dir)
    return reports.risk_trend(daily, _as_of(daily, as_of))


def best_worst_days(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Three riskiest and three safest scored days per location."""
    daily = _daily(spark, base_dir)
    return reports.best_worst_days(daily, _as_of(daily, as_of))


def heat_stress(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Hot-day counts and the campaign-mix signal per location."""
    daily = _daily(spark, base_dir)
    return reports.heat_stress(daily, _as_of(daily, as_of))


def run_audit(spark: SparkSession, base_dir: str, expected_locations: int = 5) -> DataFrame:
    """Coverage and null rates of the ten most recent load runs."""
    return reports.run_audit(_daily(spark, base_dir), expected_locations)


def approx_run_audit(spark: SparkSession, base_dir: str, expected_locations: int = 5) -> DataFrame:
    """Per-run audit of every run with an approximate location count."""
    return reports.approx_run_audit(_daily(spark, base_dir), expected_locations)


def rows_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows per run and location, with run totals."""
    return reports.rows_per_location(_daily(spark, base_dir))


def mean_risk_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean risk per run and location with its three-decimal label."""
    return reports.mean_risk_per_location(_daily(spark, base_dir))


def scan_window(
    spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None, mode: str = "last_30_days"
) -> DataFrame:
    """Stored daily rows from a window's first date onward."""
    daily = _daily(spark, base_dir)
    return reports.scan_window(daily, _as_of(daily, as_of), mode)


def latest_daily_weather(
    spark: SparkSession, base_dir: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """One current version per location and day."""
    return reports.latest_daily_weather(_daily(spark, base_dir), as_of)


def deduplicated_weekly_risk(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Weekly risk counted on one stored version per location and day."""
    daily = _daily(spark, base_dir)
    return reports.deduplicated_weekly_risk(daily, _as_of(daily, as_of))


def history_repeat_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the history repeats days and holds exact copies."""
    return reports.history_repeat_audit(_daily(spark, base_dir))


def weather_date_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days missing from each location's stored history."""
    return reports.weather_date_gaps(_daily(spark, base_dir))


def daily_risk_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, locations by current risk category and the riskiest one."""
    return reports.daily_risk_mix(_daily(spark, base_dir))


def fetch_retry_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location, fetch successes, failures by kind and retries."""
    return fetch_stats.fetch_retry_stats(read_table(spark, base_dir, "weather_payloads"))


def fetch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, which locations were fetched and which failed."""
    return fetch_stats.fetch_outcomes(read_table(spark, base_dir, "weather_payloads"))


def location_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configured names that collide after folding, or carry stray white space."""
    return locations.location_name_conflicts(read_table(spark, base_dir, "locations"))


def request_plan(
    spark: SparkSession, base_dir: str, past_days: int = requests.DEFAULT_PAST_DAYS,
    timezone: str = requests.DEFAULT_TIMEZONE,
) -> DataFrame:
    """One forecast request per configured place with coordinates."""
    return requests.request_plan(read_table(spark, base_dir, "locations"), past_days, timezone)


def parse_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each successful payload's seven daily arrays, as JSON text."""
    return payloads.parse_payloads(read_table(spark, base_dir, "weather_payloads"))


def payload_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first structural rule each successful payload breaks.

    Copies of a payload give identical violations, so the bodies are checked
    where they are read and only the (small) violation rows are deduplicated.
    """
    landed = read_table(spark, base_dir, "weather_payloads").where(F.col("http_status") == 200)
    return quality.payload_violations(payloads.with_daily_arrays(landed)).dropDuplicates(["payload_id"])


def flatten_daily_weather(
    spark: SparkSession, base_dir: str, clock: dt.datetime | None = None
) -> DataFrame:
    """Scored daily rows of every valid payload, stamped with the job clock."""
    landed = payloads.successful_payloads(read_table(spark, base_dir, "weather_payloads"))
    checked = quality.check_payloads(payloads.with_daily_arrays(landed))
    rows = flatten.flatten_payloads(
        checked,
        read_table(spark, base_dir, "locations"),
        clock or dt.datetime.now(dt.timezone.utc),
    )
    return flatten.daily_columns(rows)


def row_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows breaking a row rule, per run and location."""
    return quality.row_violations(_daily(spark, base_dir))


def incremental_fetch_plan(
    spark: SparkSession,
    base_dir: str,
    as_of: dt.date | str | None = None,
    past_days: int = requests.DEFAULT_PAST_DAYS,
    forecast_days: int = requests.DEFAULT_FORECAST_DAYS,
) -> DataFrame:
    """Per place, the fetch-window dates the fact table does not hold yet."""
    daily = _daily(spark, base_dir)
    return loads.incremental_fetch_plan(
        read_table(spark, base_dir, "locations"), daily, _as_of(daily, as_of), past_days, forecast_days
    )


def payload_landing_delays(spark: SparkSession, base_dir: str, late_after_minutes: int = 60) -> DataFrame:
    """Per run, payloads landed late and the longest landing delay."""
    return fetch_stats.payload_landing_delays(read_table(spark, base_dir, "weather_payloads"), late_after_minutes)


def forecast_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast errors of risk and temperature by lead time against the final versions."""
    return reports.forecast_skill(_daily(spark, base_dir))


def weather_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored version of a place's day with the time in which it was current."""
    return versions.version_spans(read_table(spark, base_dir, "daily_weather"))
