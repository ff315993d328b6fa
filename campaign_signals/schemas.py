"""Schemas of every table the library reads or writes.

Each table is declared once here, so that readers never infer types and writers
always emit the same column order. The fact table's column order is fixed:
reports, sinks and checks all select ``DAILY_WEATHER_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven parallel arrays of a forecast payload's ``daily`` object, in the order
# the payload checks report them.
DAILY_FIELDS = (
    "time",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "precipitation_probability_max",
    "windspeed_10m_max",
    "weathercode",
)

# The six daily variables a forecast request asks for (``time`` always comes back).
REQUESTED_DAILY_VARIABLES = DAILY_FIELDS[1:]

DAILY_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("fetch_date", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("avg_temp_c", T.DoubleType()),
        T.StructField("max_temp_c", T.DoubleType()),
        T.StructField("min_temp_c", T.DoubleType()),
        T.StructField("temp_variance_c", T.DoubleType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("precipitation_prob", T.DoubleType()),
        T.StructField("windspeed_kmh", T.DoubleType()),
        T.StructField("weathercode", T.DoubleType()),
        T.StructField("campaign_risk_index", T.DoubleType()),
        T.StructField("risk_category", T.StringType()),
        T.StructField("pipeline_run_id", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
DAILY_WEATHER_COLUMNS = tuple(f.name for f in DAILY_WEATHER_SCHEMA.fields)

# Columns that break remaining ties between different rows of the same
# (location, fetch_date, ingested_at, pipeline_run_id), so picks are repeatable.
DAILY_TIEBREAK_COLUMNS = tuple(
    c for c in DAILY_WEATHER_COLUMNS if c not in ("fetch_date", "location", "ingested_at", "pipeline_run_id")
)

# Columns a stored daily row may never leave empty.
DAILY_REQUIRED_COLUMNS = ("fetch_date", "location", "country", "pipeline_run_id", "ingested_at")

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

WEATHER_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
WEATHER_PAYLOADS_COLUMNS = tuple(f.name for f in WEATHER_PAYLOADS_SCHEMA.fields)

WORKSPACES_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("channels", T.ArrayType(T.StringType())),
        T.StructField("currency", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

FETCH_ATTEMPTS_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_returned", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

METRIC_SNAPSHOTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("is_stale", T.BooleanType()),
    ]
)
METRIC_SNAPSHOT_COLUMNS = tuple(f.name for f in METRIC_SNAPSHOTS_SCHEMA.fields)

CHANNEL_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

ANOMALY_THRESHOLDS_SCHEMA = T.StructType(
    [
        T.StructField("threshold_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

CAMPAIGN_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("spend", T.DoubleType()),
        T.StructField("conversions", T.LongType()),
    ]
)

BUDGETS_SCHEMA = T.StructType(
    [
        T.StructField("budget_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("budget", T.DoubleType()),
        T.StructField("set_at", T.TimestampType()),
    ]
)

TOUCHPOINTS_SCHEMA = T.StructType(
    [
        T.StructField("touch_id", T.LongType()),
        T.StructField("contact_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("touched_at", T.TimestampType()),
    ]
)

CONVERSION_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("conversion_id", T.LongType()),
        T.StructField("contact_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("converted_at", T.TimestampType()),
        T.StructField("pipeline_value", T.DoubleType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("channels_ok", T.ArrayType(T.StringType())),
        T.StructField("channels_failed", T.ArrayType(T.StringType())),
        T.StructField("rows_written", T.LongType()),
        T.StructField("anomalies_flagged", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
    ]
)
RUN_LOG_COLUMNS = tuple(f.name for f in RUN_LOG_SCHEMA.fields)

ANOMALY_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("prior_value", T.DoubleType()),
        T.StructField("delta_pct", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("direction", T.StringType()),
    ]
)
ANOMALY_EVENT_COLUMNS = tuple(f.name for f in ANOMALY_EVENT_SCHEMA.fields)

CLIENT_DIGESTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("digest_json", T.StringType()),
    ]
)

DEAD_LETTER_SCHEMA = T.StructType(
    list(WEATHER_PAYLOADS_SCHEMA.fields)
    + [
        T.StructField("rule", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("quarantined_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "locations": LOCATIONS_SCHEMA,
    "weather_payloads": WEATHER_PAYLOADS_SCHEMA,
    "daily_weather": DAILY_WEATHER_SCHEMA,
    "workspaces": WORKSPACES_SCHEMA,
    "fetch_attempts": FETCH_ATTEMPTS_SCHEMA,
    "metric_snapshots": METRIC_SNAPSHOTS_SCHEMA,
    "channel_rows": CHANNEL_ROWS_SCHEMA,
    "anomaly_thresholds": ANOMALY_THRESHOLDS_SCHEMA,
    "campaign_results": CAMPAIGN_RESULTS_SCHEMA,
    "budgets": BUDGETS_SCHEMA,
    "touchpoints": TOUCHPOINTS_SCHEMA,
    "conversion_events": CONVERSION_EVENTS_SCHEMA,
}
