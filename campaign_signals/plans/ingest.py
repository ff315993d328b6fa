"""Load landed forecast payloads into the fact table.

Three ways to load, sharing one set of checks:

- :func:`ingest_weather_run` is all or nothing: a run with any violation
  appends nothing and reports why.
- :func:`ingest_with_quarantine` loads the good payloads and diverts each
  rejected one, with its reason, to a dead-letter table.
- :func:`replay_quarantined_payloads` re-checks dead letters (possibly
  repaired) and loads those that now pass, without fetching again.

Each job lands its inputs once (a checkpoint in the shared folder), so the rows
that are checked are exactly the rows that are written, and a lost executor
recomputes from the landed copy rather than from the source.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.functions.risk import DEFAULT_RISK_MODEL, RiskModel
from campaign_signals.operators.flatten import daily_columns, flatten_payloads, location_attributes
from campaign_signals.operators.quality import PAYLOAD_RULES, check_payloads, missing_columns, row_violations
from campaign_signals.operators.reports import rows_per_location
from campaign_signals.schemas import (
    DAILY_REQUIRED_COLUMNS,
    DAILY_WEATHER_SCHEMA,
    DEAD_LETTER_SCHEMA,
    WEATHER_PAYLOADS_COLUMNS,
)
from campaign_signals.plans import journal, loads
from campaign_signals.sinks import tables
from campaign_signals.sinks.tables import TableSpec
from campaign_signals.sources import fetch, requests
from campaign_signals.sources.payloads import with_daily_arrays

# Every rule a payload can fail, in the order the first failure is reported.
ALL_RULES = PAYLOAD_RULES + ("check_nonempty", "check_not_null", "check_risk_bounds", "check_unique_key")

REPLAY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("replayed_at", T.TimestampType()),
    ]
)


class AllFetchesFailed(RuntimeError):
    """Every fetch of the run failed, so there is nothing to load."""


def dead_letter_table(path: str) -> TableSpec:
    """Rejected payloads, unchanged, with the rule and detail that rejected them."""
    return TableSpec(path, DEAD_LETTER_SCHEMA)


def replay_log_table(path: str) -> TableSpec:
    """One row per replay attempt of a dead letter (the table is append-only)."""
    return TableSpec(path, REPLAY_LOG_SCHEMA)


@dataclass
class IngestResult:
    """What a load did: rows appended, failed fetches, violations, a summary."""

    status: str
    rows: DataFrame
    failed_fetches: DataFrame
    violations: DataFrame
    summary: DataFrame


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _land_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload_id, landed in the shared folder."""
    return tables.materialize(payloads.dropDuplicates(["payload_id"]).select(*WEATHER_PAYLOADS_COLUMNS))


def _failed_fetches(run_payloads: DataFrame) -> DataFrame:
    return run_payloads.where(~F.coalesce(F.col("http_status") == 200, F.lit(False))).select(
        "payload_id", "run_id", "location", "http_status", "attempts", "error"
    )


def _gate_all_failed(run_payloads: DataFrame) -> None:
    counts = run_payloads.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("http_status") == 200).alias("ok")
    ).first()
    if counts["n"] == 0:
        raise ValueError("no landed payloads to load")
    if counts["ok"] == 0:
        raise AllFetchesFailed(f"all {counts['n']} fetches failed; nothing loaded")


def _checked_payloads(run_payloads: DataFrame) -> DataFrame:
    """Successful payloads with their arrays, first failing rule and detail."""
    ok = run_payloads.where(F.col("http_status") == 200)
    return tables.materialize(check_payloads(with_daily_arrays(ok)))


def ingest_weather_run(
    payloads: DataFrame,
    locations: DataFrame,
    daily_table: TableSpec,
    run_id: str,
    clock: dt.datetime | None = None,
    model: RiskModel = DEFAULT_RISK_MODEL,
    wanted_days: DataFrame | None = None,
) -> IngestResult:
    """Check, flatten, score and append one run's payloads, all or nothing.

    Failed fetches are skipped and reported; if every fetch failed the job
    raises :class:`AllFetchesFailed`. Payload checks run before flattening and
    row checks run per location over the whole batch. Any violation means
    nothing is appended and ``rows`` is empty. With ``wanted_days`` (location,
    fetch_date), other days are checked but not appended.
    """
    spark = payloads.sparkSession
    ingested_at = clock or _now()
    run = _land_payloads(payloads.where(F.col("run_id") == F.lit(run_id)))
    _gate_all_failed(run)
    checked = _checked_payloads(run)
    payload_problems = checked.where(F.col("rule").isNotNull()).select(
        "location",
        "rule",
        F.lit(None).cast("string").alias("field"),
        "detail",
        F.lit(1).cast(T.LongType()).alias("violations"),
    )
    rows = tables.materialize(
        flatten_payloads(checked.where(F.col("rule").isNull()), locations, ingested_at, model)
    )
    absent = missing_columns(rows)
    if absent:
        raise ValueError(f"flattened rows lack required columns: {absent}")
    # A bounded summary of out-of-range scores (their range), never a row list.
    risk = F.col("campaign_risk_index")
    out_of_range = (
        rows.where((risk < 0) | (risk > 1))
        .groupBy("pipeline_run_id", "location")
        .agg(F.min(risk).alias("_lo"), F.max(risk).alias("_hi"))
    )
    row_problems = row_violations(rows).join(
        out_of_range, on=["pipeline_run_id", "location"], how="left"
    ).select(
        "location",
        "rule",
        "field",
        F.when(
            F.col("rule") == "check_risk_bounds",
            F.concat(F.lit("values from "), F.col("_lo").cast("string"), F.lit(" to "), F.col("_hi").cast("string")),
        ).alias("detail"),
        "violations",
    )
    violations = payload_problems.unionByName(row_problems)
    if rows.isEmpty():
        violations = violations.unionByName(
            spark.createDataFrame(
                [(None, "check_nonempty", None, "no rows for the run", 1)],
                violations.schema,
            )
        )
    violations = violations.cache()
    failed = _failed_fetches(run)
    if not violations.isEmpty():
        empty = spark.createDataFrame([], DAILY_WEATHER_SCHEMA)
        return IngestResult("rejected", empty, failed, violations, rows_per_location(empty))
    if wanted_days is not None:
        rows = tables.materialize(rows.join(wanted_days, ["location", "fetch_date"], "left_semi"))
    tables.append(rows, daily_table)
    loaded = daily_columns(rows)
    return IngestResult("loaded", loaded, failed, violations, rows_per_location(loaded))


def _row_rule_per_payload(rows: DataFrame) -> DataFrame:
    """First failing row rule of each payload (null when its rows pass).

    A (fetch_date, location) repeated within a run rejects every payload that
    holds it. The repeat count is a window per (run, location, fetch_date),
    whose groups hold one row per payload that covers the day.
    """
    key = Window.partitionBy("pipeline_run_id", "location", "fetch_date")
    risk = F.col("campaign_risk_index")
    flagged = rows.withColumn("_copies", F.count(F.lit(1)).over(key))
    per_payload = flagged.groupBy("payload_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in DAILY_REQUIRED_COLUMNS],
        F.count_if((risk < 0) | (risk > 1)).alias("_out"),
        F.count_if(F.col("_copies") > 1).alias("_repeated"),
    )
    null_cols = F.filter(
        F.array(
            *[
                F.when(F.col(f"_null_{c}") > 0, F.concat(F.lit(f"{c}: "), F.col(f"_null_{c}").cast("string")))
                for c in DAILY_REQUIRED_COLUMNS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    rule = (
        F.when(F.col("_rows") == 0, F.lit("check_nonempty"))
        .when(F.size(null_cols) > 0, F.lit("check_not_null"))
        .when(F.col("_out") > 0, F.lit("check_risk_bounds"))
        .when(F.col("_repeated") > 0, F.lit("check_unique_key"))
    )
    detail = (
        F.when(rule == "check_not_null", F.concat(F.lit("nulls in "), F.array_join(null_cols, ", ")))
        .when(rule == "check_risk_bounds", F.concat(F.col("_out").cast("string"), F.lit(" rows outside [0, 1]")))
        .when(
            rule == "check_unique_key",
            F.concat(F.col("_repeated").cast("string"), F.lit(" rows repeat a (fetch_date, location)")),
        )
    )
    return per_payload.select("payload_id", rule.alias("row_rule"), detail.alias("row_detail"), "_rows")


def _quarantine_pass(
    checked: DataFrame, locations: DataFrame, ingested_at: dt.datetime, model: RiskModel
) -> tuple[DataFrame, DataFrame]:
    """Decide each checked payload's outcome; return (outcomes, accepted rows).

    ``outcomes`` has payload_id, location, outcome, rule, detail, rows_loaded
    and the payload's own columns (for the dead-letter table).
    """
    rows = tables.materialize(
        flatten_payloads(checked.where(F.col("rule").isNull()), locations, ingested_at, model)
    )
    row_rules = _row_rule_per_payload(rows)
    decided = checked.join(row_rules, on="payload_id", how="left")
    rule = F.coalesce(
        F.col("rule"),
        F.when(F.col("_rows").isNull(), F.lit("check_nonempty")).otherwise(F.col("row_rule")),
    )
    detail = F.when(F.col("rule").isNotNull(), F.col("detail")).otherwise(F.col("row_detail"))
    outcomes = tables.materialize(
        decided.select(
            *WEATHER_PAYLOADS_COLUMNS,
            rule.alias("final_rule"),
            detail.alias("final_detail"),
            F.coalesce(F.col("_rows"), F.lit(0)).cast(T.LongType()).alias("_rows"),
        ).select(
            *WEATHER_PAYLOADS_COLUMNS,
            F.when(F.col("final_rule").isNull(), F.lit("LOADED")).otherwise(F.lit("QUARANTINED")).alias("outcome"),
            F.col("final_rule").alias("rule"),
            F.col("final_detail").alias("detail"),
            F.when(F.col("final_rule").isNull(), F.col("_rows")).otherwise(F.lit(0)).cast(T.LongType()).alias("rows_loaded"),
        )
    )
    accepted = rows.join(
        outcomes.where(F.col("outcome") == "LOADED").select("payload_id"), on="payload_id", how="left_semi"
    )
    return outcomes, accepted


def ingest_with_quarantine(
    payloads: DataFrame,
    locations: DataFrame,
    daily_table: TableSpec,
    dead_letters: TableSpec,
    run_id: str | None = None,
    clock: dt.datetime | None = None,
    model: RiskModel = DEFAULT_RISK_MODEL,
) -> IngestResult:
    """Load the good payloads of a run and divert rejected ones to dead letters.

    With ``run_id`` None every landed run in ``payloads`` is processed in one
    pass. ``rows`` of the result holds one row per successful fetch: location,
    outcome (``LOADED`` or ``QUARANTINED``), the first failed rule and the rows
    loaded. A load that was stopped before is completed under its own clock.
    """
    load = journal.begin(
        payloads.sparkSession, journal.beside(daily_table), f"quarantine {run_id or 'all runs'}", clock or _now()
    )
    ingested_at = load.clock
    selected = payloads if run_id is None else payloads.where(F.col("run_id") == F.lit(run_id))
    run = _land_payloads(selected)
    _gate_all_failed(run)
    checked = _checked_payloads(run)
    outcomes, accepted = _quarantine_pass(checked, locations, ingested_at, model)
    rejected = outcomes.where(F.col("outcome") == "QUARANTINED").select(
        *WEATHER_PAYLOADS_COLUMNS, "rule", "detail", F.lit(ingested_at).alias("quarantined_at")
    )
    load.append(rejected, dead_letters, "quarantined_at")
    load.append(accepted, daily_table, "ingested_at")
    load.finish()
    report = outcomes.select("payload_id", "location", "outcome", "rule", "rows_loaded")
    violations = outcomes.where(F.col("rule").isNotNull()).select(
        "payload_id", "run_id", "location", "rule", "detail"
    )
    return IngestResult("loaded", report, _failed_fetches(run), violations, rows_per_location(daily_columns(accepted)))


def replay_quarantined_payloads(
    dead_letter_rows: DataFrame,
    replay_log_rows: DataFrame,
    locations: DataFrame,
    daily_table: TableSpec,
    replay_log: TableSpec,
    clock: dt.datetime | None = None,
    model: RiskModel = DEFAULT_RISK_MODEL,
) -> DataFrame:
    """Re-check dead letters and load those that now pass; no payload is fetched.

    ``dead_letter_rows`` are dead-letter rows, possibly with repaired bodies.
    ``replay_log_rows`` are earlier replay records: a payload already loaded by
    a replay is not loaded again. Each attempt is appended to the replay log,
    which therefore marks replayed payloads and keeps the latest rule and
    detail of those still failing. Returns one row per dead-letter payload_id:
    outcome, rule and rows loaded by this replay. A replay that was stopped before
    is completed under its own clock, so no payload is loaded twice.
    """
    load = journal.begin(dead_letter_rows.sparkSession, journal.beside(daily_table), "replay", clock or _now())
    replayed_at = load.clock
    done = replay_log_rows.where(F.col("outcome") == "LOADED").select("payload_id").distinct()
    letters = dead_letter_rows.select(*WEATHER_PAYLOADS_COLUMNS).dropDuplicates(["payload_id"])
    pending = letters.join(done, on="payload_id", how="left_anti")
    checked = _checked_payloads(tables.materialize(pending))
    outcomes, accepted = _quarantine_pass(checked, locations, replayed_at, model)
    load.append(accepted, daily_table, "ingested_at")
    load.append(
        outcomes.select(
            "payload_id", "outcome", "rule", "detail", "rows_loaded", F.lit(replayed_at).alias("replayed_at")
        ),
        replay_log,
        "replayed_at",
    )
    load.finish()
    earlier = letters.join(done, on="payload_id", how="left_semi").select(
        "payload_id",
        F.lit("LOADED").alias("outcome"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(0).cast(T.LongType()).alias("rows_loaded"),
    )
    return outcomes.select("payload_id", "outcome", "rule", "rows_loaded").unionByName(earlier)


def fetch_and_ingest(
    locations: DataFrame,
    run_id: str,
    transport_factory,
    payload_table: TableSpec,
    daily_table: TableSpec,
    policy=None,
    clock: dt.datetime | None = None,
    model: RiskModel = DEFAULT_RISK_MODEL,
) -> IngestResult:
    """The whole daily job: plan requests, fetch and land payloads, then load them.

    Payloads are landed before anything is checked, so a failed check can be
    replayed from the landed rows without fetching again.
    """
    plan = requests.request_plan(locations)
    fetched = fetch.fetch_payloads(plan, run_id, transport_factory, policy or fetch.RetryPolicy())
    landed = fetch.land_payloads(fetched, payload_table)
    return ingest_weather_run(landed, locations, daily_table, run_id, clock, model)


def incremental_weather_load(
    locations: DataFrame,
    stored: DataFrame,
    run_id: str,
    transport_factory,
    payload_table: TableSpec,
    daily_table: TableSpec,
    as_of: dt.date | str,
    past_days: int = requests.DEFAULT_PAST_DAYS,
    forecast_days: int = requests.DEFAULT_FORECAST_DAYS,
    policy: fetch.RetryPolicy | None = None,
    clock: dt.datetime | None = None,
) -> DataFrame:
    """Fetch only the days of the window that the fact table lacks, and load them.

    Places that share a name share their days, so each name is asked for once, at
    the coordinates that its rows will carry if these are among the planned ones.
    Stored days inside a request are not appended again. Days whose fetch failed
    stay missing, and the next load asks for them. Returns the appended rows.
    """
    spark = locations.sparkSession
    window = (locations, stored, as_of, past_days, forecast_days)
    missing = tables.materialize(loads.missing_days(*window).select("location", "fetch_date").distinct())
    if missing.isEmpty():
        return spark.createDataFrame([], DAILY_WEATHER_SCHEMA)
    configured = location_attributes(locations).select("location", F.struct("latitude", "longitude").alias("configured"))
    place = F.struct("latitude", "longitude")
    plan = (
        loads.incremental_fetch_plan(*window)
        .join(configured, "location", "left")
        .groupBy("location")
        .agg(F.min_by(F.struct("latitude", "longitude", "start_date", "end_date"), F.struct(place != F.col("configured"), place)).alias("plan"))
        .select("location", "plan.*")
    )
    fetched = fetch.fetch_payloads(requests.missing_days_requests(plan), run_id, transport_factory, policy or fetch.RetryPolicy())
    landed = fetch.land_payloads(fetched, payload_table)
    return ingest_weather_run(landed, locations, daily_table, run_id, clock, wanted_days=missing).rows


__all__ = [
    "fetch_and_ingest",
    "incremental_weather_load",
    "ALL_RULES",
    "AllFetchesFailed",
    "IngestResult",
    "dead_letter_table",
    "ingest_weather_run",
    "ingest_with_quarantine",
    "replay_log_table",
    "replay_quarantined_payloads",
]
