"""Ways of writing daily rows into the fact table, and planning what to fetch.

- :func:`idempotent_daily_append`: skip rows whose (location, fetch_date) is
  stored already, so a retried load adds nothing.
- :func:`restart_interrupted_load`: finish a run's load that stopped part-way
  so the run's rows are stored exactly once.
- :func:`merge_current_weather`: keep a current-state table with one row per
  location and day, upserted batch by batch, next to the append-only history.
- :func:`incremental_fetch_plan`: request only the window dates not stored yet.

All writes are appends except the current-state table, whose affected
``fetch_date`` partitions are replaced (dynamic partition overwrite) after the
merged rows are materialized, so a merge never reads what it is overwriting.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.functions.dates import to_date_value
from campaign_signals.operators.reports import latest_daily_weather
from campaign_signals.schemas import DAILY_REQUIRED_COLUMNS, DAILY_WEATHER_COLUMNS
from campaign_signals.sinks import catalog, tables
from campaign_signals.sinks.tables import NullRequiredColumns, TableSpec


def _refuse_nulls(batch: DataFrame) -> None:
    row = batch.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in DAILY_REQUIRED_COLUMNS]
    ).first()
    bad = {c: row[c] for c in DAILY_REQUIRED_COLUMNS if row is not None and row[c]}
    if bad:
        raise NullRequiredColumns(f"batch refused, nulls in required columns: {bad}")


def _date_range(batch: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    row = batch.agg(F.min("fetch_date").alias("lo"), F.max("fetch_date").alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def _stored_in_range(stored: DataFrame, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Stored rows in the batch's date range: prunes ``fetch_date`` partitions."""
    if lo is None:
        return stored.limit(0)
    return stored.where(F.col("fetch_date").between(F.lit(lo), F.lit(hi)))


def stored_on_same_days(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows on the dates of the batch."""
    dates = batch.select("fetch_date").distinct()
    return _stored_in_range(stored, *_date_range(batch)).join(dates, on="fetch_date", how="left_semi")


def idempotent_daily_append(batch: DataFrame, stored: DataFrame, table: TableSpec) -> DataFrame:
    """Append only batch rows whose (location, fetch_date) is not stored yet.

    Repeats inside the batch are all appended; stored keys from any run block
    a row, which deliberately also blocks revised forecasts for stored dates.
    Returns rows_in_batch, rows_written and rows_skipped per run.
    """
    staged = tables.materialize(tables.conform(batch, tables.daily_weather_table("").schema))
    _refuse_nulls(staged)
    lo, hi = _date_range(staged)
    stored_keys = _stored_in_range(stored, lo, hi).select("location", "fetch_date").distinct()
    marked = tables.materialize(
        staged.join(
            stored_keys.withColumn("_stored", F.lit(True)), on=["location", "fetch_date"], how="left"
        ).withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False)))
    )
    tables.append(marked.where(~F.col("_stored")).select(*DAILY_WEATHER_COLUMNS), table)
    return marked.groupBy("pipeline_run_id").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rows_in_batch"),
        F.count_if(~F.col("_stored")).cast(T.LongType()).alias("rows_written"),
        F.count_if(F.col("_stored")).cast(T.LongType()).alias("rows_skipped"),
    )


class UnexpectedStoredRows(RuntimeError):
    """The table holds rows of the run that its batch does not have."""


def restart_interrupted_load(batch: DataFrame, stored: DataFrame, table: TableSpec) -> DataFrame:
    """Complete one run's partial load so the run holds exactly ``batch``.

    The stored rows of the run are compared with the batch as multisets
    (``exceptAll``); only the missing copies are appended, so restarting again
    appends nothing. Other runs are never touched. Returns pipeline_run_id,
    rows_found (before) and rows_final (after).
    """
    staged = tables.materialize(tables.conform(batch, tables.daily_weather_table("").schema))
    _refuse_nulls(staged)
    runs = [r["pipeline_run_id"] for r in staged.select("pipeline_run_id").distinct().limit(2).collect()]
    if len(runs) != 1:
        raise ValueError("a restart completes exactly one run; the batch holds " f"{len(runs)} runs")
    run_id = runs[0]
    lo, hi = _date_range(staged)
    present = tables.materialize(
        _stored_in_range(stored, lo, hi)
        .where(F.col("pipeline_run_id") == F.lit(run_id))
        .select(*DAILY_WEATHER_COLUMNS)
    )
    found = present.count()
    if not present.exceptAll(staged).isEmpty():
        raise UnexpectedStoredRows(f"run {run_id} holds rows that are not in its batch")
    missing = tables.materialize(staged.exceptAll(present))
    appended = missing.count()
    if appended:
        tables.append(missing, table)
    spark = batch.sparkSession
    return spark.createDataFrame(
        [(run_id, found, found + appended)],
        "pipeline_run_id string, rows_found bigint, rows_final bigint",
    )


def current_table(path: str) -> TableSpec:
    """The current-state table: one row per (location, fetch_date)."""
    return tables.daily_weather_table(path)


def merge_current_weather(batch: DataFrame, current: DataFrame, current_spec: TableSpec, history: TableSpec) -> None:
    """Upsert one batch into the current-state table and append it to history.

    A batch row replaces the stored row of its (location, fetch_date) when its
    ``ingested_at`` is later, or equal with a greater run id. Only the dates the
    batch touches are read and rewritten. Merging is order-insensitive and
    idempotent, because each key keeps the greatest (ingested_at, run id).
    """
    staged = tables.materialize(
        tables.conform(batch, current_spec.schema).where(
            F.col("location").isNotNull() & F.col("fetch_date").isNotNull()
        )
    )
    tables.append(staged, history)
    if staged.isEmpty():
        return
    affected = stored_on_same_days(current, staged)
    merged = tables.materialize(latest_daily_weather(affected.unionByName(staged)))
    tables.replace_partitions(merged, current_spec)


def missing_days(
    locations: DataFrame, stored: DataFrame, as_of: dt.date | str, past_days: int = 7, forecast_days: int = 7
) -> DataFrame:
    """Every configured place with each day of the window that the fact table lacks for its name.

    The window is ``as_of - past_days`` through ``as_of + forecast_days - 1``.
    Rows of any run count, forecasts included. The stored side is pruned to the
    window's dates before the anti join.
    """
    day = to_date_value(as_of)
    first = day - dt.timedelta(days=past_days)
    last = day + dt.timedelta(days=forecast_days - 1)
    places = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "location_id",
        F.col("name").alias("location"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("fetch_date"),
    )
    held = (
        stored.where(F.col("fetch_date").between(F.lit(first), F.lit(last)))
        .select("location", "fetch_date")
        .distinct()
    )
    return places.join(held, on=["location", "fetch_date"], how="left_anti")


def incremental_fetch_plan(
    locations: DataFrame,
    stored: DataFrame,
    as_of: dt.date | str,
    past_days: int = 7,
    forecast_days: int = 7,
) -> DataFrame:
    """Per configured place, the range and number of its :func:`missing_days`."""
    missing = missing_days(locations, stored, as_of, past_days, forecast_days)
    return missing.groupBy("location_id", "location", "latitude", "longitude").agg(
        F.min("fetch_date").alias("start_date"),
        F.max("fetch_date").alias("end_date"),
        F.count(F.lit(1)).cast(T.LongType()).alias("missing_days"),
    ).select("location", "latitude", "longitude", "start_date", "end_date", "missing_days")


def create_and_load_weather_table(
    spark: SparkSession, database: str, name: str, table: TableSpec, batches: Iterable[DataFrame]
) -> DataFrame:
    """Create the catalog table if it does not exist, and append all batches together.

    Batches are combined by column name, whatever their column order, repeats
    included. If any row lacks a required column nothing is appended. Returns
    rows and runs per stored ``fetch_date``.
    """
    qualified = catalog.ensure_table(spark, database, name, table, catalog.DAILY_WEATHER_COMMENT)
    tables.append_daily_weather(tables.combine_batches(*batches), table)
    catalog.refresh_partitions(spark, qualified)
    return tables.read(spark, table).groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("pipeline_run_id").alias("runs")
    )
