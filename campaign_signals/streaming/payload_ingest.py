"""Load landed forecast payloads continuously into the fact table.

Payloads are read as a stream, kept once per ``payload_id`` (state keyed by the
id, so a payload landing twice, or again after a restart, is loaded once), and
checked one by one: the payload rules, then the row rules evaluated on the
payload's own arrays (nulls in required values, risk outside [0, 1], a date
repeated within the payload), so no cross-row state is needed. Accepted
payloads are flattened into daily rows; rejected ones go to a dead-letter table
with their rule and detail.

Each micro-batch is an ordinary append, so the fact table stays open to other
loads and all its rows stay readable. A batch first notes its clock, the
``ingested_at`` of its rows, under the checkpoint folder. If it stops part-way
and runs again, it reuses that clock and appends only the rows not stored yet,
so a restart neither skips nor repeats a payload.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.functions.dates import ts_lit
from campaign_signals.functions.risk import DEFAULT_RISK_MODEL, RiskModel, risk_index, temp_range
from campaign_signals.operators.flatten import daily_columns, flatten_payloads, location_attributes, to_measure
from campaign_signals.operators.quality import check_payloads
from campaign_signals.schemas import DAILY_FIELDS, WEATHER_PAYLOADS_COLUMNS, WEATHER_PAYLOADS_SCHEMA
from campaign_signals.sinks import tables
from campaign_signals.sinks.tables import TableSpec
from campaign_signals.sources.payloads import with_daily_arrays


@dataclass(frozen=True)
class StreamFolders:
    """Where the stream keeps its checkpoints and writes its two outputs."""

    daily_dir: str
    dead_letter_dir: str
    checkpoint_dir: str


def _row_rule(model: RiskModel) -> tuple[Column, Column]:
    """First failing row rule of a payload, computed on its arrays."""
    days = F.arrays_zip(*[F.col(f).alias(f) for f in DAILY_FIELDS])
    # Scored in stages, each reading the previous stage's named fields, so the
    # rounding expressions never nest inside one another.
    measured = F.transform(
        days,
        lambda d: F.struct(
            F.try_to_date(d["time"], "yyyy-MM-dd").alias("date"),
            to_measure(d["temperature_2m_max"]).alias("t_max"),
            to_measure(d["temperature_2m_min"]).alias("t_min"),
            to_measure(d["precipitation_probability_max"]).alias("prob"),
            to_measure(d["windspeed_10m_max"]).alias("wind"),
        ),
    )
    ranged = F.transform(
        measured,
        lambda r: F.struct(
            r["date"].alias("date"),
            temp_range(r["t_max"], r["t_min"]).alias("range"),
            r["prob"].alias("prob"),
            r["wind"].alias("wind"),
        ),
    )
    scored = F.transform(
        ranged,
        lambda r: F.struct(
            r["date"].alias("date"), risk_index(r["range"], r["prob"], r["wind"], model).alias("risk")
        ),
    )
    dates = F.transform(scored, lambda r: r["date"])
    null_dates = F.size(F.filter(dates, lambda d: d.isNull()))
    out_of_bounds = F.size(F.filter(scored, lambda r: (r["risk"] < 0) | (r["risk"] > 1)))
    repeats = F.size(dates) - F.size(F.array_distinct(dates))
    rule = (
        F.when(null_dates > 0, F.lit("check_not_null"))
        .when(F.col("country").isNull(), F.lit("check_not_null"))
        .when(out_of_bounds > 0, F.lit("check_risk_bounds"))
        .when(repeats > 0, F.lit("check_unique_key"))
    )
    detail = (
        F.when(null_dates > 0, F.concat(F.lit("nulls in fetch_date: "), null_dates.cast("string")))
        .when(F.col("country").isNull(), F.lit("nulls in country"))
        .when(out_of_bounds > 0, F.concat(out_of_bounds.cast("string"), F.lit(" rows outside [0, 1]")))
        .when(repeats > 0, F.concat(repeats.cast("string"), F.lit(" rows repeat a (fetch_date, location)")))
    )
    return rule, detail


def checked_payload_stream(
    payloads: DataFrame, locations: DataFrame, model: RiskModel = DEFAULT_RISK_MODEL
) -> DataFrame:
    """Successful payloads, once per id, with their first failed rule (or null)."""
    once = payloads.dropDuplicates(["payload_id"]).where(F.col("http_status") == 200)
    checked = check_payloads(with_daily_arrays(once))
    places = location_attributes(locations).select("location", "country")
    with_place = checked.join(places, on="location", how="left")
    row_rule, row_detail = _row_rule(model)
    return with_place.withColumn("_row_rule", row_rule).withColumn("_row_detail", row_detail).select(
        *WEATHER_PAYLOADS_COLUMNS,
        *DAILY_FIELDS,
        F.coalesce("rule", "_row_rule").alias("rule"),
        F.when(F.col("rule").isNotNull(), F.col("detail")).otherwise(F.col("_row_detail")).alias("detail"),
    )


def run_payload_stream(
    spark: SparkSession,
    source_dir: str,
    locations: DataFrame,
    folders: StreamFolders,
    model: RiskModel = DEFAULT_RISK_MODEL,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load what has landed (then stop) and return the daily rows loaded so far.

    The configured places are the static side of a stream-static join; Spark
    broadcasts them only while its size estimate stays under the threshold.
    """
    reader = spark.readStream.schema(WEATHER_PAYLOADS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    checked = checked_payload_stream(reader.parquet(source_dir), locations, model)
    daily, letters = tables.daily_weather_table(folders.daily_dir), _dead_letter_table(folders)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = tables.materialize(batch)
        clock, again = _batch_clock(batch.sparkSession, folders, batch_id)
        accepted = batch.where(F.col("rule").isNull())
        rows = daily_columns(flatten_payloads(accepted, locations, clock, model))
        rejected = batch.where(F.col("rule").isNotNull()).select(
            *WEATHER_PAYLOADS_COLUMNS, "rule", "detail", ts_lit(clock).alias("quarantined_at")
        )
        for new, table, loaded_at in ((rows, daily, "ingested_at"), (rejected, letters, "quarantined_at")):
            if again:
                stored = tables.read_or_empty(batch.sparkSession, table).where(F.col(loaded_at) == ts_lit(clock))
                new = tables.conform(new, table.schema).exceptAll(stored)
            tables.append(new, table)

    (
        checked.writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{folders.checkpoint_dir}/payloads")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_loaded(spark, folders)


def _dead_letter_table(folders: StreamFolders) -> TableSpec:
    own = {"rule": T.StringType(), "detail": T.StringType(), "quarantined_at": T.TimestampType()}
    fields = [*WEATHER_PAYLOADS_SCHEMA.fields, *[T.StructField(name, kind) for name, kind in own.items()]]
    return TableSpec(folders.dead_letter_dir, T.StructType(fields))


def _clock_table(folders: StreamFolders) -> TableSpec:
    schema = T.StructType().add("batch_id", T.LongType()).add("loaded_at", "timestamp")
    return TableSpec(f"{folders.checkpoint_dir}/batch_clocks", schema)


def _batch_clock(spark: SparkSession, folders: StreamFolders, batch_id: int) -> tuple[dt.datetime, bool]:
    """The batch's load time, and whether an earlier attempt already noted it."""
    table = _clock_table(folders)
    noted = tables.read_or_empty(spark, table).where(F.col("batch_id") == batch_id)
    row = noted.agg(F.min(F.unix_micros("loaded_at")).alias("micros")).first()
    if row["micros"] is not None:
        return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=row["micros"]), True
    clock = dt.datetime.now(dt.timezone.utc)
    tables.append(spark.createDataFrame([(batch_id, clock)], table.schema), table)
    return clock, False


def read_loaded(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Daily rows that the stream has appended so far, in the fact table's order."""
    clocks = tables.read_or_empty(spark, _clock_table(folders)).select(F.col("loaded_at").alias("ingested_at"))
    daily = tables.read_or_empty(spark, tables.daily_weather_table(folders.daily_dir))
    return daily_columns(daily.join(clocks, "ingested_at", "left_semi"))
