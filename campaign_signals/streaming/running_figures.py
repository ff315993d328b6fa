"""Running figures kept current while daily rows stream into the fact table.

- :func:`run_weekly_risk_stream` keeps the weekly risk summary per location and
  Sunday week in Spark's state store. No week is ever closed: there is no
  watermark, because a late row (an old week, or a run loaded days late) must
  still update its week. State holds one entry per (location, week), bounded
  by configured places times weeks, not by rows. Each micro-batch publishes only
  the weeks that it changed.
- :func:`run_audit_stream` keeps per-run audit figures. An exact distinct
  count of locations cannot be a streaming aggregate, so each micro-batch
  writes partial aggregates keyed by (run, location) into a table partition
  named by its batch id (overwritten on a replay, so a restart neither loses
  nor double counts), and the audit is read from the partials.

Both take the folder the rows land in, a checkpoint folder and an output
folder; each run processes what has landed and stops (``availableNow``), so a
scheduler can call it again later and it resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.operators.reports import audit_figures, weekly_summary_rows
from campaign_signals.schemas import DAILY_WEATHER_SCHEMA
from campaign_signals.sinks.tables import TableSpec, read_or_empty, replace_partitions


def read_daily_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Daily rows landing as Parquet files in ``source_dir``, as a stream."""
    reader = spark.readStream.schema(DAILY_WEATHER_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def weekly_risk_stream(daily_stream: DataFrame) -> DataFrame:
    """The weekly risk summary over every streamed row with a date."""
    return weekly_summary_rows(daily_stream.where(F.col("fetch_date").isNotNull()))


def weekly_figures_table(spark: SparkSession, path: str) -> TableSpec:
    """The published weekly figures.

    A week has up to two versions, in the slots 0 and 1. Its next version goes to the
    slot that does not hold the latest one, so a write that stops part-way never harms
    what readers see.
    """
    figures = weekly_summary_rows(spark.createDataFrame([], DAILY_WEATHER_SCHEMA)).schema
    schema = T.StructType([*figures.fields]).add("version", T.LongType()).add("slot", T.IntegerType())
    return TableSpec(path, schema, ("week_start", "slot"))


def _latest_versions(rows: DataFrame) -> DataFrame:
    """The newest row of each place and week; a later version of a week holds all places of the earlier one."""
    newest = rows.groupBy("location", "week_start").agg(F.max_by(F.struct(*rows.columns), "version").alias("row"))
    return newest.select("row.*")


def merge_changed_weeks(changed: DataFrame, version: int, table: TableSpec) -> None:
    """Publish changed weekly figures as a new version of their weeks; other weeks are not touched.

    Only older versions are read, so publishing the same version again gives the same result.
    """
    spark = changed.sparkSession
    # Bounded by the calendar, not by the rows.
    weeks = [r["week_start"] for r in changed.select("week_start").distinct().collect()]
    if not weeks:
        return
    stored = read_or_empty(spark, table).where(F.col("week_start").isin(weeks) & (F.col("version") < version))
    next_slots = stored.groupBy("week_start").agg((1 - F.max_by("slot", "version")).alias("next_slot"))
    merged = _latest_versions(stored.drop("slot").unionByName(changed.withColumn("version", F.lit(version))))
    placed = (
        merged.withColumn("version", F.lit(version))
        .join(next_slots, on="week_start", how="left")
        .withColumn("slot", F.coalesce("next_slot", F.lit(0)))
    )
    replace_partitions(placed, table)


def run_weekly_risk_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process what has landed, keep the weekly figures in ``output_dir``, return them."""
    figures = weekly_risk_stream(read_daily_stream(spark, source_dir, files_per_batch))
    table = weekly_figures_table(spark, output_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        merge_changed_weeks(changed, batch_id, table)
        changed.unpersist()

    query = (
        figures.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_weekly_figures(spark, output_dir)


def latest_weekly_figures(spark: SparkSession, output_dir: str) -> DataFrame:
    """The weekly figures as last published (empty before the first time)."""
    published = read_or_empty(spark, weekly_figures_table(spark, output_dir))
    return _latest_versions(published).drop("version", "slot")


_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_run_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("risk_nulls", T.LongType()),
        T.StructField("precip_nulls", T.LongType()),
        T.StructField("first_ingest", T.TimestampType()),
        T.StructField("earliest_fetch_date", T.DateType()),
        T.StructField("latest_fetch_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def audit_partials(rows: DataFrame) -> DataFrame:
    """Partial audit figures per (run, location) of some rows."""
    return rows.groupBy("pipeline_run_id", "location").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
        F.count_if(F.col("campaign_risk_index").isNull()).cast(T.LongType()).alias("risk_nulls"),
        F.count_if(F.col("precipitation_mm").isNull()).cast(T.LongType()).alias("precip_nulls"),
        F.min("ingested_at").alias("first_ingest"),
        F.min("fetch_date").alias("earliest_fetch_date"),
        F.max("fetch_date").alias("latest_fetch_date"),
    )


def audit_from_partials(partials: DataFrame, expected_locations: int = 5) -> DataFrame:
    """Per-run audit (all runs) from partial figures; exact location counts."""
    per_location = partials.groupBy("pipeline_run_id", "location").agg(
        F.sum("rows").alias("rows"),
        F.sum("risk_nulls").alias("risk_nulls"),
        F.sum("precip_nulls").alias("precip_nulls"),
        F.min("first_ingest").alias("first_ingest"),
        F.min("earliest_fetch_date").alias("earliest_fetch_date"),
        F.max("latest_fetch_date").alias("latest_fetch_date"),
    )
    per_run = per_location.groupBy("pipeline_run_id").agg(
        F.count("location").cast(T.LongType()).alias("locations_loaded"),
        F.sum("rows").cast(T.LongType()).alias("total_rows"),
        F.sum("risk_nulls").alias("risk_nulls"),
        F.sum("precip_nulls").alias("precip_nulls"),
        F.min("first_ingest").alias("first_ingest"),
        F.min("earliest_fetch_date").alias("earliest_fetch_date"),
        F.max("latest_fetch_date").alias("latest_fetch_date"),
    )
    return audit_figures(per_run, expected_locations).drop("first_ingest")


def run_audit_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    partials_dir: str,
    expected_locations: int = 5,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process what has landed and return the audit of every run so far."""
    stream = read_daily_stream(spark, source_dir, files_per_batch)

    def record(batch: DataFrame, batch_id: int) -> None:
        (
            audit_partials(batch)
            .withColumn("batch_id", F.lit(batch_id).cast(T.LongType()))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(partials_dir)
        )

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(record)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    partials = read_or_empty(spark, TableSpec(partials_dir, _PARTIAL_SCHEMA, ("batch_id",)))
    return audit_from_partials(partials, expected_locations)
