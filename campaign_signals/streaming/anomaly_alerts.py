"""Keep week-over-week anomaly alerts current while metric snapshots stream in.

Each micro-batch

1. upserts its snapshots into a current-snapshot table partitioned by
   ``period_start`` (only the weeks it touches are rewritten; a later version
   wins, as in :func:`campaign_signals.operators.digest.latest_metric_snapshot`);
2. recomputes the alerts of the weeks whose value or prior week changed (the
   batch's weeks and the weeks after them);
3. appends the changes as anomaly events, ``raised`` or ``withdrawn``, into a
   partition named by its batch id.

The current alerts are the keys whose latest event is ``raised``. A replayed
batch overwrites its own event partition and re-applies an idempotent upsert,
so a stop and restart neither loses nor repeats alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.operators import digest as D
from campaign_signals.schemas import ANOMALY_EVENT_COLUMNS, ANOMALY_EVENT_SCHEMA, METRIC_SNAPSHOTS_SCHEMA
from campaign_signals.sinks import tables
from campaign_signals.sinks.tables import TableSpec

ALERT_KEY = ["client_id", "channel", "metric", "period_start"]
WEEK = dt.timedelta(days=7)

EVENT_SCHEMA = T.StructType(
    list(ANOMALY_EVENT_SCHEMA.fields)
    + [T.StructField("change", T.StringType()), T.StructField("batch_id", T.LongType())]
)


def current_alerts(events: DataFrame) -> DataFrame:
    """Alerts in force: keys whose latest event raised them."""
    latest = events.groupBy(*ALERT_KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in ANOMALY_EVENT_COLUMNS], F.col("change")), F.col("batch_id")).alias("_e")
    )
    return latest.where(F.col("_e.change") == "raised").select(*[F.col("_e")[c].alias(c) for c in ANOMALY_EVENT_COLUMNS])


def _apply_batch(
    batch: DataFrame,
    batch_id: int,
    thresholds: DataFrame,
    current_spec: TableSpec,
    events_spec: TableSpec,
) -> None:
    spark = batch.sparkSession
    # A micro-batch reads a fixed set of landed files, so it can be read twice.
    incoming = batch.select(*[f.name for f in METRIC_SNAPSHOTS_SCHEMA.fields])
    weeks = [r["period_start"] for r in incoming.select("period_start").distinct().collect()]
    if not weeks:
        return
    stored = tables.read_or_empty(spark, current_spec)
    touched = stored.where(F.col("period_start").isin(weeks))
    merged = tables.materialize(D.latest_metric_snapshot(touched.unionByName(incoming)))
    (
        tables.conform(merged, current_spec.schema)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period_start")
        .parquet(current_spec.path)
    )
    alert_weeks = sorted(set(weeks) | {w + WEEK for w in weeks})
    needed = set(alert_weeks) | {w - WEEK for w in alert_weeks}
    snapshots = tables.read(spark, current_spec).where(F.col("period_start").isin(sorted(needed)))
    fresh = (
        D.flag_anomalies(D.wow_delta(snapshots), thresholds)
        .where(F.col("period_start").isin(alert_weeks))
    )
    history = tables.read_or_empty(spark, events_spec).where(F.col("batch_id") < batch_id)
    before = current_alerts(history).where(F.col("period_start").isin(alert_weeks))
    raised = fresh.exceptAll(before.select(*fresh.columns)).withColumn("change", F.lit("raised"))
    withdrawn = before.join(fresh.select(*ALERT_KEY), on=ALERT_KEY, how="left_anti").withColumn(
        "change", F.lit("withdrawn")
    )
    changes = raised.unionByName(withdrawn.select(*raised.columns)).withColumn(
        "batch_id", F.lit(batch_id).cast(T.LongType())
    )
    (
        tables.conform(changes, EVENT_SCHEMA)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(events_spec.path)
    )


def run_anomaly_alert_stream(
    spark: SparkSession,
    source_dir: str,
    thresholds: DataFrame,
    checkpoint_dir: str,
    state_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the snapshots that have landed and return the alerts in force."""
    current_spec = TableSpec(f"{state_dir}/current_snapshots", METRIC_SNAPSHOTS_SCHEMA, ("period_start",))
    events_spec = TableSpec(f"{state_dir}/anomaly_events", EVENT_SCHEMA, ("batch_id",))
    reader = spark.readStream.schema(METRIC_SNAPSHOTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    fixed = tables.materialize(thresholds)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: _apply_batch(batch, batch_id, fixed, current_spec, events_spec))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_alerts(tables.read_or_empty(spark, events_spec))


__all__ = ["ALERT_KEY", "EVENT_SCHEMA", "current_alerts", "run_anomaly_alert_stream"]

