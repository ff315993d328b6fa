"""The daily digest run and its restart, writing append-only tables.

A digest run turns one fetch run's channel data into snapshot rows, serves
channels that failed from their last snapshot (marked stale), flags anomalies,
assembles one digest per client and appends a run-log row last. Stored rows are
never updated: a run without a log row reads as incomplete, and a restart
appends only what is missing, so each row ends up stored exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.operators import digest as D
from campaign_signals.schemas import (
    ANOMALY_EVENT_SCHEMA,
    CLIENT_DIGESTS_SCHEMA,
    METRIC_SNAPSHOT_COLUMNS,
    METRIC_SNAPSHOTS_SCHEMA,
    RUN_LOG_SCHEMA,
)
from campaign_signals.sinks import tables
from campaign_signals.sinks.tables import TableSpec


@dataclass(frozen=True)
class DigestTables:
    """The digest's append-only tables."""

    snapshots: TableSpec
    anomaly_events: TableSpec
    run_log: TableSpec
    digests: TableSpec

    @staticmethod
    def under(folder: str) -> "DigestTables":
        # Snapshots and events are partitioned by week, so a run reads only the
        # weeks it touches (dynamic partition pruning on the period semi join).
        return DigestTables(
            snapshots=TableSpec(f"{folder}/metric_snapshots", METRIC_SNAPSHOTS_SCHEMA, ("period_start",)),
            anomaly_events=TableSpec(f"{folder}/anomaly_events", ANOMALY_EVENT_SCHEMA, ("period_start",)),
            run_log=TableSpec(f"{folder}/run_log", RUN_LOG_SCHEMA),
            digests=TableSpec(f"{folder}/client_digests", CLIENT_DIGESTS_SCHEMA),
        )


def _run_start(attempts: DataFrame, run_id: str):
    row = attempts.where(F.col("run_id") == F.lit(run_id)).agg(F.min("started_at").alias("s")).first()
    return row["s"] if row is not None else None


def digest_run_rows(
    run_id: str,
    channel_rows: DataFrame,
    attempts: DataFrame,
    workspaces: DataFrame,
    stored_snapshots: DataFrame,
) -> DataFrame:
    """Snapshot rows one digest run writes (nine snapshot columns).

    Expected pairs with channel data in the run give their normalized rows,
    stale when the run had no successful fetch for them. Expected pairs without
    channel data repeat the latest earlier snapshot of each of their metrics
    (latest ``fetched_at``, then greatest run id), stamped with this run and
    marked stale; a pair never fetched before gives nothing.
    """
    run_rows = channel_rows.where(F.col("run_id") == F.lit(run_id))
    freshness = D.tag_freshness(attempts, workspaces, run_rows).select("client_id", "channel", "is_stale")
    normalized = D.normalize_channel_metrics(run_rows).drop("is_stale")
    fetched = normalized.join(freshness, on=["client_id", "channel"], how="inner").select(*METRIC_SNAPSHOT_COLUMNS)
    missing_pairs = freshness.join(
        run_rows.select("client_id", "channel").distinct(), on=["client_id", "channel"], how="left_anti"
    )
    start = _run_start(attempts, run_id)
    earlier = stored_snapshots.where(F.col("run_id") != F.lit(run_id))
    if start is not None:
        earlier = earlier.where(F.col("fetched_at") < F.lit(start))
    last_known = earlier.join(missing_pairs.select("client_id", "channel"), on=["client_id", "channel"], how="left_semi")
    latest = last_known.groupBy("client_id", "channel", "metric").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in METRIC_SNAPSHOT_COLUMNS]), F.struct("fetched_at", "run_id")
        ).alias("_row")
    )
    served = latest.select(
        F.lit(run_id).alias("run_id"),
        "client_id",
        "channel",
        "metric",
        F.col("_row.value").alias("value"),
        F.col("_row.period_start").alias("period_start"),
        F.col("_row.period_end").alias("period_end"),
        F.col("_row.fetched_at").alias("fetched_at"),
        F.lit(True).alias("is_stale"),
    )
    return fetched.unionByName(served)


def _relevant_history(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """Stored snapshots of the periods a run touches and the weeks before them."""
    periods = rows.select("period_start").distinct()
    wanted = periods.unionByName(periods.select(F.date_sub("period_start", 7).alias("period_start")))
    return snapshots.join(wanted.distinct(), on="period_start", how="left_semi")


def run_anomalies(run_id: str, history: DataFrame, rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Anomaly events of one run: flagged current rows carrying its run id."""
    combined = _relevant_history(history, rows).select(*METRIC_SNAPSHOT_COLUMNS).unionByName(rows)
    flagged = D.flag_anomalies(D.wow_delta(combined), thresholds)
    return flagged.where(F.col("run_id") == F.lit(run_id))


def digest_run(
    run_id: str,
    channel_rows: DataFrame,
    attempts: DataFrame,
    workspaces: DataFrame,
    stored_snapshots: DataFrame,
    thresholds: DataFrame,
    out: DigestTables,
) -> DataFrame:
    """Run the digest for one fetch run and return the snapshot rows it wrote.

    Order of writes: snapshots, anomaly events, digests, then the run-log row
    last, so a run that stops part-way leaves no log row and reads as
    incomplete.
    """
    rows = tables.materialize(
        digest_run_rows(run_id, channel_rows, attempts, workspaces, stored_snapshots)
    )
    tables.append(rows, out.snapshots)
    anomalies = tables.materialize(run_anomalies(run_id, stored_snapshots, rows, thresholds))
    tables.append(anomalies, out.anomaly_events)
    tables.append(run_digests(run_id, stored_snapshots, rows, thresholds), out.digests)
    log = D.digest_run_log(attempts.where(F.col("run_id") == F.lit(run_id)), rows, anomalies)
    tables.append(log, out.run_log)
    return rows


def run_digests(run_id: str, history: DataFrame, rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The run's client digests, one per client."""
    combined = _relevant_history(history, rows).select(*METRIC_SNAPSHOT_COLUMNS).unionByName(rows)
    deltas = tables.materialize(D.wow_delta(combined))
    anomalies = D.flag_anomalies(deltas, thresholds)
    digests = D.client_digest(rows, D.summary_bar(deltas), D.channel_cards(deltas, anomalies), anomalies)
    return digests.where(F.col("run_id") == F.lit(run_id))


def append_snapshots_and_run_log(rows: DataFrame, log_row: DataFrame, out: DigestTables) -> DataFrame:
    """Append a run's snapshot rows, then its run-log row; never update either.

    If the snapshot append fails the exception propagates before the log row
    is written. Returns run_id, snapshot_rows_written and run_log_rows_written.
    """
    staged = tables.materialize(rows.select(*METRIC_SNAPSHOT_COLUMNS))
    log = tables.materialize(log_row)
    counts = staged.groupBy("run_id").agg(F.count(F.lit(1)).cast(T.LongType()).alias("snapshot_rows_written"))
    tables.append(staged, out.snapshots)
    tables.append(log, out.run_log)
    logged = log.groupBy("run_id").agg(F.count(F.lit(1)).cast(T.LongType()).alias("run_log_rows_written"))
    return logged.join(counts, on="run_id", how="left").select(
        "run_id",
        F.coalesce("snapshot_rows_written", F.lit(0).cast(T.LongType())).alias("snapshot_rows_written"),
        "run_log_rows_written",
    )


def rerun_digest_run(
    run_id: str,
    channel_rows: DataFrame,
    attempts: DataFrame,
    workspaces: DataFrame,
    stored_snapshots: DataFrame,
    stored_anomalies: DataFrame,
    stored_log: DataFrame,
    thresholds: DataFrame,
    out: DigestTables,
) -> DataFrame:
    """Finish a digest run that stopped part-way, so its rows exist exactly once.

    The clean run's snapshot rows and anomaly events are recomputed (they
    depend only on stored data, never on the clock) and compared with what is
    stored for the run as multisets; only missing copies are appended, then the
    digests of clients that have none and the run-log row if absent. Restarting
    again appends nothing.
    """
    others = stored_snapshots.where(F.col("run_id") != F.lit(run_id))
    rows = tables.materialize(digest_run_rows(run_id, channel_rows, attempts, workspaces, others))
    have_rows = stored_snapshots.where(F.col("run_id") == F.lit(run_id)).select(*METRIC_SNAPSHOT_COLUMNS)
    missing_rows = tables.materialize(rows.exceptAll(have_rows))
    if not missing_rows.isEmpty():
        tables.append(missing_rows, out.snapshots)
    anomalies = tables.materialize(run_anomalies(run_id, others, rows, thresholds))
    have_events = stored_anomalies.where(F.col("run_id") == F.lit(run_id)).select(*anomalies.columns)
    missing_events = tables.materialize(anomalies.exceptAll(have_events))
    if not missing_events.isEmpty():
        tables.append(missing_events, out.anomaly_events)
    spark = channel_rows.sparkSession
    have_digests = tables.read_or_empty(spark, out.digests).select("run_id", "client_id")
    digests = run_digests(run_id, others, rows, thresholds)
    missing_digests = tables.materialize(digests.join(have_digests, on=["run_id", "client_id"], how="left_anti"))
    if not missing_digests.isEmpty():
        tables.append(missing_digests, out.digests)
    if stored_log.where(F.col("run_id") == F.lit(run_id)).isEmpty():
        log = D.digest_run_log(attempts.where(F.col("run_id") == F.lit(run_id)), rows, anomalies)
        tables.append(log, out.run_log)
    snaps_now = tables.read(spark, out.snapshots).where(F.col("run_id") == F.lit(run_id)).count()
    events_now = tables.read(spark, out.anomaly_events).where(F.col("run_id") == F.lit(run_id)).count()
    logs_now = tables.read(spark, out.run_log).where(F.col("run_id") == F.lit(run_id)).count()
    return spark.createDataFrame(
        [(run_id, snaps_now, events_now, logs_now)],
        "run_id string, snapshot_rows bigint, anomaly_events bigint, run_log_rows bigint",
    )
