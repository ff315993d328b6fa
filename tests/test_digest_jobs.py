"""Laws of the digest run and its restart, on the sf0.01 tables in fresh folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from campaign_signals.plans import digest_jobs
from campaign_signals.schemas import METRIC_SNAPSHOT_COLUMNS
from campaign_signals.sinks import tables
from campaign_signals.sources.tables import read_table


def inputs(spark, base):
    return (
        read_table(spark, base, "channel_rows"),
        read_table(spark, base, "fetch_attempts"),
        read_table(spark, base, "workspaces"),
        read_table(spark, base, "anomaly_thresholds"),
        read_table(spark, base, "metric_snapshots"),
    )


def first_run(channel_rows):
    return channel_rows.groupBy("run_id").agg(F.min("fetched_at").alias("t")).orderBy("t", "run_id").first()["run_id"]


def multiset(df):
    return sorted(map(repr, df.select(*METRIC_SNAPSHOT_COLUMNS).collect()))


def test_digest_run_then_restart_changes_nothing(spark, data_dir, scratch):
    rows_in, attempts, workspaces, thresholds, history = inputs(spark, data_dir)
    run_id = first_run(rows_in)
    out = digest_jobs.DigestTables.under(scratch)
    tables.append(history, out.snapshots)
    written = digest_jobs.digest_run(run_id, rows_in, attempts, workspaces, tables.read(spark, out.snapshots), thresholds, out)
    clean = multiset(written)
    assert clean and all(r["run_id"] == run_id for r in written.select("run_id").distinct().collect())
    start = attempts.where(F.col("run_id") == run_id).agg(F.min("started_at")).first()[0]
    served = written.join(rows_in.where(F.col("run_id") == run_id).select("client_id", "channel").distinct(),
                          on=["client_id", "channel"], how="left_anti")
    # Channels without data in the run repeat an earlier snapshot, marked stale.
    assert all(r["is_stale"] and r["fetched_at"] < start for r in served.collect())
    log = tables.read(spark, out.run_log).collect()
    assert [r["run_id"] for r in log] == [run_id] and log[0]["rows_written"] == len(clean)
    digests = tables.read(spark, out.digests)
    clients = {r["client_id"] for r in written.select("client_id").distinct().collect()}
    assert sorted(r["client_id"] for r in digests.collect()) == sorted(clients)
    card = "array<struct<channel string, is_stale boolean>>"
    cards = digests.select("client_id", F.explode(F.from_json("digest_json", f"cards {card}")["cards"]).alias("card"))
    stale = {(r["client_id"], r["channel"]) for r in cards.where("card.is_stale").select("client_id", "card.channel").collect()}
    failed = {(r["client_id"], r["channel"]) for r in served.select("client_id", "channel").distinct().collect()}
    # A channel that failed stays in the stored digest with its last values.
    assert failed and failed <= stale
    (again,) = digest_jobs.rerun_digest_run(
        run_id, rows_in, attempts, workspaces,
        tables.read(spark, out.snapshots), tables.read_or_empty(spark, out.anomaly_events),
        tables.read(spark, out.run_log), thresholds, out,
    ).collect()
    assert (again["snapshot_rows"], again["run_log_rows"]) == (len(clean), 1)
    stored = tables.read(spark, out.snapshots)
    assert multiset(stored.where(F.col("run_id") == run_id)) == clean
    assert multiset(stored.where(F.col("run_id") != run_id)) == multiset(history)
    assert tables.read(spark, out.digests).count() == len(clients)


def test_restart_after_a_partial_run(spark, data_dir, scratch):
    rows_in, attempts, workspaces, thresholds, history = inputs(spark, data_dir)
    run_id = first_run(rows_in)
    clean_rows = tables.materialize(digest_jobs.digest_run_rows(run_id, rows_in, attempts, workspaces, history))
    events = tables.materialize(digest_jobs.run_anomalies(run_id, history, clean_rows, thresholds))
    out = digest_jobs.DigestTables.under(scratch)
    tables.append(history, out.snapshots)
    kept = F.xxhash64("client_id", "channel", "metric") % 3 == 0
    tables.append(clean_rows.where(kept), out.snapshots)
    tables.append(events.where(kept), out.anomaly_events)
    for _ in range(2):
        (result,) = digest_jobs.rerun_digest_run(
            run_id, rows_in, attempts, workspaces,
            tables.read(spark, out.snapshots), tables.read_or_empty(spark, out.anomaly_events),
            tables.read_or_empty(spark, out.run_log), thresholds, out,
        ).collect()
        assert result["snapshot_rows"] == clean_rows.count()
        assert result["anomaly_events"] == events.count()
        assert result["run_log_rows"] == 1
    stored = tables.read(spark, out.snapshots).where(F.col("run_id") == run_id)
    assert multiset(stored) == multiset(clean_rows)
    digests = tables.read(spark, out.digests)
    assert digests.count() == digests.select("client_id").distinct().count() == clean_rows.select("client_id").distinct().count()
