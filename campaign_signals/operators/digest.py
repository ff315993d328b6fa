"""The marketing digest: canonical metrics per client channel, their weekly
changes, anomaly flags, freshness marks and the run log.

Channels land their own daily fields (ad spend in micros, sessions, leads, ...).
:func:`normalize_channel_metrics` maps them to one long schema: one row per
run, client, channel and metric over the seven days before the run. Snapshots
are append-only; :func:`latest_metric_snapshot` picks the version current at a
time, and every figure downstream works on those current rows.

Every operator keys on ``client_id`` (with channel, metric and period), so a
client's figures never mix with another's, and a large client spreads over many
keys rather than one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.functions.dates import to_utc_instant, ts_lit, utc_date
from campaign_signals.schemas import METRIC_SNAPSHOT_COLUMNS

# Exact decimal form of a metric's value, ratios included.
VALUE_DECIMAL = T.DecimalType(27, 12)
# Exact decimal form of an amount to add up: ad spend in micros can be very large.
AMOUNT_DECIMAL = T.DecimalType(28, 9)
# A threshold's digits, few enough that its product with a value is exact too.
THRESHOLD_DECIMAL = T.DecimalType(10, 8)

# Headline metrics of each channel card, in card order.
CARD_METRICS = {
    "google_ads": ("spend", "cpa", "conversions"),
    "meta": ("spend", "cpa", "conversions"),
    "ga4": ("sessions", "bounce_rate", "goal_completions"),
    "hubspot": ("leads", "mql_rate", "pipeline_value"),
}

DEFAULT_THRESHOLD = 0.30
PAID_CHANNELS = ("google_ads", "meta")


def _exact(x: Column) -> Column:
    return x.try_cast(VALUE_DECIMAL)


def exact_amount(x: Column) -> Column:
    """An amount to add up; no number counts as missing, and one that does not fit fails the query."""
    too_large = F.abs(x) >= F.lit(1e19)
    failed = F.raise_error(F.concat(F.lit("amount too large to add up exactly: "), x.cast("string")))
    return F.when(too_large & ~F.isnan(x), failed.cast(AMOUNT_DECIMAL)).otherwise(x.try_cast(AMOUNT_DECIMAL))


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when the divisor is 0 or null."""
    return F.when(den != 0, num.cast(T.DoubleType()) / den.cast(T.DoubleType()))


# ---------------------------------------------------------------- normalize


def run_dates(channel_rows: DataFrame) -> DataFrame:
    """Each run's date: the UTC date of its earliest ``fetched_at``."""
    return channel_rows.groupBy("run_id").agg(utc_date(F.min("fetched_at")).alias("run_date"))


def normalize_channel_metrics(channel_rows: DataFrame) -> DataFrame:
    """Canonical metric rows per run, client and channel over the run's period.

    The period runs from 7 days to 1 day before the run's date. Sums skip
    nulls (all null gives null) and are exact decimals; ratios are null when
    their divisor is 0 or null. HubSpot's pipeline value is the open deal
    amount of the latest day that holds one.
    """
    rows = channel_rows.dropDuplicates(["row_id"])
    dated = rows.join(run_dates(rows), on="run_id").where(
        F.col("day").between(F.date_sub("run_date", 7), F.date_sub("run_date", 1))
    )

    def total(field: str) -> Column:
        return F.sum(F.when(F.col("field") == field, exact_amount(F.col("value"))))

    deal = F.col("field") == "open_deal_amount"
    per_group = dated.groupBy("run_id", "client_id", "channel").agg(
        F.min("run_date").alias("run_date"),
        F.max("fetched_at").alias("fetched_at"),
        total("cost_micros").alias("cost_micros"),
        total("conversions").alias("conversions"),
        total("spend").alias("spend"),
        total("purchases").alias("purchases"),
        total("sessions").alias("sessions"),
        total("bounced_sessions").alias("bounced_sessions"),
        total("goal_completions").alias("goal_completions"),
        total("new_leads").alias("new_leads"),
        total("new_mqls").alias("new_mqls"),
        F.max_by(
            F.col("value"), F.when(deal & F.col("value").isNotNull(), F.struct("day", "fetched_at", "row_id"))
        ).alias("deal_amount"),
    )
    channel = F.col("channel")
    ads_spend = F.when(channel == "google_ads", F.col("cost_micros") / F.lit(1_000_000)).otherwise(F.col("spend"))
    ads_conv = F.when(channel == "google_ads", F.col("conversions")).otherwise(F.col("purchases"))

    def metric(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("metric"), value.cast(T.DoubleType()).alias("value"))

    metrics = (
        F.when(
            channel.isin(*PAID_CHANNELS),
            F.array(
                metric("spend", ads_spend),
                metric("conversions", ads_conv),
                metric("cpa", _ratio(ads_spend, ads_conv)),
            ),
        )
        .when(
            channel == "ga4",
            F.array(
                metric("sessions", F.col("sessions")),
                metric("bounce_rate", _ratio(F.col("bounced_sessions"), F.col("sessions"))),
                metric("goal_completions", F.col("goal_completions")),
            ),
        )
        .when(
            channel == "hubspot",
            F.array(
                metric("leads", F.col("new_leads")),
                metric("mql_rate", _ratio(F.col("new_mqls"), F.col("new_leads"))),
                metric("pipeline_value", F.col("deal_amount")),
            ),
        )
    )
    return per_group.select(
        "run_id",
        "client_id",
        "channel",
        F.inline(metrics),
        F.date_sub("run_date", 7).alias("period_start"),
        F.date_sub("run_date", 1).alias("period_end"),
        "fetched_at",
        F.lit(False).alias("is_stale"),
    ).select(*METRIC_SNAPSHOT_COLUMNS)


# ---------------------------------------------------------------- versions


def latest_metric_snapshot(snapshots: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The version of each (client, channel, metric, period_start) current at ``as_of``.

    Latest ``fetched_at`` wins, then a fresh row over a stale one, then the
    greatest run id; one partial aggregation with ``max_by`` over the row.
    """
    rows = snapshots
    if as_of is not None:
        rows = rows.where(F.col("fetched_at") <= ts_lit(to_utc_instant(as_of)))
    latest = rows.groupBy("client_id", "channel", "metric", "period_start").agg(
        F.max_by(
            F.struct(*[F.col(c) for c in METRIC_SNAPSHOT_COLUMNS]),
            F.struct(F.col("fetched_at"), (~F.col("is_stale")).alias("fresh"), F.col("run_id")),
        ).alias("_row")
    )
    return latest.select(*[F.col("_row")[c].alias(c) for c in METRIC_SNAPSHOT_COLUMNS])


# ---------------------------------------------------------------- deltas


def wow_delta(snapshots: DataFrame) -> DataFrame:
    """Change of each current metric against the window exactly 7 days earlier.

    The prior is the current row of the same client, channel and metric whose
    ``period_start`` is 7 days earlier, not simply the previous stored period.
    """
    current = latest_metric_snapshot(snapshots)
    prior = current.select(
        "client_id",
        "channel",
        "metric",
        F.date_add("period_start", 7).alias("period_start"),
        F.col("value").alias("prior_value"),
    )
    joined = current.join(prior, on=["client_id", "channel", "metric", "period_start"], how="left")
    delta = F.col("value") - F.col("prior_value")
    return joined.select(
        "run_id",
        "client_id",
        "channel",
        "metric",
        "period_start",
        "period_end",
        "value",
        "prior_value",
        delta.alias("delta_abs"),
        F.when(F.col("prior_value") != 0, delta / F.abs(F.col("prior_value"))).alias("delta_pct"),
        "is_stale",
    )


def current_thresholds(thresholds: DataFrame) -> DataFrame:
    """The threshold in force per (client_id, metric); client null is the default."""
    return thresholds.groupBy("client_id", "metric").agg(
        F.max_by(F.col("threshold"), F.struct("updated_at", "threshold_id")).alias("threshold")
    )


def with_thresholds(rows: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Attach the threshold in force per client and metric.

    A client's own row for the metric applies, else the default row (null
    client) for the metric, else ``default``. Overrides grow with the clients,
    so Spark chooses the join by their size.
    """
    current = current_thresholds(thresholds)
    own = current.where(F.col("client_id").isNotNull()).withColumnRenamed("threshold", "_own")
    fallback = current.where(F.col("client_id").isNull()).select("metric", F.col("threshold").alias("_default"))
    return (
        rows.join(own, on=["client_id", "metric"], how="left")
        .join(fallback, on="metric", how="left")
        .withColumn("threshold", F.coalesce("_own", "_default", F.lit(default)))
        .drop("_own", "_default")
    )


def flag_anomalies(deltas: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows whose absolute change reaches their threshold, compared exactly.

    A client's own threshold for the metric applies, else the default row for
    the metric, else ``default``. The comparison
    ``|value - prior| >= threshold * |prior|`` is made on exact decimals, so a
    change from 100 to 130 reaches 30% while 100 to 129.99 does not.
    """
    with_threshold = with_thresholds(deltas, thresholds, default)
    value, prior = _exact(F.col("value")), _exact(F.col("prior_value"))
    exactly = F.abs(value - prior) >= F.col("threshold").try_cast(THRESHOLD_DECIMAL) * F.abs(prior)
    # Values and thresholds too large for exact decimals are compared as they are.
    reaches = F.coalesce(exactly, F.abs(F.col("delta_abs")) >= F.col("threshold") * F.abs(F.col("prior_value")))
    flagged = with_threshold.where(F.col("delta_pct").isNotNull() & reaches)
    return flagged.select(
        "run_id",
        "client_id",
        "channel",
        "metric",
        "period_start",
        "value",
        "prior_value",
        "delta_pct",
        "threshold",
        F.when(F.col("delta_abs") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


# ---------------------------------------------------------------- freshness


def run_starts(attempts: DataFrame) -> DataFrame:
    """Each fetch run's start: its earliest ``started_at``."""
    return attempts.groupBy("run_id").agg(F.min("started_at").alias("run_start"))


def expected_pairs(runs: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Each run's expected (client, channel): clients created before the run.

    Clients are dealt to buckets by a hash of their id, and every bucket gets a
    copy of the few run rows. No bucket holds more than its share of clients,
    however many there are on one day.
    """
    buckets = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clients = workspaces.select(
        "client_id",
        "created_at",
        F.array_distinct("channels").alias("channels"),
        F.pmod(F.xxhash64("client_id"), F.lit(buckets)).alias("_bucket"),
    )
    everywhere = runs.withColumn("_bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    paired = clients.join(everywhere, on="_bucket").where(F.col("created_at") < F.col("run_start"))
    return paired.select("run_id", "run_start", "client_id", F.explode("channels").alias("channel"))


def tag_freshness(attempts: DataFrame, workspaces: DataFrame, channel_rows: DataFrame) -> DataFrame:
    """Per digest run and expected channel: last successful fetch and staleness.

    The last success is a running maximum per (client, channel) over runs in
    start order, so each pair is a small window of at most one row per run.
    """
    starts = run_starts(attempts)
    digest_runs = channel_rows.select("run_id").distinct().join(starts, on="run_id")
    expected = expected_pairs(digest_runs, workspaces)
    success = (
        attempts.where(F.col("status") == "success")
        .groupBy("run_id", "client_id", "channel")
        .agg(F.max("finished_at").alias("_ok_at"))
        .join(starts, on="run_id")
    )
    events = expected.select(
        "run_id", "client_id", "channel", "run_start", F.lit(None).cast(T.TimestampType()).alias("_ok_at"),
        F.lit(True).alias("_expected"),
    ).unionByName(
        success.select("run_id", "client_id", "channel", "run_start", "_ok_at", F.lit(False).alias("_expected"))
    )
    upto = (
        Window.partitionBy("client_id", "channel")
        .orderBy("run_start")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = events.withColumn("fetched_at", F.max("_ok_at").over(upto)).where(F.col("_expected"))
    this_run_ok = success.select("run_id", "client_id", "channel", F.lit(True).alias("_ok_now"))
    return running.join(this_run_ok, on=["run_id", "client_id", "channel"], how="left").select(
        "run_id",
        "client_id",
        "channel",
        "fetched_at",
        F.col("_ok_now").isNull().alias("is_stale"),
    )


# ---------------------------------------------------------------- panels


def summary_bar(deltas: DataFrame) -> DataFrame:
    """Total spend, total conversions and blended CPA per client and week.

    Blended CPA is total spend over total conversions, never a mean of CPAs.
    The prior week is the same figures for ``period_start - 7``.
    """
    paid = deltas.where(F.col("channel").isin(*PAID_CHANNELS) & F.col("metric").isin("spend", "conversions"))

    def total(metric: str) -> Column:
        return F.sum(F.when(F.col("metric") == metric, exact_amount(F.col("value")))).cast(T.DoubleType())

    week = paid.groupBy("client_id", "period_start").agg(
        F.max("period_end").alias("period_end"),
        total("spend").alias("total_spend"),
        total("conversions").alias("total_conversions"),
        F.max(F.col("is_stale").cast("int")).alias("_stale"),
    ).withColumn("blended_cpa", _ratio(F.col("total_spend"), F.col("total_conversions")))
    prior = week.select(
        "client_id",
        F.date_add("period_start", 7).alias("period_start"),
        F.col("total_spend").alias("_p_spend"),
        F.col("total_conversions").alias("_p_conv"),
        F.col("blended_cpa").alias("_p_cpa"),
    )

    def change(cur: str, before: str) -> Column:
        return F.when(F.col(before) != 0, (F.col(cur) - F.col(before)) / F.abs(F.col(before)))

    return week.join(prior, on=["client_id", "period_start"], how="left").select(
        "client_id",
        "period_start",
        "period_end",
        "total_spend",
        "total_conversions",
        "blended_cpa",
        change("total_spend", "_p_spend").alias("spend_delta_pct"),
        change("total_conversions", "_p_conv").alias("conversions_delta_pct"),
        change("blended_cpa", "_p_cpa").alias("cpa_delta_pct"),
        (F.col("_stale") == 1).alias("is_stale"),
    )


def card_position(channel: Column, metric: Column) -> Column:
    """1 to 3 for a channel card's headline metrics, else null."""
    position = F.lit(None).cast(T.IntegerType())
    for ch, names in CARD_METRICS.items():
        for i, name in enumerate(names, start=1):
            position = F.when((channel == ch) & (metric == name), F.lit(i)).otherwise(position)
    return position


def channel_cards(deltas: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Three headline metrics per channel card with change, anomaly mark and staleness."""
    keys = ["client_id", "channel", "metric", "period_start"]
    marks = anomalies.select(*keys).distinct().withColumn("is_anomaly", F.lit(True))
    cards = deltas.withColumn("card_position", card_position(F.col("channel"), F.col("metric"))).where(
        F.col("card_position").isNotNull()
    )
    return cards.join(marks, on=keys, how="left").select(
        "client_id",
        "channel",
        "period_start",
        "card_position",
        "metric",
        "value",
        "delta_pct",
        "is_stale",
        F.coalesce(F.col("is_anomaly"), F.lit(False)).alias("is_anomaly"),
    )


# ---------------------------------------------------------------- run log


def digest_run_log(attempts: DataFrame, snapshots: DataFrame, anomalies: DataFrame) -> DataFrame:
    """One log row per fetch run: timing, channels ok and failed, rows, anomalies,
    status and errors. A run without a finish time for every attempt is
    ``incomplete``."""
    pairs = attempts.groupBy("run_id", "client_id", "channel").agg(
        F.max(F.coalesce(F.col("status") == "success", F.lit(False))).alias("_ok")
    )
    channels = pairs.groupBy("run_id", "channel").agg(F.min(F.col("_ok").cast("int")).alias("_all_ok"))
    per_channel = channels.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("_all_ok") == 1, F.col("channel")))).alias("channels_ok"),
        F.array_sort(F.collect_list(F.when(F.col("_all_ok") == 0, F.col("channel")))).alias("channels_failed"),
    )
    per_pair = pairs.groupBy("run_id").agg(
        F.count_if(F.col("_ok")).alias("_pairs_ok"), F.count_if(~F.col("_ok")).alias("_pairs_failed")
    )
    timing = attempts.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("_last_finish"),
        (F.count("finished_at") == F.count(F.lit(1))).alias("_all_finished"),
        F.array_sort(F.collect_set("error")).alias("errors"),
    )
    written = snapshots.groupBy("run_id").agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows_written"))
    flagged = anomalies.groupBy("run_id").agg(F.count(F.lit(1)).cast(T.LongType()).alias("anomalies_flagged"))
    log = (
        timing.join(per_channel, on="run_id", how="left")
        .join(per_pair, on="run_id", how="left")
        .join(written, on="run_id", how="left")
        .join(flagged, on="run_id", how="left")
    )
    completed = F.when(F.col("_all_finished"), F.col("_last_finish"))
    status = (
        F.when(completed.isNull(), F.lit("incomplete"))
        .when(F.col("_pairs_ok") == 0, F.lit("failed"))
        .when(F.col("_pairs_failed") > 0, F.lit("partial"))
        .otherwise(F.lit("success"))
    )
    return log.select(
        "run_id",
        "started_at",
        completed.alias("completed_at"),
        "channels_ok",
        "channels_failed",
        F.coalesce("rows_written", F.lit(0).cast(T.LongType())).alias("rows_written"),
        F.coalesce("anomalies_flagged", F.lit(0).cast(T.LongType())).alias("anomalies_flagged"),
        status.alias("status"),
        "errors",
    )


def recent_runs(run_log: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` latest runs (ties to the greater run id), newest first."""
    return run_log.orderBy(F.desc("started_at"), F.desc("run_id")).limit(n)


# ---------------------------------------------------------------- audits


def channel_fetch_reliability(attempts: DataFrame) -> DataFrame:
    """Per client channel: runs tried and succeeded, failed attempts, last
    success and the current streak of runs without a success.

    The streak counts the pair's runs that started after its last successful
    run (each run ordered by its earliest start over all attempts); the window
    per pair holds one row per run of that pair.
    """
    starts = run_starts(attempts)
    per_run = (
        attempts.groupBy("client_id", "channel", "run_id")
        .agg(
            F.count(F.lit(1)).alias("_attempts"),
            F.count_if(F.col("status") == "failed").alias("_failed"),
            F.max(F.coalesce(F.col("status") == "success", F.lit(False))).alias("_ok"),
            F.max(F.when(F.col("status") == "success", F.col("finished_at"))).alias("_ok_at"),
        )
        .join(starts, on="run_id")
    )
    pair_window = Window.partitionBy("client_id", "channel")
    marked = per_run.withColumn(
        "_last_ok_start", F.max(F.when(F.col("_ok"), F.col("run_start"))).over(pair_window)
    )
    after_last_ok = F.col("_last_ok_start").isNull() | (F.col("run_start") > F.col("_last_ok_start"))
    pair = marked.groupBy("client_id", "channel").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("runs_attempted"),
        F.count_if("_ok").cast(T.LongType()).alias("runs_succeeded"),
        F.sum("_attempts").cast(T.LongType()).alias("attempts"),
        F.sum("_failed").cast(T.LongType()).alias("failed_attempts"),
        F.max("_ok_at").alias("last_success_at"),
        F.count_if(after_last_ok).cast(T.LongType()).alias("current_failure_streak"),
    )
    return pair.select(
        "client_id",
        "channel",
        "runs_attempted",
        "runs_succeeded",
        "attempts",
        "failed_attempts",
        (F.col("runs_succeeded") / F.col("runs_attempted")).alias("success_rate"),
        "last_success_at",
        "current_failure_streak",
    )


def snapshot_revisions(snapshots: DataFrame) -> DataFrame:
    """Metrics whose value for the same period changed between fresh fetches."""
    fresh = snapshots.where(~F.col("is_stale") & F.col("value").isNotNull())
    grouped = fresh.groupBy("client_id", "channel", "metric", "period_start").agg(
        F.count_distinct("value").cast(T.LongType()).alias("versions"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("run_id").cast(T.LongType()).alias("runs"),
    )
    return grouped.where(F.col("versions") >= 2)


# ---------------------------------------------------------------- payload


def client_digest(snapshots: DataFrame, summary: DataFrame, cards: DataFrame, anomalies: DataFrame) -> DataFrame:
    """One structured digest per client and run.

    A run's digest covers the latest period its snapshot rows hold for the
    client: the summary bar of that week, the channel cards in card order (of each
    channel's own latest period, so a failed channel shows its last values), the
    anomalies flagged for the week and a freshness mark per channel (when it
    was fetched and whether the run served it stale). Every list is bounded by
    the client's channels and metrics. ``digest_json`` is the same payload as
    JSON text, ready for delivery.
    """
    per_channel = snapshots.groupBy("run_id", "client_id", "channel").agg(
        F.max("period_start").alias("_period_start"),
        F.max("period_end").alias("_period_end"),
        F.max("fetched_at").alias("fetched_at"),
        F.max(F.col("is_stale").cast("int")).alias("_stale"),
    )
    runs = per_channel.groupBy("run_id", "client_id").agg(
        F.max("_period_start").alias("period_start"),
        F.max("_period_end").alias("period_end"),
        F.array_sort(
            F.collect_list(
                F.struct("channel", "fetched_at", (F.col("_stale") == 1).alias("is_stale"))
            )
        ).alias("freshness"),
    )
    summary_cols = [c for c in summary.columns if c not in ("client_id", "period_start")]
    bar = summary.select("client_id", "period_start", F.struct(*summary_cols).alias("summary"))
    # Each channel shows the period the run served for it, so one that failed
    # keeps its last values, marked stale.
    served = per_channel.select(
        "run_id", "client_id", "channel", F.col("_period_start").alias("period_start"), (F.col("_stale") == 1).alias("is_stale")
    )
    card_lists = (
        cards.drop("is_stale")
        .join(served, ["client_id", "channel", "period_start"])
        .groupBy("run_id", "client_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("channel", "card_position", "metric", "value", "delta_pct", "is_stale", "is_anomaly")
                )
            ).alias("cards")
        )
    )
    anomaly_lists = anomalies.groupBy("client_id", "period_start").agg(
        F.array_sort(
            F.collect_list(F.struct("channel", "metric", "value", "prior_value", "delta_pct", "threshold", "direction"))
        ).alias("anomalies")
    )
    keys = ["client_id", "period_start"]
    joined = (
        runs.join(bar, on=keys, how="left")
        .join(card_lists, on=["run_id", "client_id"], how="left")
        .join(anomaly_lists, on=keys, how="left")
    )
    empty_cards = F.array().cast(card_lists.schema["cards"].dataType)
    empty_anomalies = F.array().cast(anomaly_lists.schema["anomalies"].dataType)
    payload = F.struct(
        F.col("client_id"),
        F.col("run_id"),
        F.col("period_start"),
        F.col("period_end"),
        F.col("summary"),
        F.coalesce("cards", empty_cards).alias("cards"),
        F.coalesce("anomalies", empty_anomalies).alias("anomalies"),
        F.col("freshness"),
    )
    return joined.select(
        "run_id", "client_id", "period_start", "period_end", payload.alias("digest"),
        F.to_json(payload).alias("digest_json"),
    )


def portfolio_health(digests: DataFrame, snapshots: DataFrame, workspaces: DataFrame) -> DataFrame:
    """All clients side by side in the latest digest run.

    The latest run is the one with the last fresh snapshot. A client without a
    digest in it has no figures and all its connected channels stale. Amounts stay
    in the client's currency.
    """
    latest = snapshots.where(~F.col("is_stale")).agg(F.max(F.struct("fetched_at", "run_id"))["run_id"]).first()[0]
    digest = digests.where(F.col("run_id") == F.lit(latest)).select("client_id", "digest")
    summary = ["total_spend", "total_conversions", "blended_cpa", "spend_delta_pct", "conversions_delta_pct", "cpa_delta_pct"]
    stale = F.transform(F.filter("digest.freshness", lambda mark: mark["is_stale"]), lambda mark: mark["channel"])
    return workspaces.join(digest, "client_id", "left").select(
        "client_id", "name", "currency", F.lit(latest).cast("string").alias("run_id"),
        *[F.col(f"digest.summary.{c}").alias(c) for c in summary],
        F.when(F.col("digest").isNull(), 0).otherwise(F.size("digest.anomalies")).cast("long").alias("anomalies"),
        F.array_sort(F.when(F.col("digest").isNull(), F.array_distinct("channels")).otherwise(stale)).alias("stale_channels"),
    )
