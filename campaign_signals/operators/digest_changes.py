"""Why a client's weekly figure moved from one digest run to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_signals.operators.digest import exact_amount, run_dates

# Metrics that add up over days, by channel: the field of each, and how many of its units make one.
SUMMED_METRICS = {
    "google_ads": {"spend": ("cost_micros", 1_000_000), "conversions": ("conversions", 1)},
    "meta": {"spend": ("spend", 1), "conversions": ("purchases", 1)},
    "ga4": {"sessions": ("sessions", 1), "goal_completions": ("goal_completions", 1)},
    "hubspot": {"leads": ("new_leads", 1)},
}


def _metrics_of_channel() -> Column:
    """The channel's summed metrics as an array of (metric, field, units); null for other channels."""
    known = F.lit(None)
    for channel, metrics in SUMMED_METRICS.items():
        entries = [
            F.struct(F.lit(metric).alias("metric"), F.lit(field).alias("field"), F.lit(units).alias("units"))
            for metric, (field, units) in metrics.items()
        ]
        known = F.when(F.col("channel") == channel, F.array(*entries)).otherwise(known)
    return known


def _in_period(run_date: Column) -> Column:
    """Whether the day is one of the seven before a run's date; false without a run."""
    return F.coalesce(F.col("day").between(F.date_sub(run_date, 7), F.date_sub(run_date, 1)), F.lit(False))


def digest_change_breakdown(channel_rows: DataFrame) -> DataFrame:
    """Split each metric's change since the previous run into days added, dropped and revised.

    A run's previous run is the latest earlier one that fetched anything for the same
    client and channel; without one there is no row. ``added`` holds the days only in
    this run's period, ``dropped`` those only in the previous one's, and ``revised``
    what changed on the days in both. Missing amounts count as 0, repeated rows once.

    Amounts are added up per day before each day is handed to its own run and to the
    next one, so only daily totals are joined.
    """
    rows = channel_rows.dropDuplicates(["row_id"])
    run_order = rows.groupBy("run_id").agg(F.min("fetched_at").alias("started")).join(run_dates(rows), on="run_id")
    in_order = Window.partitionBy("client_id", "channel").orderBy("started", "run_id")
    run = F.struct("run_id", "run_date")
    fetched = (
        rows.select("run_id", "client_id", "channel")
        .distinct()
        .join(run_order, on="run_id")
        .select(
            "client_id",
            "channel",
            "run_id",
            run.alias("own"),
            F.lag(run).over(in_order).alias("previous"),
            F.lead(run).over(in_order).alias("next"),
        )
    )
    daily = rows.groupBy("run_id", "client_id", "channel", "field", "day").agg(
        F.sum(exact_amount(F.col("value"))).alias("amount")
    )
    # Every run meets each of its metrics, with no amount if nothing was fetched for it.
    metrics = fetched.select("*", F.inline(_metrics_of_channel()))
    amounts = metrics.join(daily, on=["run_id", "client_id", "channel", "field"], how="left")

    def use(current: str, previous: str, is_current: bool) -> Column:
        return F.struct(
            F.col(current)["run_id"].alias("run_id"),
            F.col(previous)["run_id"].alias("previous_run_id"),
            F.lit(is_current).alias("is_current"),
            _in_period(F.col(current)["run_date"]).alias("in_current"),
            _in_period(F.col(previous)["run_date"]).alias("in_previous"),
        )

    used = amounts.select(
        "client_id",
        "channel",
        "metric",
        "units",
        "amount",
        F.inline(F.array(use("own", "previous", True), use("next", "own", False))),
    ).where(F.col("run_id").isNotNull() & F.col("previous_run_id").isNotNull())

    current, in_current, in_previous = F.col("is_current"), F.col("in_current"), F.col("in_previous")
    in_both = in_current & in_previous

    def total(amount: Column, which: Column, name: str) -> Column:
        exact = F.coalesce(F.sum(F.when(which, amount)), F.lit(0))
        return (exact.cast("double") / F.col("units")).alias(name)

    amount = F.col("amount")
    return (
        used.groupBy("run_id", "client_id", "channel", "metric", "previous_run_id", "units")
        .agg(
            total(amount, current & in_current, "value"),
            total(amount, ~current & in_previous, "previous_value"),
            total(amount, current & in_current & ~in_previous, "added"),
            total(amount, ~current & in_previous & ~in_current, "dropped"),
            total(F.when(current, amount).otherwise(-amount), in_both, "revised"),
        )
        .drop("units")
    )
