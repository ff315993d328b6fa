"""Spend against budget: single days from overlapping weeks, and where each month will end.

Snapshots hold the spend of seven days at a time, a new window every day. Adding
them up counts each day seven times. The windows' overlaps tell the days apart:
each client's days are fitted so that their sums give every window, evenly where
the windows leave a choice. Days that channels reported singly are taken as they are.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_signals.functions.dates import to_date_value
from campaign_signals.operators.digest import PAID_CHANNELS, exact_amount

EVENNESS = 1e-5
MARGIN_DAYS = 31


def reported_days(channel_rows: DataFrame) -> DataFrame:
    """The latest reported spend of each client, paid channel and day, as windows of one day."""
    spend = channel_rows.where(F.col("field").isin("cost_micros", "spend") & F.col("value").isNotNull())
    latest = spend.groupBy("client_id", "channel", "day", "field").agg(
        F.max_by("value", F.struct("fetched_at", "row_id")).alias("value")
    )
    return latest.select(
        "client_id", "channel", F.col("day").alias("period_start"), F.col("day").alias("period_end"),
        F.when(F.col("field") == "cost_micros", F.col("value") / 1_000_000).otherwise(F.col("value")).alias("value"),
    )


def fit_days(windows: pd.DataFrame) -> pd.DataFrame:
    """Daily amounts whose sums give the windows' values, as even as these allow."""
    first, last = windows["period_start"].min(), windows["period_end"].max()
    days = (last - first).days + 1
    begin = np.array([(start - first).days for start in windows["period_start"]])
    end = np.array([(stop - first).days for stop in windows["period_end"]])
    day = np.arange(days)
    within = ((day >= begin[:, None]) & (day <= end[:, None])).astype(float)
    change = EVENNESS * np.diff(np.eye(days), axis=0)
    known = np.concatenate([windows["value"].to_numpy(dtype=float), np.zeros(days - 1)])
    amounts = np.linalg.lstsq(np.vstack([within, change]), known, rcond=None)[0]
    covered = within.any(axis=0)
    return pd.DataFrame({"day": [first + dt.timedelta(int(i)) for i in day[covered]], "spend": amounts[covered]})


def daily_spend(current: DataFrame, channel_rows: DataFrame) -> DataFrame:
    """client_id, channel, day and spend of every day that a window covers.

    ``current`` holds the current snapshot of each metric and window. Each month
    is fitted for itself, with the windows around it, so a group holds at most a
    few windows per day however long the history is.
    """
    windows = current.where(
        F.col("channel").isin(*PAID_CHANNELS) & (F.col("metric") == "spend") & F.col("value").isNotNull() & ~F.col("is_stale")
    ).select("client_id", "channel", "period_start", "period_end", "value")
    around = F.sequence(
        F.trunc(F.date_sub("period_start", MARGIN_DAYS), "month"), F.date_add("period_end", MARGIN_DAYS), F.expr("INTERVAL 1 MONTH")
    )
    by_month = windows.unionByName(reported_days(channel_rows)).withColumn("month", F.explode(around))

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        client_id, channel, month = key
        days = fit_days(group)
        days = days[[(day.year, day.month) == (month.year, month.month) for day in days["day"]]]
        return days.assign(client_id=client_id, channel=channel)[["client_id", "channel", "day", "spend"]]

    return by_month.groupBy("client_id", "channel", "month").applyInPandas(
        fit, "client_id string, channel string, day date, spend double"
    )


def spend_pacing(days: DataFrame, budgets: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per client, paid channel and month: budget, spend so far and projected spend at the month's end.

    The latest budget set for a month applies. Days after ``as_of`` are not known
    yet; they and days that no window covers are projected at the mean of the
    month's latest seven known days. ``pace`` is the projected spend over the
    budget, null without a budget. Months without any known day have no projection.
    """
    day = F.lit(to_date_value(as_of))
    key = ["client_id", "channel", "month"]
    agreed = budgets.where(F.col("month") <= day).groupBy(*key).agg(
        F.max_by("budget", F.struct("set_at", "budget_id")).alias("budget")
    )
    known = days.where(F.col("day") <= day).withColumn("month", F.trunc("day", "month"))
    spent = known.groupBy(*key).agg(
        F.sum(exact_amount(F.col("spend"))).cast("double").alias("spent"),
        F.count("*").alias("known_days"),
        # At most 31 days each.
        F.slice(F.reverse(F.array_sort(F.collect_list(F.struct("day", "spend")))), 1, 7).alias("latest"),
    )
    recent = F.aggregate("latest", F.lit(0.0), lambda total, d: total + d["spend"]) / F.size("latest")
    days_left = F.day(F.last_day("month")) - F.col("known_days")
    projected = F.col("spent") + recent * days_left
    return agreed.join(spent, key, "full").select(
        *key, "budget", "spent", F.coalesce("known_days", F.lit(0)).cast("long").alias("known_days"),
        projected.alias("projected_spend"),
        F.when(F.col("budget") != 0, projected / F.col("budget")).alias("pace"),
    )
