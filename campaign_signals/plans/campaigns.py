"""Campaign queries over a folder of tables: ad results, budgets and contacts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_signals.operators import attribution, benchmarks, campaigns, journeys, pacing, reports
from campaign_signals.sources.tables import read_table


def fit_risk_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk weights of each product category, from its results and their weather."""
    return campaigns.fit_risk_weights(
        read_table(spark, base_dir, "campaign_results"), read_table(spark, base_dir, "daily_weather")
    )


def category_risk_outlook(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Coming days of every place, scored for each product category."""
    daily = read_table(spark, base_dir, "daily_weather")
    day = reports.default_as_of(daily) if as_of is None else as_of
    return campaigns.category_risk_outlook(fit_risk_weights(spark, base_dir), daily, day)


def campaign_weather_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost per conversion by product category and risk category."""
    return campaigns.campaign_weather_effect(
        read_table(spark, base_dir, "campaign_results"), read_table(spark, base_dir, "daily_weather")
    )


def weather_budget_plan(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The coming days' ad spend per product category and place, moved toward low risk."""
    day = reports.default_as_of(read_table(spark, base_dir, "daily_weather")) if as_of is None else as_of
    outlook = category_risk_outlook(spark, base_dir, day)
    return campaigns.weather_budget_plan(outlook, read_table(spark, base_dir, "campaign_results"), day)


def client_benchmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's cost per conversion, bounce rate and MQL rate among all clients of the week."""
    return benchmarks.client_benchmarks(
        read_table(spark, base_dir, "metric_snapshots"), read_table(spark, base_dir, "workspaces")
    )


def channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions and pipeline value attributed to the channels on each contact's way."""
    return journeys.channel_attribution(
        read_table(spark, base_dir, "touchpoints"), read_table(spark, base_dir, "conversion_events")
    )


def spend_pacing(spark: SparkSession, base_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Each client's monthly spend against budget; ``as_of`` is the last day with spend if not given."""
    channel_rows = read_table(spark, base_dir, "channel_rows")
    current = attribution.current_metrics(read_table(spark, base_dir, "metric_snapshots"), channel_rows)
    if as_of is None:
        as_of = current.agg(F.max("period_end")).first()[0] or dt.datetime.now(dt.timezone.utc).date()
    days = pacing.daily_spend(current, channel_rows)
    return pacing.spend_pacing(days, read_table(spark, base_dir, "budgets"), as_of)
