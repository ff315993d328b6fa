"""Flatten checked payloads into scored daily rows.

One row per position of ``daily.time``: the parallel arrays are zipped and
exploded in one generator, each element is cast on its own (so a junk element
nulls only itself), and the derived columns are Column expressions evaluated in
the same whole-stage-generated projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.functions.dates import ts_lit
from campaign_signals.functions.risk import (
    DEFAULT_RISK_MODEL,
    RiskModel,
    risk_category,
    risk_index,
    temp_midpoint,
    temp_range,
)
from campaign_signals.schemas import DAILY_FIELDS, DAILY_WEATHER_COLUMNS


# Casting alone would also read type suffixes such as "10d" as numbers.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def to_measure(text: Column) -> Column:
    """A JSON element's text as a finite double; anything else becomes null."""
    value = F.when(text.rlike(NUMBER), text.try_cast(T.DoubleType()))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def location_attributes(locations: DataFrame) -> DataFrame:
    """One attribute row per exact name: the first configured row of that name.

    Names can repeat in the configuration; the earliest ``added_at`` (then the
    smallest id) decides, so a flatten never multiplies rows.
    """
    first = F.min_by(
        F.struct(
            F.col("country").alias("country"),
            F.col("lat").alias("latitude"),
            F.col("lon").alias("longitude"),
        ),
        F.struct("added_at", "location_id"),
    )
    return (
        locations.groupBy(F.col("name").alias("location"))
        .agg(first.alias("_attrs"))
        .select("location", "_attrs.country", "_attrs.latitude", "_attrs.longitude")
    )


def flatten_payloads(
    valid_payloads: DataFrame,
    locations: DataFrame,
    ingested_at: dt.datetime | Column,
    model: RiskModel = DEFAULT_RISK_MODEL,
) -> DataFrame:
    """Scored daily rows of payloads that passed every payload check.

    ``valid_payloads`` holds ``payload_id``, ``run_id``, ``location`` and the
    seven arrays as columns; if it also has a ``rule`` column (the output of
    the payload checks), payloads with a failed rule give no rows. Country and coordinates come from the configured place of the
    same exact name, else null.
    """
    zip_days = F.arrays_zip(*[F.col(f).alias(f) for f in DAILY_FIELDS])
    if "rule" in valid_payloads.columns:
        # Checked payloads: explode only those without a failed rule. Doing it in
        # the generator rather than with a filter keeps the checks from being
        # pushed below, and re-evaluated beside, the projection that parses.
        zip_days = F.when(F.col("rule").isNull(), zip_days)
    zipped = valid_payloads.select("payload_id", "run_id", "location", F.inline(zip_days))
    t_max = to_measure(F.col("temperature_2m_max"))
    t_min = to_measure(F.col("temperature_2m_min"))
    measured = zipped.select(
        "payload_id",
        "location",
        "run_id",
        F.try_to_date(F.col("time"), "yyyy-MM-dd").alias("fetch_date"),
        t_max.alias("max_temp_c"),
        t_min.alias("min_temp_c"),
        to_measure(F.col("precipitation_sum")).alias("precipitation_mm"),
        to_measure(F.col("precipitation_probability_max")).alias("precipitation_prob"),
        to_measure(F.col("windspeed_10m_max")).alias("windspeed_kmh"),
        to_measure(F.col("weathercode")).alias("weathercode"),
    )
    t_range = temp_range(F.col("max_temp_c"), F.col("min_temp_c"))
    scored = measured.select(
        "*",
        t_range.alias("temp_variance_c"),
        temp_midpoint(F.col("max_temp_c"), F.col("min_temp_c")).alias("avg_temp_c"),
    ).withColumn(
        "campaign_risk_index",
        risk_index(F.col("temp_variance_c"), F.col("precipitation_prob"), F.col("windspeed_kmh"), model),
    )
    with_place = scored.join(location_attributes(locations), on="location", how="left")
    return with_place.select(
        F.col("fetch_date"),
        F.col("location"),
        F.col("country"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("avg_temp_c"),
        F.col("max_temp_c"),
        F.col("min_temp_c"),
        F.col("temp_variance_c"),
        F.col("precipitation_mm"),
        F.col("precipitation_prob"),
        F.col("windspeed_kmh"),
        F.col("weathercode"),
        F.col("campaign_risk_index"),
        risk_category(F.col("campaign_risk_index"), model).alias("risk_category"),
        F.col("run_id").alias("pipeline_run_id"),
        (ingested_at if isinstance(ingested_at, Column) else ts_lit(ingested_at)).alias("ingested_at"),
        F.col("payload_id"),
    )


def daily_columns(rows: DataFrame) -> DataFrame:
    """Just the fact table's 17 columns, in order."""
    return rows.select(*DAILY_WEATHER_COLUMNS)
