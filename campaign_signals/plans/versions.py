"""The history of daily weather versions, each with the time in which it was current.

Every load stores its whole window again, so the fact table holds many versions of a
place's day. Asking it what was known at some past time means comparing all of them.
The version history answers the same question with a filter: a version is current from
its ``ingested_at`` until its ``valid_to``.

The history is kept up batch by batch. It can be rebuilt from the fact table at any
time with :func:`version_spans`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.functions.dates import to_utc_instant, ts_lit, week_start
from campaign_signals.schemas import DAILY_TIEBREAK_COLUMNS, DAILY_WEATHER_COLUMNS, DAILY_WEATHER_SCHEMA
from campaign_signals.sinks import tables
from campaign_signals.sinks.tables import TableSpec

VERSION_SCHEMA = T.StructType([*DAILY_WEATHER_SCHEMA.fields, T.StructField("valid_to", T.TimestampType())])

# Places are dealt into so many groups; each week of a group is one unit of work.
PLACE_GROUPS = 16


def version_history_table(path: str) -> TableSpec:
    """One row per place, day and ``ingested_at``, partitioned by ``fetch_date``."""
    return TableSpec(path, VERSION_SCHEMA, ("fetch_date",))


def version_spans(daily: DataFrame) -> DataFrame:
    """Each stored version of a place's day, with the time at which the next one replaced it.

    Rows loaded at the same moment are one version, that of the greatest run id; rows
    that still tie are ordered by their other columns. ``valid_to`` is null for the
    version that is current now. Rows without a place, a day or a load time are left out.

    Whole rows are shuffled once, by week and group of places. A load stores a place's
    days one after another, so most of them stay neighbours and compress well, and a place
    with a long history still spreads over its weeks.
    """
    versions = (
        daily.dropna(subset=["location", "fetch_date", "ingested_at"])
        .select(*DAILY_WEATHER_COLUMNS)
        .withColumn("_week", week_start(F.col("fetch_date")))
        .withColumn("_places", F.pmod(F.xxhash64("location"), F.lit(PLACE_GROUPS)))
        .repartition("_week", "_places")
    )
    by_time = Window.partitionBy("fetch_date", "_week", "_places", "location").orderBy(
        "ingested_at", "pipeline_run_id", *DAILY_TIEBREAK_COLUMNS
    )
    # The last row of a moment is its version, and the row after that one replaced it.
    return (
        versions.withColumn("valid_to", F.lead("ingested_at").over(by_time))
        .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("ingested_at")))
        .drop("_week", "_places")
    )


def add_versions(batch: DataFrame, history: TableSpec) -> None:
    """Fit a batch of daily rows into the stored history.

    Batches may come late, in any order and more than once. Only the dates of the batch
    are read and written again. The batch is read twice, first for its dates; rows on
    dates that it gains in between are left for a later call.
    """
    rows = tables.conform(batch, DAILY_WEATHER_SCHEMA).dropna(subset=["location", "fetch_date", "ingested_at"])
    # Bounded by the calendar, not by the rows.
    dates = [r["fetch_date"] for r in rows.select("fetch_date").distinct().collect()]
    if not dates:
        return
    stored = tables.read_or_empty(batch.sparkSession, history).select(*DAILY_WEATHER_COLUMNS)
    merged = version_spans(stored.unionByName(rows).where(F.col("fetch_date").isin(dates)))
    tables.replace_partitions(merged, history, rebalance=False)


def weather_as_of(history: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The daily rows that were current at ``as_of``, one per place and day."""
    moment = ts_lit(to_utc_instant(as_of))
    replaced_later = F.col("valid_to").isNull() | (F.col("valid_to") > moment)
    return history.where((F.col("ingested_at") <= moment) & replaced_later).select(*DAILY_WEATHER_COLUMNS)
