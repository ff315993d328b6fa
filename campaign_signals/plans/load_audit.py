"""Audit figures noted at each load, so that an audit never reads the fact table.

A load notes a few figures per run next to its rows: counts, dates, and a sketch of the
places it holds. Such figures merge, so runs that were loaded in several parts, or late,
come out as if all their rows had been read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.operators.reports import audit_figures, most_recent_runs
from campaign_signals.sinks import tables
from campaign_signals.sinks.tables import TableSpec

# A sketch counts exactly up to two to this power of places per run; beyond that within about 1%.
EXACT_PLACES_LOG2 = 17

LOAD_FIGURES_SCHEMA = T.StructType(
    [
        T.StructField("pipeline_run_id", T.StringType()),
        T.StructField("places", T.BinaryType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("risk_nulls", T.LongType()),
        T.StructField("precip_nulls", T.LongType()),
        T.StructField("first_ingest", T.TimestampType()),
        T.StructField("earliest_fetch_date", T.DateType()),
        T.StructField("latest_fetch_date", T.DateType()),
        T.StructField("load_id", T.StringType()),
    ]
)


def load_figures_table(path: str) -> TableSpec:
    """One row per load and run, partitioned by load."""
    return TableSpec(path, LOAD_FIGURES_SCHEMA, ("load_id",))


def note_load(rows: DataFrame, load_id: str, table: TableSpec) -> None:
    """Note the figures of the daily rows of one load; noting a load again replaces its figures."""
    figures = rows.groupBy("pipeline_run_id").agg(
        F.theta_sketch_agg("location", EXACT_PLACES_LOG2).alias("places"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("campaign_risk_index").isNull()).alias("risk_nulls"),
        F.count_if(F.col("precipitation_mm").isNull()).alias("precip_nulls"),
        F.min("ingested_at").alias("first_ingest"),
        F.min("fetch_date").alias("earliest_fetch_date"),
        F.max("fetch_date").alias("latest_fetch_date"),
    )
    tables.replace_partitions(figures.withColumn("load_id", F.lit(load_id)), table)


def audit_noted_loads(figures: DataFrame, expected_locations: int = 5, limit: int | None = 10) -> DataFrame:
    """The audit of the most recent runs (ten by default) from the figures noted at their loads."""
    merged = figures.groupBy("pipeline_run_id").agg(
        F.theta_sketch_estimate(F.theta_union_agg("places", EXACT_PLACES_LOG2)).alias("locations_loaded"),
        F.sum("total_rows").alias("total_rows"),
        F.sum("risk_nulls").alias("risk_nulls"),
        F.sum("precip_nulls").alias("precip_nulls"),
        F.min("first_ingest").alias("first_ingest"),
        F.min("earliest_fetch_date").alias("earliest_fetch_date"),
        F.max("latest_fetch_date").alias("latest_fetch_date"),
    )
    return most_recent_runs(audit_figures(merged, expected_locations), limit)
