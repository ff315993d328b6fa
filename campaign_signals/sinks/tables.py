"""Append-only table writers.

Tables are Parquet datasets. The fact table is partitioned by ``fetch_date``;
writes are rebalanced by the partition column first (adaptive execution splits
a busy date over several tasks and packs quiet ones together), so a run writes
few, well-sized files per date instead of one per task and date.

An append is never an update: stored files are not rewritten or removed.
The exceptions are tables a job manages itself (a current-state table, stream
outputs versioned by batch), whose touched partitions are replaced through
dynamic partition overwrite.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.schemas import DAILY_REQUIRED_COLUMNS, DAILY_WEATHER_SCHEMA
from campaign_signals.session import shared_dir


class NullRequiredColumns(ValueError):
    """A batch holds nulls in columns the fact table requires."""


@dataclass(frozen=True)
class TableSpec:
    """Where a table lives and how it is laid out."""

    path: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"


def daily_weather_table(path: str) -> TableSpec:
    """The fact table: 17 columns, partitioned by ``fetch_date``."""
    return TableSpec(path, DAILY_WEATHER_SCHEMA, ("fetch_date",))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select a table's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: checkpoint into the session's shared checkpoint folder.

    A batch is checked and then written; materializing it first guarantees the
    rows written are the rows checked, even if an input changes or an executor
    is lost in between.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def append(df: DataFrame, table: TableSpec) -> None:
    """Append rows to a table in its column order and types."""
    out = conform(df, table.schema)
    if table.partition_by:
        out = out.hint("rebalance", *table.partition_by)
        writer = out.write.mode("append").partitionBy(*table.partition_by)
    else:
        writer = out.write.mode("append")
    writer.format(table.file_format).save(table.path)


def replace_partitions(df: DataFrame, table: TableSpec, rebalance: bool = True) -> None:
    """Write rows in place of the table partitions they belong to; other partitions stay as they are.

    Rows that already lie together by partition need no ``rebalance``, which shuffles them once more.
    """
    out = conform(df, table.schema)
    if rebalance:
        out = out.hint("rebalance", *table.partition_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*table.partition_by)
        .format(table.file_format)
        .save(table.path)
    )


def combine_batches(*batches: DataFrame) -> DataFrame:
    """UNION ALL of batches by column name; repeats are kept."""
    if not batches:
        raise ValueError("no batches to combine")
    combined = batches[0]
    for batch in batches[1:]:
        combined = combined.unionByName(batch)
    return combined


def read(spark: SparkSession, table: TableSpec) -> DataFrame:
    """Read a table back in its declared column order."""
    df = spark.read.schema(table.schema).format(table.file_format).load(table.path)
    return df.select(*[f.name for f in table.schema.fields])


def read_or_empty(spark: SparkSession, table: TableSpec) -> DataFrame:
    """Read a table, or an empty frame of its schema when nothing is stored yet."""
    try:
        return read(spark, table)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], table.schema)
        raise


def required_null_counts(batch: DataFrame) -> DataFrame:
    """Per run: rows and nulls in each required column (one aggregation)."""
    return batch.groupBy("pipeline_run_id").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
        *[
            F.count_if(F.col(c).isNull()).cast(T.LongType()).alias(f"null_{c}")
            for c in DAILY_REQUIRED_COLUMNS
        ],
    )


def append_daily_weather(batch: DataFrame, table: TableSpec) -> DataFrame:
    """Append a batch of daily rows; refuse it whole if a required column is null.

    Returns rows written per ``pipeline_run_id``. The batch is materialized
    first, so the check, the write and the counts all see the same rows.
    """
    staged = materialize(conform(batch, table.schema))
    counts = required_null_counts(staged).cache()
    nulls = counts.agg(
        *[F.sum(f"null_{c}").alias(c) for c in DAILY_REQUIRED_COLUMNS]
    ).first()
    bad = {c: nulls[c] for c in DAILY_REQUIRED_COLUMNS if nulls is not None and nulls[c]}
    if bad:
        counts.unpersist()
        raise NullRequiredColumns(f"batch refused, nulls in required columns: {bad}")
    append(staged, table)
    return counts.select("pipeline_run_id", F.col("rows").alias("rows_written"))


__all__ = [
    "NullRequiredColumns",
    "TableSpec",
    "append",
    "append_daily_weather",
    "combine_batches",
    "conform",
    "daily_weather_table",
    "materialize",
    "read",
    "read_or_empty",
    "replace_partitions",
]
