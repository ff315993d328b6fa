"""Register tables in the session catalog, creating them only when absent."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from campaign_signals.sinks.tables import TableSpec

DAILY_WEATHER_COMMENT = (
    "Daily weather per place with a campaign risk score; one row per run, place and day "
    "(observed or forecast). Append-only, partitioned by fetch_date."
)


def _ddl_columns(schema: T.StructType, partition_by: tuple[str, ...]) -> str:
    cols = [f for f in schema.fields if f.name not in partition_by] + [
        f for f in schema.fields if f.name in partition_by
    ]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)


def ensure_table(spark: SparkSession, database: str, name: str, table: TableSpec, comment: str = "") -> str:
    """Create the database and an external table over ``table.path`` if absent.

    An existing table is left as it is. Returns the qualified table name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    partitioned = f" PARTITIONED BY ({', '.join(table.partition_by)})" if table.partition_by else ""
    described = f" COMMENT '{comment.replace(chr(39), chr(39) * 2)}'" if comment else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl_columns(table.schema, table.partition_by)}) "
        f"USING {table.file_format}{partitioned} LOCATION '{table.path}'{described}"
    )
    if table.partition_by:
        refresh_partitions(spark, qualified)
    return f"{database}.{name}"


def refresh_partitions(spark: SparkSession, qualified: str) -> None:
    """Register partitions written since the table was created (none if no data yet)."""
    try:
        spark.sql(f"MSCK REPAIR TABLE {qualified}")
    except Exception as err:
        if "does not exist" not in str(err):
            raise
