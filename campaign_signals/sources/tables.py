"""Read the project's tables from a folder of Parquet datasets.

Every table is read with its declared schema, so nothing is inferred and the
scan only decodes the columns a query keeps (Catalyst prunes the read schema
and pushes filters into the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaign_signals.schemas import TABLE_SCHEMAS


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: ``name.parquet`` if present, else ``name``.

    Spark's own file systems are asked, so any path that Spark reads will do.
    """
    base = base_dir.rstrip("/")
    single = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{name}.parquet")
    store = single.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return f"{base}/{name}.parquet" if store.exists(single) else f"{base}/{name}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(spark, base_dir, name))


def read_path(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a Parquet dataset at ``path``, with the schema of table ``name`` if given."""
    reader = spark.read
    if name is not None and name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(path)
