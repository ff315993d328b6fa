"""Reading the documents table and staging intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from campaign_signals.session import shared_dir


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table (doc_id, text, lang, source, n_chars) under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read back.

    Later steps then read fixed rows, only the columns they need, and never
    depend on one executor's disk. Spark's JVM removes the files when it ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)
