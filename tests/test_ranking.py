"""The distributed rank against Spark's single-task window rank."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from campaign_signals.operators.ranking import rank_descending


def test_rank_matches_window_rank_with_ties_and_nulls(spark):
    values = [5.0, 5.0, 3.0, None, 9.0, 3.0, 3.0, None, 1.0] + [float(i % 17) for i in range(200)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r["id"]: r["r"] for r in rank_descending(df, F.col("v"), "r", partitions=5).collect()}
    want = {
        r["id"]: r["r"]
        for r in df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()
    }
    assert got == want


def test_rank_of_only_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, v double")
    assert {r["r"] for r in rank_descending(df, F.col("v"), "r").collect()} == {1}
