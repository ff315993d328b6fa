"""SQL ``RANK()`` over a whole table without gathering it in one task.

``rank = 1 + (number of rows with a strictly greater key)``. The distinct keys
and their row counts are range-partitioned by key, each partition counts the
rows above each of its keys, and a table of one row per partition supplies the
rows held by the partitions before it. Equal keys always fall in the same range
partition, so ties share a rank and the next rank leaves a gap (1, 1, 3). Null
keys rank last, all sharing one rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.sinks.tables import materialize


def rank_descending(df: DataFrame, key: Column, rank_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the SQL rank of ``key`` in descending order, nulls last."""
    # Ranking on (key is present, key) puts every null key after every value,
    # all nulls sharing one rank, with no special case.
    keyed = df.withColumn("_rank_key", F.struct(key.isNotNull().alias("present"), key.alias("key")))
    counts = keyed.groupBy("_rank_key").agg(F.count(F.lit(1)).alias("_n"))
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Stored once: both uses below must see the same keys in the same partitions.
    ranged = materialize(
        counts.repartitionByRange(n_parts, F.col("_rank_key").desc()).withColumn("_part", F.spark_partition_id())
    )
    within = Window.partitionBy("_part").orderBy(F.col("_rank_key").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_above_here", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_part_rows"))
    # One row per partition: the running total over partitions in key order.
    before = totals.withColumn(
        "_above_parts",
        F.coalesce(
            F.sum("_part_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    ranks = local.join(F.broadcast(before.select("_part", "_above_parts")), on="_part").select(
        "_rank_key", (F.col("_above_parts") + F.col("_above_here") + 1).cast(T.LongType()).alias(rank_col)
    )
    return keyed.join(ranks, on="_rank_key", how="inner").drop("_rank_key")


def count_below(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Per distinct value of each group: ``same`` rows with it, rows ``below`` it, and the group's ``total``.

    Ranges are cut by group and value together, so a group of any size spreads
    over many tasks. A group's ranges are linked by one row each.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("same"))
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Stored once: both uses below must see the same rows in the same ranges.
    ranged = materialize(counts.repartitionByRange(n_parts, group, value).withColumn("_part", F.spark_partition_id()))
    of_group = Window.partitionBy(group)
    earlier_parts = of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ranged.groupBy(group, "_part")
        .agg(F.sum("same").alias("_held"))
        .select(
            group, "_part", F.coalesce(F.sum("_held").over(earlier_parts), F.lit(0)).alias("_before"),
            F.sum("_held").over(of_group).alias("total"),
        )
    )
    earlier_here = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    here = ranged.withColumn("_here", F.coalesce(F.sum("same").over(earlier_here), F.lit(0)))
    return here.join(parts, [group, "_part"]).select(
        group, value, "same", (F.col("_before") + F.col("_here")).alias("below"), "total"
    )
