"""Shards ordered along a Hilbert curve through several metadata columns.

Each column is quantised into cells that hold about equally many rows. A
Hilbert curve through the grid of cells keeps neighbours together, so a run of
the order covers a narrow range of every column at once, and readers can skip
shards by the minimum and maximum of any of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.llm.documents import staged
from campaign_signals.operators.ranking import count_below

DIMENSIONS = ("source", "lang", "n_chars")
CELL_BITS = 4
LOCAL_BITS = 33  # monotonically_increasing_id keeps a row's place in its partition in so many bits


def curve_index(cells: list[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points given by one array of cell numbers per dimension."""
    axes = [np.asarray(c, dtype=np.int64).copy() for c in cells]
    for level in range(bits - 1, 0, -1):
        side, low = 1 << level, (1 << level) - 1
        for axis in axes:
            upper = axis & side != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            if axis is not axes[0]:
                axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level) != 0, (1 << level) - 1, 0)
    index = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ flip) >> level) & 1)
    return index


def _comparable(docs: DataFrame, name: str) -> Column:
    """Numbers are binned to within a twentieth, so that a column has few distinct values."""
    if isinstance(docs.schema[name].dataType, T.NumericType):
        return F.signum(name) * F.floor(F.log1p(F.abs(name)) * 20)
    return F.col(name)


def with_curve_index(docs: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, bits: int = CELL_BITS) -> DataFrame:
    """``docs`` with ``curve_index``. Nulls are the lowest value of a column."""
    rows = docs.select(F.struct("*").alias("doc"), *[_comparable(docs, c).alias(f"v{i}") for i, c in enumerate(dimensions)])
    for i in range(len(dimensions)):
        value = f"v{i}"
        ranked = count_below(rows.select(F.lit(0).alias("all"), value), "all", value)
        share = (F.col("below") + F.col("same") / 2) / F.col("total")
        cells = ranked.select(F.col(value).alias("known"), F.floor(share * (1 << bits)).cast("int").alias(f"cell{i}"))
        rows = rows.join(cells, F.col(value).eqNullSafe(F.col("known"))).drop("known", value)

    @F.pandas_udf("long")
    def index(cells):
        import pandas as pd

        return pd.Series(curve_index([cells[c].to_numpy() for c in cells], bits))

    return rows.select("doc.*", index(F.struct(*[f"cell{i}" for i in range(len(dimensions))])).alias("curve_index"))


def assign_shards(docs: DataFrame, shards: int, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Deal documents to shards in curve order, row counts at most one apart.

    Returns doc_id, size (UTF-8 bytes plus 1; a null text has none),
    text_crc32, curve_index, shard and slot (0 upward in each shard, without
    gaps). Equal texts lie side by side
    within a cell; with other metadata, or at a shard's edge, they may go to different shards. Repeated rows each take
    a slot. Only the listed columns and ``dimensions`` are read.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        *[F.col(c).alias(f"by_{c}") for c in dimensions],
    )
    order = ["curve_index", "text_hash", "doc_id"]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = staged(
        with_curve_index(narrow, tuple(f"by_{c}" for c in dimensions))
        .repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .select("doc_id", "size", "text_crc32", "curve_index", F.monotonically_increasing_id().alias("place")),
        "curve-order",
    )
    part = F.shiftright("place", LOCAL_BITS)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    bases = (
        ordered.groupBy(part.alias("part"))
        .count()
        .select(
            "part",
            F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"),
            F.sum("count").over(Window.partitionBy()).alias("total"),
        )
    )
    rank = F.col("base") + F.col("place").bitwiseAND((1 << LOCAL_BITS) - 1)
    return (
        ordered.withColumn("part", part)
        .join(F.broadcast(bases), "part")
        .withColumn("rank", rank)
        .withColumn("shard", F.expr(f"cast(rank * {shards} div total as int)"))
        .select(
            "doc_id", "size", "text_crc32", "curve_index", "shard",
            F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot"),
        )
    )
