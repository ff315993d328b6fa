"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, the source's
target over its size. Running sums of that expectation are laid on a line with
one offset, and a document is taken once for every whole number its stretch
crosses. Documents lie in order of size, so each part of the line carries
about the same words whatever the offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_signals.llm.documents import staged
from campaign_signals.llm.native_text import word_count

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
OFFSETS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Words wanted from each source, from a table of (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share
    all words by weight. A source gives at most ``most_copies`` times its size;
    what it can't give goes to the others by weight. In order of that limit
    per unit of weight, the first source whose fair level stays within its own
    limit sets the level for all after it.
    """
    everywhere = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("limit_level", F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    return (
        sizes.withColumn("weight", turn)
        .withColumn("limit", F.col("source_size") * most_copies)
        .withColumn("limit_level", F.col("limit") / F.col("weight"))
        .withColumn("nth", F.row_number().over(by_limit))
        .withColumn("left", F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("fair_level", F.col("left") / F.sum("weight").over(onward))
        .withColumn(
            "level", F.min(F.when(F.col("fair_level") <= F.col("limit_level"), F.struct("nth", "fair_level"))).over(everywhere)
        )
        .select(
            "source",
            "source_size",
            F.when(F.col("nth") < F.col("level.nth"), F.col("limit").cast("double"))
            .otherwise(F.least(F.col("level.fair_level") * F.col("weight"), F.col("limit").cast("double")))
            .alias("target"),
        )
    )


def _crossings(rate: Column, place: Column, offset: Column) -> Column:
    return (F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)).cast("long")


def _placed(rows: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Number the documents of each source by size, largest first.

    A source's documents are dealt to buckets by rough size and a hash, and
    bucket totals give each bucket's first number. A source with a third of all
    rows is thus numbered by many tasks.
    """
    bucket = ["source", "band", "deal"]
    within = Window.partitionBy(*bucket).orderBy(F.desc("size"), "tie")
    return (
        rows.withColumn("nth", F.row_number().over(within))
        .join(starts, F.expr("source <=> of_source and band = of_band and deal = of_deal"))
        .withColumn("place", F.col("start") + F.col("nth"))
    )


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Copies of each document in a mix of sources.

    Returns the document's row as struct ``doc``, its size in words (null text:
    0), source_size, target and copies (0 to ``most_copies``). Each source
    tries a few evenly spaced offsets from a seeded start and keeps the one
    whose words come closest to its target. Repeated rows count each time;
    reruns agree.
    """
    deals = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.struct("*").alias("doc"),
        "source",
        word_count(F.col("text")).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("tie"),
    )
    rows = rows.withColumn("band", F.floor(-4 * F.log2(F.col("size") + 1)).cast("int")).withColumn(
        "deal", F.expr(f"cast(pmod(tie, {deals}) as int)")
    )
    narrow = staged(rows.drop("doc"), "sizes")
    targets = source_targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    earlier = Window.partitionBy("source").orderBy("band", "deal").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(
        narrow.groupBy("source", "band", "deal")
        .count()
        .select(
            F.col("source").alias("of_source"),
            F.col("band").alias("of_band"),
            F.col("deal").alias("of_deal"),
            F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"),
        ),
        "bucket-starts",
    )
    rates = targets.select(
        F.col("source").alias("rate_source"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(8)) / (8 * OFFSETS)).alias("first_offset"),
    )
    same_source = F.expr("source <=> rate_source")
    tried = [F.col("first_offset") + i / OFFSETS for i in range(OFFSETS)]
    misses = [
        F.struct(F.abs(F.sum(_crossings(F.col("rate"), F.col("place"), o) * F.col("size")) - F.first("target")), F.first(o))
        for o in tried
    ]
    chosen = staged(
        _placed(narrow, starts)
        .join(rates, same_source)
        .groupBy("rate_source", "source_size", "target", "rate")
        .agg(F.array_min(F.array(*[m.alias("miss") for m in misses]))["col2"].alias("offset")),
        "offsets",
    )
    return (
        _placed(rows, starts)
        .join(chosen, same_source)
        .select(
            "doc", "size", "source_size", "target",
            _crossings(F.col("rate"), F.col("place"), F.col("offset")).alias("copies"),
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document with words as often as it is taken, with its own columns."""
    copies = F.expr("explode(array_repeat(doc, cast(copies as int)))").alias("doc")
    return mix(docs, **options).where("copies > 0 and size > 0").select(copies).select("doc.*")
