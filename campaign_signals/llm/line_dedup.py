"""Removal of lines that many sites share.

A line's spread is the number of distinct sites that carry it. HyperLogLog
sketches per line merge while rows are aggregated, so a line on a third of all
pages costs no more than any other. Sketches near the threshold are checked
against exact distinct counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_signals.llm.native_text import BLANKS, bound

LEAST_SITES = 8
# Lines of so many characters don't repeat by chance, so fewer sites tell that they are shared.
LONG_LINE = 40
LEAST_SITES_LONG = 3
SKETCH_BITS = 10
# A line may stand on a third of all pages, so the rows of every line are joined in so many parts.
PARTS = 16
MARGIN = 0.2  # six standard errors of a sketch of 2**10 registers


def _in_every_part(lines: DataFrame) -> DataFrame:
    return lines.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def shared_lines(
    lines: DataFrame,
    least_sites: int = LEAST_SITES,
    long_line: int = LONG_LINE,
    least_sites_long: int = LEAST_SITES_LONG,
) -> DataFrame:
    """Lines carried by at least ``least_sites`` sites, from (line, length, site, place, part).

    For lines of ``long_line`` characters ``least_sites_long`` sites are enough. Returns line and
    ``first``, the smallest ``place`` that holds it.
    """
    least = F.when(F.col("length") >= long_line, min(least_sites, least_sites_long)).otherwise(least_sites)
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min("place").alias("first"),
        F.max("length").alias("length"),
    )
    candidates = spread.where(F.col("sites") >= least * (1 - MARGIN))
    near = candidates.where(F.col("sites") <= least * (1 + MARGIN))
    exact = (
        lines.join(_in_every_part(near.select("line")), ["line", "part"], "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("exact_sites"))
    )
    return (
        candidates.join(exact, "line", "left")
        .where(F.coalesce("exact_sites", "sites") >= least)
        .select("line", "first")
    )


def remove_shared_lines(
    docs: DataFrame,
    site: str = "source",
    least_sites: int = LEAST_SITES,
    long_line: int = LONG_LINE,
    least_sites_long: int = LEAST_SITES_LONG,
) -> DataFrame:
    """Cut lines found on many sites from all documents but the first that holds them.

    Lines of ``long_line`` characters go from ``least_sites_long`` sites on. Lines are
    compared without surrounding white space; blank lines stay. A null site counts as a
    site of its own. Returns the document's row as struct
    ``doc``, its remaining ``text`` (null stays null), n_lines and n_removed.
    A document may lose all its text; its row stays. Of equal rows each keeps
    its lines, as they are one document.
    """
    identity = F.xxhash64("doc_id", "text")
    trimmed = F.btrim(F.col("content"), F.lit(BLANKS))
    lines = (
        docs.select(
            F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
            "doc_id",
            identity.alias("identity"),
            F.posexplode(F.split("text", "\n")).alias("number", "content"),
        )
        .where(F.length(trimmed) > 0)
        .select(
            "site",
            F.xxhash64(trimmed).alias("line"),
            F.length(trimmed).alias("length"),
            F.struct("doc_id", "identity", "number").alias("place"),
            F.pmod("identity", F.lit(PARTS)).cast("int").alias("part"),
        )
    )
    removed = (
        lines.join(
            _in_every_part(shared_lines(lines, least_sites, long_line, least_sites_long)), ["line", "part"]
        )
        .where(F.col("place") != F.col("first"))
        .groupBy(F.col("place.identity").alias("removed_from"))
        .agg(F.collect_set("place.number").alias("removed"))
    )
    parts = F.split("doc.text", "\n")

    def remaining(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return (
        docs.select(F.struct("*").alias("doc"), identity.alias("identity"))
        .join(removed, F.col("identity") == F.col("removed_from"), "left")
        .select(
            "doc",
            F.when(F.col("removed").isNull(), F.col("doc.text"))
            .otherwise(bound(parts, remaining))
            .alias("text"),
            F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        )
    )
