"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Two sets that are similar enough must share a shingle among the first few of
each, in any order that is the same for all documents. The join uses several
such orders. The one that puts shingles with a rare word first brings candidates
together, as common passages seldom count in it. By hash upward and by hash
downward, a similar pair must then share most of its first shingles, not just
one. Only pairs that pass every order are verified on their whole sets.

Documents with equal sets are one document to the join. Links are found in two
steps: first each candidate is held against one document per shingle, which
joins up most groups of near copies. Then only pairs from different groups are
compared, so a group of n near copies never needs n * n comparisons. Documents that
only share a passage rarely come together, as their sizes must be close and the
passage must stand early enough in both orders.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_signals.llm import shingles
from campaign_signals.llm.components import components
from campaign_signals.llm.documents import staged

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
RATING_BITS = 18
MEMBER_BITS = 24


def word_ratings(docs: DataFrame, fold_case: bool = False) -> np.ndarray:
    """How common words are: the binary logarithm of their count, by the hash's low bits.

    All texts are counted. The table has 262,144 entries whatever the corpus.
    """
    entries = 1 << RATING_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(entries, dtype=np.int64)
        for batch in batches:
            for block in shingles.words(batch["text"], fold_case):
                low = (block.hashes & np.uint64(entries - 1)).astype(np.int64)
                counts += np.bincount(low, minlength=entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"entry": pa.array(used), "n": pa.array(counts[used])})

    found = docs.select("text").mapInArrow(count, "entry bigint, n bigint").groupBy("entry").agg(F.sum("n").alias("n"))
    table = found.toPandas()
    ratings = np.zeros(entries, dtype=np.uint8)
    ratings[table["entry"]] = np.log2(table["n"].to_numpy(dtype=float)).astype(np.uint8) + 1
    return ratings


class ShingleSets:
    """Distinct shingles of one block of texts, with their first ones in each order."""

    def __init__(self, block: shingles.Words, size: int, least_percent: int, ratings: np.ndarray) -> None:
        hashes, text, rating = block.rated_shingles(size, ratings)
        order = np.lexsort((hashes, text))
        hashes, text, rating = hashes[order], text[order], rating[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        self.hashes, self.text, self.rating = hashes[new], text[new], rating[new]
        self.counts = np.bincount(self.text, minlength=len(block.bounds) - 1)
        self.ends = np.cumsum(self.counts)
        self.n_first = np.where(self.counts > 0, self.counts + least_percent * self.counts // -100 + 1, 0)

    def rarest(self) -> list[np.ndarray]:
        """Each text's first shingles when those with a rare word come first."""
        key = (self.rating.astype(np.uint64) << np.uint64(56)) | (self.hashes >> np.uint64(8))
        sort = np.lexsort((key, self.text))
        ranked, starts = self.hashes[sort], self.ends - self.counts
        return [ranked[s : s + n] for s, n in zip(starts, self.n_first, strict=True)]

    def outermost(self) -> list[bytes]:
        """Each text's first shingles by hash upward, then by hash downward.

        Two bytes a shingle are enough: a chance match only lets a pair through
        to the full comparison.
        """
        low, starts = self.hashes.astype(np.uint16), self.ends - self.counts
        lengths = np.minimum(self.counts, self.n_first + self.n_first // 2)
        return [
            low[s : s + n].tobytes() + low[e - n : e][::-1].tobytes()
            for s, e, n in zip(starts, self.ends, lengths, strict=True)
        ]

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Two sums over each set that tell different sets apart."""
        sums = []
        for salt in (11, 12):
            running = np.concatenate([[np.uint64(0)], np.cumsum(shingles.mixed(self.hashes ^ np.uint64(salt)))])
            sums.append((running[self.ends] - running[self.ends - self.counts]).view(np.int64))
        return sums[0], sums[1]


def _sets(batch: pa.RecordBatch, size: int, least_percent: int, fold_case: bool, ratings: np.ndarray):
    for block in shingles.words(batch["text"], fold_case):
        sets = ShingleSets(block, size, least_percent, ratings)
        yield batch["doc_id"].slice(block.first, len(sets.counts)), sets


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    least_percent: int = LEAST_PERCENT,
    fold_case: bool = False,
) -> DataFrame:
    """Group documents linked, directly or through others, by similar shingle sets.

    Two documents link when their sets' intersection is at least
    ``least_percent`` of their union. Returns doc_id, n_shingles and
    component_id, the smallest doc_id of the group, for every row. A text
    without words, or a null one, has an empty set and links with nothing.
    Rows that share a doc_id link as one document; a null doc_id keeps its row
    and takes the group of documents with an equal set, if any.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    shared = spark.sparkContext.broadcast(word_ratings(docs, fold_case))
    options = (shingle_words, least_percent, fold_case)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sets in _sets(batch, *options, shared.value):
                first = sets.rarest()
                ends = np.cumsum([0, *map(len, first)])
                values = pa.array(np.concatenate([*first, np.zeros(0, np.uint64)]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids, pa.array(sets.counts), *map(pa.array, sets.digests()),
                        pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), values),
                        pa.array(sets.outermost(), type=pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "first", "outer"],
                )

    described = staged(
        docs.mapInArrow(
            describe,
            "doc_id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, first array<bigint>, outer binary",
        ),
        "shingle-sets",
    )
    same = ["digest_a", "digest_b"]
    filled = described.where("n_shingles > 0")
    classes = staged(filled.groupBy(*same).agg(F.min("doc_id").alias("model")), "equal-sets")
    chosen = filled.join(classes.select(*same, F.col("model").alias("doc_id")), [*same, "doc_id"], "left_semi")
    postings = staged(_shared_postings(chosen, least_percent), "postings")

    def verified(pairs: DataFrame) -> DataFrame:
        return _similar(docs, _alike_in_every_order(pairs, described, least_percent), options, shared)

    tried = staged(postings.select(F.col("pivot").alias("a"), F.col("model").alias("b")).where("a < b").distinct(), "pairs")
    links = staged(verified(tried), "links")
    groups = components(links)
    grouped = postings.join(groups, F.col("model") == F.col("id"), "left").select(
        "shingle", "model", "size", "band", "place", F.coalesce("component", "model").alias("group")
    )
    split = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_postings = staged(grouped.join(split.select("shingle"), "shingle"), "open-postings")
    a, b = (
        open_postings.select("shingle", "band", *[F.col(c).alias(f"{c}_{x}") for c in ("model", "group", "size", "place")])
        for x in "ab"
    )
    nearby = b.withColumn("band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)))
    # What comes before the first shared shingle is not shared, so it must fit into the spare part of either set.
    overlap = F.expr(f"({least_percent} * (size_a + size_b) + {99 + least_percent}) div {100 + least_percent}")
    rest = (
        a.join(nearby, ["shingle", "band"])
        .where("model_a < model_b and group_a <> group_b")
        .where((F.col("place_a") <= F.col("size_a") - overlap) & (F.col("place_b") <= F.col("size_b") - overlap))
        .select(F.col("model_a").alias("a"), F.col("model_b").alias("b"))
        .distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    groups = components(links.unionByName(verified(staged(rest, "pairs"))))
    members = classes.join(groups, F.col("model") == F.col("id"), "left").select(
        *[F.col(c).alias(f"of_{c}") for c in same], F.coalesce("component", "model").alias("component")
    )
    return described.join(
        members, F.expr("n_shingles > 0 and digest_a = of_digest_a and digest_b = of_digest_b"), "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _shared_postings(sets: DataFrame, least_percent: int) -> DataFrame:
    """Where the first shingles stand that several sets have, with the smallest doc_id of each size band as pivot.

    Most shingles occur once, so they are moved a single time and dropped there.
    """
    # Similar sets lie at most one of these size bands apart. The width leaves room for rounding.
    width = 1.001 * math.log(100 / least_percent) or 1.0
    band = F.floor(F.log(F.col("size").cast("double")) / width)
    postings = sets.select(
        F.col("doc_id").alias("model"), F.col("n_shingles").alias("size"), F.posexplode("first").alias("place", "shingle")
    )
    return (
        postings.withColumn("n", F.count("*").over(Window.partitionBy("shingle")))
        .where("n > 1")
        .select("shingle", band.alias("band"), "model", "size", "place")
        .withColumn("pivot", F.min("model").over(Window.partitionBy("shingle", "band")))
    )


def _joined(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs (a, b) with the values of both documents, from (id, value)."""
    of_a, of_b = (values.select(F.col("id").alias(f"id_{x}"), F.col("value").alias(f"value_{x}")) for x in "ab")
    return pairs.join(of_b, F.col("b") == F.col("id_b")).join(of_a, F.col("a") == F.col("id_a"))


def _alike_in_every_order(pairs: DataFrame, described: DataFrame, least_percent: int) -> DataFrame:
    """The pairs that can still be similar by their first shingles upward and downward.

    With the overlap that similar sets of these sizes need, at most ``spare_x``
    shingles of x are not in y. So among the first k of x, all but that many are
    in y, and there they lie among the first k + ``spare_y``.
    """

    @F.pandas_udf("boolean")
    def possible(size_a, size_b, outer_a, outer_b):
        import pandas as pd

        def passes(m: int, n: int, x: bytes, y: bytes) -> bool:
            overlap = -(-least_percent * (m + n) // (100 + least_percent))
            spare_x, spare_y = m - overlap, n - overlap
            if spare_x < 0 or spare_y < 0:
                return False
            x, y = (np.frombuffer(v, dtype=np.uint16).reshape(2, -1) for v in (x, y))
            k = min(x.shape[1], y.shape[1] - spare_y)
            return k <= spare_x or all(
                np.isin(x[i, :k], y[i, : k + spare_y]).sum() >= k - spare_x for i in range(2)
            )

        return pd.Series([passes(*row) for row in zip(size_a, size_b, outer_a, outer_b, strict=True)], dtype=bool)

    values = described.select(F.col("doc_id").alias("id"), F.struct("n_shingles", "outer").alias("value"))
    columns = [F.col(f"value_{x}.{name}") for name in ("n_shingles", "outer") for x in "ab"]
    return staged(_joined(pairs, values).where(possible(*columns)).select("a", "b").distinct(), "candidates")


def _similar(docs: DataFrame, pairs: DataFrame, options: tuple[int, int, bool], ratings) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough.

    Only documents that occur in a pair are read into sets again. What the
    test for them lets through besides is dropped by the joins.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    size, least_percent, fold_case = options

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sets in _sets(batch, size, least_percent, fold_case, ratings.value):
                ends = pa.array(np.append(0, sets.ends), type=pa.int32())
                members = pa.ListArray.from_arrays(ends, pa.array(sets.hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([ids, members], names=["id", "value"])

    sets = docs.where(_listed(ids)(F.col("doc_id"))).mapInArrow(gather, "id bigint, value array<bigint>").join(ids, "id", "left_semi")
    # Of two sets, the union is what both hold together less the intersection.
    similar = F.expr(
        f"{100 + least_percent}L * size(array_intersect(value_a, value_b)) >= {least_percent}L * (size(value_a) + size(value_b))"
    )
    return _joined(pairs, staged(sets, "candidate-sets")).where(similar).select("a", "b").distinct()


_NO_BITS = bytes(4096)


def _listed(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that every id of the table (id) passes, and few others: a bitmap of fixed size."""

    def place(value: Column) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(value), F.lit(1 << MEMBER_BITS))
        return F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)

    page, position = place(F.col("id"))
    pages = ids.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(position).alias("bits"))
    bitmap = {row["page"]: bytes(row["bits"]) for row in pages.collect()}
    wanted = ids.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def found(page, position):
        import pandas as pd

        bits = [bool(wanted.value.get(p, _NO_BITS)[i >> 3] >> (i & 7) & 1) for p, i in zip(page, position, strict=True)]
        return pd.Series(bits, dtype=bool)

    return lambda value: found(*place(value))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Documents without words or without a doc_id all stay, repeated rows once.
    Only texts that may have to go are moved; the others stay where they are read.
    """
    stays = F.bool_or(F.expr("doc_id <=> component_id")).alias("stays")
    ids = near_duplicates(docs, **options).groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n"), stays)
    doubtful = staged(ids.where("n > 1 or not stays"), "doubtful-ids")
    own_id = F.col("doc_id").cast("bigint")
    in_doubt = _listed(doubtful)(own_id)
    # Keys in a struct match even if null, and rows dealt by them need not move again to drop repeated ones.
    gone = doubtful.where("not stays").select(F.struct(F.col("id").alias("doc_id")).alias("_key"))
    keyed = docs.where(in_doubt).withColumn("_key", F.struct(own_id.alias("doc_id")))
    checked = keyed.join(gone, "_key", "left_anti").dropDuplicates(["_key", "text"]).select(*docs.columns)
    return docs.where(~in_doubt).unionByName(checked)
