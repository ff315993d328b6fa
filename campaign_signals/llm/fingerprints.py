"""Compact fingerprints of documents by one-permutation MinHash.

Every five-word shingle is hashed once. The high bits choose one of 256 bins,
and each bin keeps its smallest remainder. An empty bin borrows from the first
filled bin of its own fixed random probe order (optimal densification), so
short texts compare without bias. Four bits per bin are stored. Two unrelated
bins still agree once in sixteen times; :func:`likeness` corrects for that.

The standard error of a likeness near 0.5 is about 0.03.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_signals.llm import shingles

BINS = 256
STORED_BITS = 4
SHINGLE_WORDS = 5

_PROBES = np.array([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])
_EMPTY = np.uint64(2**64 - 1)


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> list[str]:
    """Hexadecimal fingerprints of an Arrow string array; '' for a text without words."""
    found: list[str] = []
    for block in shingles.words(texts):
        hashes, text = block.shingles(shingle_words)
        count = len(block.bounds) - 1
        least = np.full(count * BINS, _EMPTY)
        np.minimum.at(least, text * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes & np.uint64(2**56 - 1))
        dense = _densified(least.reshape(count, BINS))
        low = (shingles.mixed(dense) & np.uint64(2**STORED_BITS - 1)).astype(np.uint8)
        packed = (low[:, ::2] << 4) | low[:, 1::2]
        has_words = np.diff(block.bounds) > 0
        found += [row.tobytes().hex() if any_word else "" for row, any_word in zip(packed, has_words, strict=True)]
    return found


def _densified(least: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first filled bin of its probe order."""
    filled = least != _EMPTY
    row, column = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    dense = least.copy()
    for step in range(BINS):
        if not len(row):
            break
        source = _PROBES[column, step]
        hit = filled[row, source]
        dense[row[hit], column[hit]] = least[row[hit], source[hit]]
        row, column = row[~hit], column[~hit]
    return dense


def likeness(a: list[str], b: list[str]) -> np.ndarray:
    """Estimated Jaccard similarity, 0 to 1, of each pair of fingerprints.

    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    result = np.array([float(x == y) for x, y in zip(a, b, strict=True)])
    both = [i for i, (x, y) in enumerate(zip(a, b, strict=True)) if x and y]
    if both:
        left, right = (
            np.frombuffer(bytes.fromhex("".join(x[i] for i in both)), dtype=np.uint8).reshape(len(both), -1)
            for x in (a, b)
        )
        differ = left ^ right
        agree = ((differ >> 4 == 0).sum(axis=1) + (differ & 15 == 0).sum(axis=1)) / BINS
        chance = 2.0**-STORED_BITS
        result[both] = np.clip((agree - chance) / (1 - chance), 0, 1)
    return result


def with_fingerprint(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of one text column (null text: '')."""

    @F.pandas_udf("string")
    def of(texts):
        import pandas as pd

        return pd.Series(fingerprints(pa.array(texts, type=pa.string(), from_pandas=True)))

    return docs.withColumn(to, of(F.col(text)))


def half_replaced(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, its neighbour and a half-replaced text, to show how likeness falls.

    Documents are taken by descending ``doc_id`` (null last); after the last
    comes the first. The edited text is a document whose last half is replaced
    by as many leading characters of the next document, or all it has.

    Rows are dealt to ranges of ``doc_id``. The first document of each range
    also closes the range before it, so one shuffle of the texts brings every
    document next to its neighbour and tasks stream through their rows. Null
    texts count as empty. Repeated ``doc_id`` values are ordered by text.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Several ranges a partition, so that hashing ranges to partitions stays even.
    shares = [i / (4 * partitions) for i in range(1, 4 * partitions)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 20 * len(shares))).first()[0]
    edges = np.unique(np.array(cuts or [], dtype=np.int64))

    @F.pandas_udf("int")
    def range_of(keys):
        import pandas as pd

        return pd.Series(len(edges) - np.searchsorted(edges, keys.to_numpy(), side="left")).astype("int32")

    text = F.coalesce("text", F.lit(""))
    dealt = docs.select(
        "doc_id",
        text.alias("text"),
        F.struct(F.col("doc_id").isNotNull(), "doc_id", F.xxhash64(text)).alias("_order"),
        F.when(F.col("doc_id").isNull(), len(edges) + 1)
        .otherwise(range_of(F.coalesce("doc_id", F.lit(0))))
        .alias("_range"),
    )
    # One row a range: a small table however many documents there are.
    heads = dealt.groupBy("_range").agg(F.max("_order").alias("head")).orderBy("_range").collect()
    closing = docs.sparkSession.createDataFrame(
        [(tuple(row["head"]), heads[i - 1]["_range"]) for i, row in enumerate(heads)],
        "_head struct<known: boolean, id: bigint, hash: bigint>, _closes int",
    )
    own = F.struct(F.col("_range"), F.lit(False).alias("_closing"))
    closer = F.struct(F.col("_closes").alias("_range"), F.lit(True).alias("_closing"))
    rows = (
        dealt.join(F.broadcast(closing), F.col("_order").eqNullSafe(F.col("_head")), "left")
        .select("doc_id", "text", "_order", F.inline(F.when(F.col("_closes").isNull(), F.array(own)).otherwise(F.array(own, closer))))
        .repartition(partitions, "_range")
        .sortWithinPartitions("_range", "_closing", F.desc("_order"))
        .select("doc_id", "text", "_range", "_closing")
    )
    return rows.mapInArrow(
        _compared,
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting = None
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            rows = batch.slice(first, 1000).to_pydict()
            block = list(zip(rows["doc_id"], rows["text"], rows["_range"], rows["_closing"], strict=True))
            block = [waiting, *block] if waiting else block
            waiting = block[-1]
            pairs = [(a, b) for a, b in zip(block, block[1:]) if not a[3]]
            if pairs:
                yield _report(pairs)


def _report(pairs: list) -> pa.RecordBatch:
    texts = [a[1] for a, _ in pairs]
    nexts = [b[1] for _, b in pairs]
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, nexts, strict=True)]
    # Consecutive pairs share a document, so each text is hashed once but for breaks between ranges.
    chained = {id(t): t for t in (*texts, *nexts)}
    known = dict(zip(chained, fingerprints(pa.array(list(chained.values()), type=pa.string())), strict=True))
    own, following = [known[id(t)] for t in texts], [known[id(t)] for t in nexts]
    changed = fingerprints(pa.array(edited, type=pa.string()))
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([a[0] for a, _ in pairs], type=pa.int64()),
            "n_chars": pa.array([len(t) for t in texts], type=pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": own,
            "edited_fingerprint": changed,
            "near_edited": likeness(own, changed),
            "near_next": likeness(own, following),
        }
    )
