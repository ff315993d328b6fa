"""Group spelling variants: words one letter apart, each led to its most frequent form.

Two words that differ by one letter share their first half or the rest, so every
word is put in buckets by these parts and compared only within them. A bucket's
words are the bits of position sets: one set per position and letter. Reading a
word letter by letter narrows, with a few operations on whole sets, which words
agree so far without an error and which with one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_signals.llm.documents import staged

LETTERS = "A-Za-zÀ-ÿ"
MOST_COUNTED = 400_000
BLOCK_WORDS = 20_000
BATCH_ROWS = 20_000
FOUND = "word string, n bigint, n_near bigint, form_n bigint, form string"


def count_words(docs: DataFrame, least_letters: int = 5) -> DataFrame:
    """Number of occurrences ``n`` of each ``word`` in all texts, A-Z as a-z.

    Words are unbroken runs of Latin letters. A null text has none.
    """
    word = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for text in chain.from_iterable(batch["text"] for batch in batches):
            # Only A-Z change in the lower case of bytes.
            counts.update(word.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) >= MOST_COUNTED:
                yield _record([*counts.items()], "word string, n bigint")
                counts.clear()
        yield _record([*counts.items()], "word string, n bigint")

    parts = docs.select("text").mapInArrow(counted, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _record(rows: list[tuple], columns: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "bigint": pa.int64()}
    fields = [column.split() for column in columns.split(", ")]
    values = zip(*rows, strict=True) if rows else [()] * len(fields)
    arrays = [pa.array(v, type=types[kind]) for v, (_, kind) in zip(values, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


class PositionIndex:
    """Sets of words, as the bits of integers, by length and by the letter at each position."""

    def __init__(self, words: Iterable[str]) -> None:
        self.of_length: defaultdict[int, int] = defaultdict(int)
        self.letter_at: defaultdict[tuple[int, str], int] = defaultdict(int)
        self.all = 0
        for number, word in enumerate(words):
            bit = 1 << number
            self.all |= bit
            self.of_length[len(word)] |= bit
            for position, letter in enumerate(word):
                self.letter_at[position, letter] |= bit

    def near(self, word: str, differing_in_first: int | None = None) -> int:
        """The words with exactly one letter replaced, added or missing.

        ``differing_in_first`` keeps only those that differ within as many letters
        from the start.
        """
        at = self.letter_at.get
        same = self.all
        replaced = shorter = longer = same_start = 0
        for position, letter in enumerate(word):
            if position == differing_in_first:
                same_start = same
            here = at((position, letter), 0)
            replaced = replaced & here | same
            shorter = shorter & at((position - 1, letter), 0) | same
            longer = (longer | same) & at((position + 1, letter), 0)
            same &= here
        length = self.of_length.get
        found = replaced & ~same & length(len(word), 0)
        found |= shorter & length(len(word) - 1, 0) | (longer | same) & length(len(word) + 1, 0)
        return found & ~same_start


def _bucketed(words: DataFrame, least_letters: int, block_words: int) -> DataFrame:
    """Every word in the buckets of its own length and of the next shorter one.

    A pair meets in the bucket of its shorter word. Buckets of more words than a
    block holds are dealt to several blocks; each of their words is held by one
    block and looked up in all.
    """
    part = F.explode(
        F.expr("""
            flatten(transform(array(length(word), length(word) - 1), shorter -> array(
                struct(shorter, true AS by_start, left(word, shorter div 2) AS shared),
                struct(shorter, false AS by_start, right(word, shorter - shorter div 2) AS shared))))
        """)
    ).alias("part")
    keyed = words.select("word", "n", part).select("word", "n", "part.*").where(F.col("shorter") >= least_letters)
    key = ["shorter", "by_start", "shared"]
    sizes = keyed.groupBy(*key).agg(F.ceil(F.count("*") / block_words).alias("blocks")).where("blocks > 1")
    home = F.pmod(F.xxhash64("word"), F.col("blocks"))
    return (
        keyed.join(sizes, key, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        .withColumn("home", home)
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(*key, "block", (F.col("block") != F.col("home")).alias("visits"), F.col("n"), "word")
    )


def _found_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each block; its own words come first, the most frequent ahead."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)

    def found() -> Iterator[tuple]:
        for (shorter, by_start, _, _), block in groupby(rows, key=itemgetter(0, 1, 2, 3)):
            held, visitors = [], iter(())
            for row in block:
                if row[4]:
                    visitors = chain([row], block)
                    break
                held.append(row)
            index = PositionIndex(row[6] for row in held)
            # Two longer words meet in the bucket of their own length.
            of_longer = index.of_length.get(shorter + 1, 0)
            for *_, n, word in chain(held, visitors):
                near = index.near(word, None if by_start else shorter // 2)
                if len(word) > shorter:
                    near &= ~of_longer
                first = held[(near & -near).bit_length() - 1] if near else None
                yield word, n, near.bit_count(), first and first[5], first and first[6]

    results = found()
    while rows_out := list(islice(results, BATCH_ROWS)):
        yield _record(rows_out, FOUND)


def with_near_words(words: DataFrame, least_letters: int = 5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """word, n, number of near words, and the near word of largest ``n`` (``form``, ``form_n``).

    Equal counts go to the word that comes first in code-point order.
    """
    key = ["shorter", "by_start", "shared", "block"]
    blocks = (
        _bucketed(words, least_letters, block_words)
        .repartition(*key)
        .sortWithinPartitions(*key, "visits", F.desc("n"), "word")
    )
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return (
        blocks.mapInArrow(_found_in_blocks, FOUND)
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    )


def _followed(links: DataFrame) -> DataFrame:
    """Each link's last word. Every round doubles how far a link reaches."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        ahead = staged(links.join(onward, "root", "left"), "variant-links")
        if ahead.where("onward IS NOT NULL").isEmpty():
            return links
        links = ahead.select("word", F.coalesce("onward", "root").alias("root"))


def group_variants(
    docs: DataFrame, least_letters: int = 5, least_count: int = 3, times_as_frequent: int = 2
) -> DataFrame:
    """Every frequent word of the texts with its form and root.

    Words have at least ``least_letters`` letters and ``least_count`` occurrences.
    A word's ``form`` is its most frequent near word, if that is at least
    ``times_as_frequent`` as frequent as the word; following forms leads to the
    ``root``, the word itself if it has no form. Repeated rows count as often as
    they stand. An empty table and null texts give no words; only the texts are read.
    """
    words = staged(count_words(docs, least_letters).where(F.col("n") >= least_count), "words")
    near = with_near_words(words, least_letters)
    leads = F.col("form_n") >= times_as_frequent * F.col("n")
    led = staged(
        near.select("word", F.when(leads, F.col("form")).alias("form"), "n", "n_near",
                    F.when(leads, F.col("form_n")).alias("form_n")),
        "variants",
    )
    roots = _followed(led.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return led.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
