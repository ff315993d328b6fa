"""Phrases whose words keep company: the best-scoring word pairs and triples per language.

Phrases grow from frequent words to pairs to triples. A phrase is never more
frequent than its parts, so the counts of a pair bound the score of every triple
that begins or ends with it. The search opens the best pairs of each language
first and counts only triples that could reach the worst score opened so far, or
that could displace a pair above it. It goes further down only for languages in
which too few phrases are left above that score.

Which phrases to count travels to the tasks as bit sets of fixed size. A chance
match in them costs a needless count, never a wrong result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_signals.llm.documents import staged

UNKNOWN_LANGUAGE = "und"
SCORE_UNIT = 1_000_000
PIECE_END = re.compile(r"[.,;:!?\n-\r]+")
NOTHING, BREAK = 0, 1
MOST_HELD_WORDS = 2_000_000
BIT_SET_SLOTS = 2**25
BITMAP_BYTES = 4096  # of one bitmap that Spark builds
FIRST_WORD_FACTOR = 998_244_353

Opened = Callable[[list[np.ndarray]], np.ndarray]


class LanguageText(dict):
    """Texts of one language as word numbers; numbers below 2 are not words."""

    def __init__(self) -> None:
        super().__init__({"": NOTHING, "\n": BREAK})
        self.texts: list[np.ndarray] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number

    def add(self, text: str) -> int:
        """Read a text, A-Z as a-z, and return its number of words."""
        lowered = PIECE_END.sub(" \n ", text.encode().lower().decode()) + " \n"
        words = lowered.replace("\t", " ").split(" ")
        numbers = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        self.texts.append(numbers[numbers != NOTHING])
        return len(self.texts[-1])

    def counts(self, lang: str, size: int, opened: Opened | None) -> pa.RecordBatch:
        """Phrases of ``size`` words within pieces, with their number of occurrences."""
        text = np.concatenate(self.texts)
        windows = [text[i : len(text) - size + 1 + i] for i in range(size)]
        kept = reduce(np.logical_and, [window > BREAK for window in windows])
        windows = [window[kept] for window in windows]
        if opened:
            codes = np.fromiter((word_code(lang, word) for word in self), dtype=np.int64, count=len(self))
            kept = opened([codes[window] for window in windows])
            windows = [window[kept] for window in windows]
        key = windows[0]
        for window in windows[1:]:
            key = key << 32 | window
            if window is not windows[-1]:
                key = np.unique(key, return_inverse=True)[1]
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        words = pa.array(self)
        phrases = pc.binary_join_element_wise(*[words.take(pa.array(window[first])) for window in windows], " ")
        langs = pa.repeat(pa.scalar(lang), len(n))
        return pa.RecordBatch.from_arrays([langs, phrases, pa.array(n, type=pa.int64())], names=["lang", "phrase", "n"])


def word_code(lang: str, word: str) -> int:
    return zlib.crc32(f"{lang} {word}".encode())


def _word_code(word: Column) -> Column:
    return F.crc32(F.concat_ws(" ", "lang", word).cast("binary"))


def pair_code(first, second):
    """A pair's code from its words' codes, for arrays and for columns."""
    return first % BIT_SET_SLOTS * FIRST_WORD_FACTOR + second


class BitSet:
    """Codes of some phrases, modulo a fixed number of slots."""

    def __init__(self, phrases: DataFrame, code: Column) -> None:
        slot = (code % BIT_SET_SLOTS + 1).alias("slot")
        bitmaps = (
            phrases.select(slot)
            .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        )
        self.bits = np.zeros((BIT_SET_SLOTS // 8 // BITMAP_BYTES, BITMAP_BYTES), dtype=np.uint8)
        for bucket, bits in bitmaps.collect():
            self.bits[bucket - 1] = np.frombuffer(bits, dtype=np.uint8)
        self.bits = self.bits.reshape(-1)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        slots = codes % BIT_SET_SLOTS
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def count_phrases(docs: DataFrame, size: int, opened: Opened | None = None) -> DataFrame:
    """lang, phrase and number of occurrences ``n`` of phrases of ``size`` words.

    ``opened`` tells from the words' codes which phrases to count.
    """
    chosen = docs.sparkSession.sparkContext.broadcast(opened)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, LanguageText] = {}
        n_words = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                n_words += held.setdefault(lang, LanguageText()).add(text.as_py() or "")
                if n_words >= MOST_HELD_WORDS:
                    for language, texts in held.items():
                        yield texts.counts(language, size, chosen.value)
                    held, n_words = {}, 0
        for language, texts in held.items():
            yield texts.counts(language, size, chosen.value)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    parts = texts.mapInArrow(counted, "lang string, phrase string, n bigint")
    return parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _scored(phrases: DataFrame, size: int, parts: DataFrame) -> DataFrame:
    """lang, phrase, a, and l, r and score of the cut that scores lowest.

    A cut scores a * a / (l * r) millionths, rounded down: the phrase's count
    squared over the counts of both its parts. ``parts`` holds those counts.
    """
    cuts = []
    scored = phrases.withColumnRenamed("n", "a")
    for k in range(1, size):
        begin = F.substring_index("phrase", " ", k)
        rest = F.substring_index("phrase", " ", k - size)
        for part, name in ((begin, f"l{k}"), (rest, f"r{k}")):
            count = parts.select("lang", F.col("phrase").alias("part"), F.col("n").alias(name))
            scored = scored.withColumn("part", part).join(count, ["lang", "part"]).drop("part")
        score = F.expr(f"""
            CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0)) * {SCORE_UNIT}
            div (CAST(l{k} AS DECIMAL(15, 0)) * CAST(r{k} AS DECIMAL(15, 0)))
        """)
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    lowest = F.array_min(F.array(*cuts)).alias("cut")
    return scored.select("lang", "phrase", "a", lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _score_at(pairs: DataFrame, place: int) -> DataFrame:
    """Each language's score at a place of its ranking; 0 where it has fewer pairs."""
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"))
    best = pairs.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= place)
    return best.groupBy("lang").agg(
        F.when(F.count("*") == place, F.min("score")).otherwise(0).alias("least")
    )


class OpenTriples:
    """Triples that may score high themselves, or that hold a high-scoring pair."""

    def __init__(self, pairs: DataFrame) -> None:
        code = pair_code(
            _word_code(F.substring_index("phrase", " ", 1)), _word_code(F.substring_index("phrase", " ", -1))
        )
        # A triple is at most as frequent as its pairs, so these ratios bound its score.
        self.starts = BitSet(pairs.where(F.col("a") * SCORE_UNIT >= F.col("least") * F.col("l")), code)
        self.ends = BitSet(pairs.where(F.col("a") * SCORE_UNIT >= F.col("least") * F.col("r")), code)
        self.high = BitSet(pairs.where("score >= least"), code)

    def __call__(self, codes: list[np.ndarray]) -> np.ndarray:
        first, second = pair_code(codes[0], codes[1]), pair_code(codes[1], codes[2])
        return self.starts.holds(first) & self.ends.holds(second) | self.high.holds(first) | self.high.holds(second)


class FrequentWords:
    """Pairs of words that are frequent enough themselves."""

    def __init__(self, words: DataFrame) -> None:
        self.words = BitSet(words, _word_code(F.col("phrase")))

    def __call__(self, codes: list[np.ndarray]) -> np.ndarray:
        return self.words.holds(codes[0]) & self.words.holds(codes[1])


def best_phrases(docs: DataFrame, most: int = 2000, least_count: int = 10, displacing_percent: int = 50) -> DataFrame:
    """Each language's ``most`` best phrases of two or three words: lang, rank, phrase, a, l, r, n, score.

    Words are parted by blanks, A-Z counts as a-z, and phrases do not cross
    punctuation or line ends. A phrase occurs ``a`` times, at least
    ``least_count``; ``l`` and ``r`` count the parts of its weakest cut and ``n``
    the language's words. A pair gives way to a triple around it that has at
    least ``displacing_percent`` of its occurrences. Equal scores rank by ``a``,
    then by phrase in byte order.

    Documents without a language count as ``und``. Null and empty texts hold no
    phrases, repeated rows count again, and an empty table gives no rows. Columns
    other than ``lang`` and ``text`` are not read.
    """
    all_words = staged(count_phrases(docs, 1), "words")
    words = all_words.where(F.col("n") >= least_count)
    counted = count_phrases(docs, 2, FrequentWords(words)).where(F.col("n") >= least_count)
    counts = staged(counted, "pair-counts")
    pairs = staged(_scored(counts, 2, words), "pairs")
    parts = words.unionByName(counts)

    settled, unsettled, place = [], pairs, 2 * most
    while not unsettled.isEmpty():
        opened = staged(unsettled.join(_score_at(unsettled, place), "lang"), "opened-pairs")
        triple_counts = count_phrases(docs, 3, OpenTriples(opened)).where(F.col("n") >= least_count)
        triples = staged(_scored(triple_counts, 3, parts), "triples")
        around = (
            triples.select("lang", "a", F.explode(F.array(
                F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        )
        least = opened.select("lang", "least").distinct()
        remaining = opened.where("score >= least").join(around, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (100 * F.col("longer") < displacing_percent * F.col("a"))
        )
        columns = ["lang", "phrase", "a", "l", "r", "score", "least"]
        above = staged(
            remaining.select(columns).unionByName(triples.join(least, "lang").where("score >= least").select(columns)),
            "phrases",
        )
        enough = above.groupBy("lang").agg(F.count("*").alias("found"))
        done = staged(
            least.join(enough, "lang", "left").where((F.col("least") == 0) | (F.col("found") >= most)).select("lang"),
            "settled-languages",
        )
        settled.append(above.drop("least").join(done, "lang", "left_semi"))
        unsettled = unsettled.join(done, "lang", "left_anti")
        place *= 8

    phrases = reduce(DataFrame.unionByName, settled, pairs.where("false"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (
        phrases.withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= most)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
