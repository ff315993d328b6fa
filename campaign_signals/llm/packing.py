"""Packing documents into fixed token windows by minimum bin slack.

A document is cut into full windows and one remainder. Only the number of
remainders of each length matters for the plan, at most one count per length,
so the search runs on that small histogram: a bitset of reachable sums finds
the multiset of lengths that comes closest to filling a window, and it is used
as often as the counts allow. Every piece then finds its place from its length
and its rank among the pieces of that length, without gathering pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_signals.llm.documents import staged
from campaign_signals.llm.token_ids import ID_BYTES, read_ranks, word_ids

WINDOW_TOKENS = 1024
END_ID = 0

_PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part int, rank_in_part bigint"
)


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum comes closest to ``room`` without passing it.

    ``counts`` says how many of each length there are; the most plentiful are
    tried first, so that a multiset can be used often. A multiplicity is split
    into powers of two, which keeps the number of bitset steps small.
    """
    reachable, steps = 1, []
    limit = (1 << (room + 1)) - 1
    for length in sorted(counts, key=lambda x: (-counts[x], -x)):
        left, share = min(counts[length], room // length), 1
        while left > 0:
            copies = min(share, left)
            steps.append((length, copies, reachable))
            reachable |= (reachable << (length * copies)) & limit
            left, share = left - copies, share * 2
        if reachable >> room:
            break
    total = reachable.bit_length() - 1
    chosen: Counter[int] = Counter()
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return dict(chosen)


def plan_windows(counts: dict[int, int], window: int = WINDOW_TOKENS) -> list[tuple[dict[int, int], int]]:
    """Fillings (copies per length) and how many windows use each, longest pieces first."""
    left = {length: n for length, n in counts.items() if n}
    plan = []
    while left:
        longest = max(left)
        rest = {length: n - (length == longest) for length, n in left.items()}
        filling = Counter(closest_fill({x: n for x, n in rest.items() if n}, window - longest))
        filling[longest] += 1
        times = min(left[length] // copies for length, copies in filling.items())
        plan.append((dict(filling), times))
        for length, copies in filling.items():
            left[length] -= copies * times
            if not left[length]:
                del left[length]
    return plan


def pieces(docs: DataFrame, ranks_path: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """Each document's token ids, closed by id 0, cut into windows and a remainder.

    One row per piece with the checksum of its ids. ``rank_in_part`` numbers
    the pieces of one length within a task, ``part``.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_ids(ranks.value), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.of(text.as_py()) + END_ID.to_bytes(ID_BYTES, "little")
                tokens = len(ids) // ID_BYTES
                for start in range(0, tokens, window):
                    piece = ids[start * ID_BYTES : (start + window) * ID_BYTES]
                    length = len(piece) // ID_BYTES
                    rows.append((doc_id, start, length, zlib.crc32(piece), tokens, part, seen[length]))
                    seen[length] += 1
            if rows:
                columns = [pa.array(c, type=pa.int64()) for c in zip(*rows, strict=True)]
                columns[5] = columns[5].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in _PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def pack(docs: DataFrame, ranks_path: str, window: int = WINDOW_TOKENS) -> DataFrame:
    """Place every piece of every document in a window of at most ``window`` tokens.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset. A null or empty text is its closing id alone. Repeated rows are
    packed each time they occur; other columns are ignored.
    """
    cut = staged(pieces(docs, ranks_path, window), "pieces")
    per_part = cut.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    # At most one row per length up to the window.
    counts = {row["length"]: row["n"] for row in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    place = _placer(plan_windows(counts, window))
    return (
        cut.join(bases, ["length", "part"])
        .withColumn("_place", place("length", F.col("base") + F.col("rank_in_part")))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "_place.sequence_id", "_place.offset")
    )


def _placer(plan: list[tuple[dict[int, int], int]]):
    """A function of (length, rank among that length) giving sequence and offset.

    The plan's fillings take consecutive ranks of each length they use.
    """
    used: Counter[int] = Counter()
    spans, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length, copies in sorted(filling.items(), reverse=True):
            spans.append((length, used[length], copies, sequence, offset))
            used[length] += copies * times
            offset += length * copies
        sequence += times
    spans.sort()
    lengths, firsts, copies, sequences, offsets = np.array(spans or [(0, 0, 1, 0, 0)], dtype=np.int64).T
    keys = (lengths << 48) + firsts

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
        step = rank - firsts[at]
        return pd.DataFrame(
            {
                "sequence_id": sequences[at] + step // copies[at],
                "offset": offsets[at] + step % copies[at] * length,
            }
        )

    return place
