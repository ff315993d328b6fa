"""Token sequences written in training order.

Texts are encoded and laid end to end in sequences of a fixed number of ids. A
keyed Feistel network with cycle walking permutes the sequence numbers, so each
sequence computes its own slot in the training order. Slots are then split into
ranges and every range becomes one shard of fixed-size records: a reader finds
any slot by arithmetic and can resume anywhere.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_signals.llm.documents import staged
from campaign_signals.llm.shingles import mixed
from campaign_signals.llm.token_ids import ID_BYTES, read_ranks, word_ids

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 16_384
STORED_BYTES = 2
ROUNDS = 4


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``size`` - 1, evaluated for some of its numbers.

    The network permutes the next even power of two; a value outside the range
    is permuted again until it falls inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    result = numbers.astype(np.uint64)
    outside = np.arange(len(result))
    while len(outside):
        left, right = result[outside] >> half, result[outside] & low
        for turn in range(ROUNDS):
            salt = np.uint64((key * ROUNDS + turn) % 2**64)
            left, right = right, left ^ (mixed(right + mixed(np.array([salt]))) & low)
        result[outside] = (left << half) | right
        outside = outside[result[outside] >= np.uint64(size)]
    return result.astype(np.int64)


def sequences(docs: DataFrame, ranks_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents' ids laid end to end, each text closed by id 0, cut every ``length`` ids.

    One row per sequence: ``part`` and ``number`` within it, ``n_tokens`` used,
    and the ids as little-endian unsigned 16-bit integers. Only a part's last
    sequence is padded, with zeros.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    stride = length * STORED_BYTES

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, rest = word_ids(ranks.value), TaskContext.get().partitionId(), 0, b""

        def rows(records: list[bytes], used: list[int]) -> pa.RecordBatch:
            numbers = range(number, number + len(records))
            types = (pa.int32(), pa.int64(), pa.int32(), pa.binary())
            columns = ([part] * len(records), numbers, used, records)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)],
                names=["part", "number", "n_tokens", "tokens"],
            )

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                texts = batch["text"].slice(first, 500).to_pylist()
                ids = b"".join(encoder.of(text) + bytes(ID_BYTES) for text in texts)
                rest += np.frombuffer(ids, dtype="<u4").astype("<u2").tobytes()
                full = len(rest) // stride
                if full:
                    yield rows([rest[i * stride : (i + 1) * stride] for i in range(full)], [length] * full)
                    number, rest = number + full, rest[full * stride :]
        if rest:
            yield rows([rest.ljust(stride, b"\0")], [len(rest) // STORED_BYTES])

    return docs.select("text").mapInArrow(lay, "part int, number bigint, n_tokens int, tokens binary")


def with_slots(docs: DataFrame, ranks_path: str, key: int, length: int, shard_sequences: int) -> DataFrame:
    """All sequences of ``docs`` with their slot, where they were cut.

    Columns are those of :func:`in_training_order`.
    """
    cut = staged(sequences(docs, ranks_path, length), "sequences")
    per_part = cut.groupBy("part").count()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task that cut sequences.
    bases = per_part.select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    total = cut.count()

    @F.pandas_udf("long")
    def slot(number):
        import pandas as pd

        return pd.Series(permuted(number.to_numpy(), total, key))

    return (
        cut.join(F.broadcast(bases), "part")
        .select(slot(F.col("base") + F.col("number")).alias("slot"), "n_tokens", "tokens")
        .select(
            "slot",
            F.expr(f"cast(slot div {shard_sequences} as int)").alias("shard"),
            F.expr(f"cast(slot % {shard_sequences} as int)").alias("record"),
            "n_tokens",
            "tokens",
        )
    )


def in_training_order(
    docs: DataFrame,
    ranks_path: str,
    key: int,
    length: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """All sequences of ``docs`` with their slot, sorted by slot within range partitions.

    Returns slot (0 to the number of sequences, without gaps), shard, record in
    the shard, n_tokens and tokens. Null texts count as empty; an empty text is
    its closing id alone. Vocabularies must fit 16 bits.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = with_slots(docs, ranks_path, key, length, shard_sequences)
    return placed.repartitionByRange(partitions, "slot").sortWithinPartitions("slot")


def write_shards(placed: DataFrame, folder: str) -> DataFrame:
    """Write one file of fixed-size records per shard into a folder all machines share.

    Every task writes its records at their own places, so rows may come in any
    order, a shard can be the work of many tasks and a repeated task writes the
    same bytes again. Shards get their final names once all are complete.
    Returns shard, path and records.
    """
    os.makedirs(folder, exist_ok=True)
    run = uuid.uuid4().hex

    def path(shard: int) -> str:
        return os.path.join(folder, f"shard-{shard:06d}.bin")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.lexsort((batch["record"].to_numpy(), batch["shard"].to_numpy()))
            shards, records = (batch[c].to_numpy()[order] for c in ("shard", "record"))
            edges = np.unique([0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)])
            for first, end in pairwise(edges.tolist()):
                tokens = batch["tokens"].take(pa.array(order[first:end])).to_pylist()
                with open(f"{path(shards[first])}.{run}", "wb", opener=_without_emptying) as file:
                    for record, ids in zip(records[first:end].tolist(), tokens, strict=True):
                        file.seek(record * len(ids))
                        file.write(ids)
            yield pa.RecordBatch.from_arrays([batch["shard"]], names=["shard"])

    written = placed.select("shard", "record", "tokens").mapInArrow(write, "shard int").groupBy("shard").count().collect()
    for shard, _ in written:
        os.replace(f"{path(shard)}.{run}", path(shard))
    files = [(shard, path(shard), records) for shard, records in sorted(written)]
    return placed.sparkSession.createDataFrame(files, "shard int, path string, records bigint")


def _without_emptying(path: str, flags: int) -> int:
    return os.open(path, flags & ~os.O_TRUNC, 0o666)


def written_in_training_order(
    docs: DataFrame,
    ranks_path: str,
    key: int,
    folder: str,
    length: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> DataFrame:
    """Write the shards of ``docs`` into ``folder`` and return their sequences as the files hold them.

    Columns and order are those of :func:`in_training_order`.
    """
    spark = docs.sparkSession
    placed = with_slots(docs, ranks_path, key, length, shard_sequences)
    total = sum(row["records"] for row in write_shards(placed, folder).collect())
    # Files don't tell padding from closing ids. At most one sequence per task that cut them is padded.
    padded = dict(placed.where(F.col("n_tokens") < length).select("slot", "n_tokens").collect())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                slots = batch["slot"].slice(at, 1000)
                numbers = slots.to_pylist()
                found = islice(read_slots(folder, numbers[0], length, shard_sequences), len(numbers))
                yield pa.RecordBatch.from_arrays(
                    [
                        slots,
                        pa.array([n // shard_sequences for n in numbers], type=pa.int32()),
                        pa.array([n % shard_sequences for n in numbers], type=pa.int32()),
                        pa.array([padded.get(n, length) for n in numbers], type=pa.int32()),
                        pa.array([ids.tobytes() for ids in found], type=pa.binary()),
                    ],
                    names=["slot", "shard", "record", "n_tokens", "tokens"],
                )

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slots = spark.range(0, total, 1, partitions).withColumnRenamed("id", "slot")
    return slots.mapInArrow(read, "slot bigint, shard int, record int, n_tokens int, tokens binary")


def read_slots(
    folder: str,
    slot: int,
    length: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
) -> Iterator[np.ndarray]:
    """Ids of the sequences from ``slot`` on, read straight through the shards."""
    stride = length * STORED_BYTES
    shard, record = divmod(slot, shard_sequences)
    while os.path.exists(path := os.path.join(folder, f"shard-{shard:06d}.bin")):
        with open(path, "rb") as file:
            file.seek(record * stride)
            while ids := file.read(stride):
                yield np.frombuffer(ids, dtype="<u2")
        shard, record = shard + 1, 0
