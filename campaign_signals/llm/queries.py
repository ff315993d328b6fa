"""Named jobs over a folder of tables: each applies one operator to all documents."""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_signals.llm import (
    collocations,
    fingerprints,
    hilbert_shards,
    line_dedup,
    line_quality,
    packing,
    personal_data,
    piece_counts,
    shingle_join,
    source_mix,
    token_transducer,
    training_order,
)
from campaign_signals.llm.documents import read
from campaign_signals.session import shared_dir

SHARDS = 8
ORDER_KEY = 20240607


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def local_path(uri: str) -> str:
    """The mounted path of a ``file:`` URI; fixed-size records need files that can be written at any place."""
    parts = urlsplit(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"shards need a mounted folder, not {uri}")
    return unquote(parts.path)


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that many sources share."""
    found = line_dedup.remove_shared_lines(read(spark, folder))
    return found.select("doc.doc_id", "text", "n_lines", "n_removed")


def curve_ordered_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, in order of a Hilbert curve through its metadata."""
    shards = hilbert_shards.assign_shards(read(spark, folder), SHARDS)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index",
    )


def training_ordered_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids in sequences of fixed length, in a shuffled training order.

    The sequences are read from the shards that this job writes into a new
    ``training-shards-*`` folder beside the session's checkpoints, where they stay.
    """
    shards = f"{local_path(shared_dir(spark))}/training-shards-{uuid.uuid4().hex}"
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return training_order.written_in_training_order(read(spark, folder), ranks, ORDER_KEY, shards)


def weighted_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of sources takes from each document."""
    mixed = source_mix.mix(read(spark, folder))
    return mixed.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def longest_match_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length in greedy longest-match word pieces."""
    return piece_counts.with_piece_count(read(spark, folder), tokenizer_file("word_bpe_49k.json"))


def line_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the line-first quality verdict of every document."""
    return line_quality.measured(read(spark, folder)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 90 percent, ignoring ASCII case."""
    return shingle_join.near_duplicates(read(spark, folder), shingle_words=3, least_percent=90, fold_case=True)


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in windows of 1024 tokens."""
    return packing.pack(read(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Plain and disguised personal data in every document."""
    return personal_data.find_personal_data(read(spark, folder))


def compared_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, with their likeness."""
    return fingerprints.half_replaced(read(spark, folder))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of token ids, with digests of the ids and of the text they decode to."""
    return token_transducer.round_trips(read(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"))


def best_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best-scoring phrases of each language over all documents."""
    return collocations.best_phrases(read(spark, folder))
