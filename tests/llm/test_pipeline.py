"""The corpus pipeline on a small made-up table, on odd rows and on an empty table."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PASSAGE = "This made-up licence passage stands on every site and belongs to none of the pages."


def prose(name: str, words: int = 120) -> str:
    return " ".join(f"{name}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(words)) + "."


@pytest.fixture()
def made_up(spark, scratch):
    """Twelve clean pages on three sites with one passage in common, copies of one of them, and a page of clutter."""
    texts = {i: f"{prose('own' + chr(97 + i))}\n{PASSAGE}" for i in range(12)}
    texts |= {20: texts[3], 21: texts[3].replace("ownday", "changed"), 30: "$$$ >>> ### " * 80}
    rows = [(i, text, "en", f"site{i % 3}", len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    return scratch, texts


def assert_windows_are_whole(pieces):
    windows, copies = defaultdict(list), defaultdict(int)
    for r in pieces:
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
        copies[r["doc_id"], r["doc_tokens"]] += r["length"]
    for parts in windows.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert all(total % tokens == 0 for (_, tokens), total in copies.items())


def test_each_decision_takes_effect(spark, made_up):
    folder, texts = made_up
    docs = corpus_pipeline.documents.read(spark, folder)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.documents.staged(stage(spark, docs, folder), "stage")
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(kept) == 12 and set(range(12)) - set(kept) <= {3} and 30 not in kept
    assert sum(PASSAGE in text for text in kept.values()) <= 1
    assert all(text.startswith(texts[i].split("\n")[0]) for i, text in kept.items())

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in pieces} <= set(kept)
    assert_windows_are_whole(pieces)


def test_odd_rows_and_an_empty_table_pass_through(spark, scratch):
    assert_windows_are_whole(corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).collect())
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
