"""Source mixing, curve-ordered shards and training order."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from campaign_signals.llm import hilbert_shards, queries, source_mix, training_order
from campaign_signals.session import shared_dir


def fair_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share by weight again and again, fixing each source that reaches its limit."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in fixed]
        left, parts = total - sum(fixed.values()), sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / parts > most * sizes[s]]
        if not over:
            return fixed | {s: left * weight[s] / parts for s in free}
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize(
    "sizes", [{"a": 10, "b": 1000, "c": 500, None: 40}, {"a": 1, "b": 1, "c": 1000}, {"a": 7}, {"a": 0, "b": 0}]
)
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {r["source"]: r["target"] for r in source_mix.source_targets(table).collect()}
    assert found == pytest.approx(fair_targets(sizes))


def test_mix_comes_near_every_target_and_repeats(spark, small_dir):
    rows = queries.weighted_source_mix(spark, small_dir).collect()
    again = queries.weighted_source_mix(spark, small_dir).collect()
    assert sorted(rows) == sorted(again)
    taken, sizes, largest, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    texts = {r["doc_id"]: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in rows:
        source = texts[r["doc_id"]]["source"]
        assert r["size"] == len(texts[r["doc_id"]]["text"].split())
        assert 0 <= r["taken"] <= 3 * r["size"] and r["taken"] % max(r["size"], 1) == 0
        taken[source] += r["taken"]
        sizes[source] += r["size"]
        largest[source] = max(largest[source], r["size"])
        target[source] = r["target"]
    assert target == pytest.approx(fair_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 0.5 * largest[s] for s in target)
    assert sum(taken.values()) == pytest.approx(sum(sizes.values()), rel=0.1)


def test_mix_takes_odd_rows_and_keeps_their_columns(odd_documents, no_documents):
    assert source_mix.mix(no_documents).count() == 0
    assert source_mix.mix(odd_documents).count() == 10
    mixed = source_mix.mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert {r["doc_id"] for r in mixed.collect()} <= set(range(4, 10))


@pytest.mark.parametrize("dimensions", [2, 3])
def test_curve_visits_every_cell_by_single_steps(dimensions):
    cells = np.stack([x.ravel() for x in np.meshgrid(*[np.arange(8)] * dimensions)])
    index = hilbert_shards.curve_index(list(cells), bits=3)
    assert sorted(index) == list(range(8**dimensions))
    path = cells[:, np.argsort(index)]
    assert (np.abs(np.diff(path)).sum(axis=0) == 1).all()


def test_shards_are_even_gapless_and_narrow(spark, data_dir):
    rows = queries.curve_ordered_shards(spark, data_dir).toPandas()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").toPandas().set_index("doc_id")
    assert len(rows) == len(docs) and rows["doc_id"].is_unique
    counts = rows.groupby("shard")["slot"].agg(["count", "min", "max"])
    assert counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all()
    assert rows["size"].sum() == sum(len(t.encode()) + 1 for t in docs["text"])
    languages = rows.groupby("shard")["doc_id"].agg(lambda ids: docs["lang"][ids].nunique())
    assert languages.mean() < docs["lang"].nunique()


def test_shards_take_odd_rows(odd_documents, no_documents):
    assert hilbert_shards.assign_shards(no_documents, 8).count() == 0
    rows = hilbert_shards.assign_shards(odd_documents, 3).collect()
    assert sorted(r["slot"] for r in rows if r["shard"] == 0) == [0, 1, 2, 3]
    assert {r["size"] for r in rows if r["doc_id"] == 1} == {1}


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000, 4097])
def test_permutation_is_one_to_one(size):
    slots = training_order.permuted(np.arange(size), size, key=9)
    assert sorted(slots) == list(range(size))
    if size > 10:
        assert not np.array_equal(slots, training_order.permuted(np.arange(size), size, key=10))


def test_shard_files_hold_every_token_once_and_resume(spark, small_dir, ranks_path, scratch):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").repartition(3)
    ordered = training_order.in_training_order(docs, ranks_path, key=3, length=128, shard_sequences=50)
    files = training_order.write_shards(ordered, scratch).collect()
    read = list(training_order.read_slots(scratch, 0, 128, 50))
    assert sum(f["records"] for f in files) == len(read)
    resumed = next(training_order.read_slots(scratch, 73, 128, 50))
    assert np.array_equal(resumed, read[73])

    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    texts = [r["text"] for r in docs.collect()]
    expected = np.bincount(np.concatenate([[*tokenizer.encode(t).ids, 0] for t in texts]), minlength=50_257)
    found = np.bincount(np.concatenate(read), minlength=50_257)
    padding = found[0] - expected[0]
    assert 0 <= padding < 3 * 128
    assert np.array_equal(found[1:], expected[1:])


def test_training_order_is_written_to_shards_and_read_from_them(spark, small_dir, ranks_path):
    def shards() -> set:
        return set(Path(queries.local_path(shared_dir(spark))).glob("training-shards-*/*"))

    earlier = shards()
    rows = queries.training_ordered_sequences(spark, small_dir).collect()
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    (file,) = shards() - earlier
    assert file.name == "shard-000000.bin" and file.read_bytes() == b"".join(r["tokens"] for r in rows)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert rows == sorted(training_order.in_training_order(docs, ranks_path, queries.ORDER_KEY).collect())


def test_written_order_spans_shards_and_takes_odd_rows(odd_documents, no_documents, ranks_path, scratch):
    for name, docs in {"odd": odd_documents, "none": no_documents}.items():
        options = {"length": 64, "shard_sequences": 100}
        rows = training_order.written_in_training_order(docs, ranks_path, 1, f"{scratch}/{name}", **options).collect()
        assert rows == sorted(training_order.in_training_order(docs, ranks_path, 1, **options).collect())


def test_sequences_are_written_from_where_they_are_cut(spark, small_dir, ranks_path, scratch, monkeypatch, capsys):
    write, plans = training_order.write_shards, []

    def noted(placed, folder):
        capsys.readouterr()
        placed.explain()
        plans.append(capsys.readouterr().out)
        return write(placed, folder)

    monkeypatch.setattr(training_order, "write_shards", noted)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").repartition(3)
    rows = training_order.written_in_training_order(docs, ranks_path, 5, scratch, 64, 100).collect()
    assert len(rows) > 100 and "tokens" in plans[0]
    assert not [line for line in plans[0].splitlines() if "Exchange rangepartitioning" in line]


def test_training_order_takes_odd_rows(odd_documents, no_documents, ranks_path):
    assert training_order.in_training_order(no_documents, ranks_path, key=1).count() == 0
    slots = [r["slot"] for r in training_order.in_training_order(odd_documents, ranks_path, key=1).collect()]
    assert sorted(slots) == list(range(len(slots)))
