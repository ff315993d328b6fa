"""Near-duplicate groups, fingerprints and packed windows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from campaign_signals.llm import fingerprints, packing, queries, shingle_join
from campaign_signals.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None, size: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_of(texts: dict, size: int, percent: int) -> dict:
    """Smallest reachable id of each document, comparing every pair that shares a shingle."""
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    holders, parent = defaultdict(list), {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i in sorted(sets):
        common = defaultdict(int)
        for shingle in sets[i]:
            for j in holders[shingle]:
                common[j] += 1
            holders[shingle].append(i)
        for j, n in common.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def test_groups_match_all_pairs(spark, data_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    found = queries.near_duplicate_groups(spark, data_dir).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups_of(texts, 3, 90)


def test_drifting_copies_and_a_large_group_are_linked_in_full(spark):
    """Made-up texts: each version changes a few words of the one before; a crowd changes one word of a base text."""
    pick = random.Random(4)
    words = [f"w{pick.randrange(10**6)}" for _ in range(200)]
    texts = {}
    for version in range(60):
        texts[version] = " ".join(words)
        for _ in range(2):
            words[pick.randrange(200)] = f"n{pick.randrange(10**6)}"
    base = [f"b{pick.randrange(10**6)}" for _ in range(120)]
    for i in range(150):
        copy = list(base)
        for _ in range(pick.randrange(4)):
            copy[pick.randrange(120)] = f"c{pick.randrange(10**6)}"
        texts[1000 + i] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for size, percent in ((3, 90), (5, 80)):
        found = shingle_join.near_duplicates(docs, size, percent, fold_case=True).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups_of(texts, size, percent)


def test_near_duplicates_take_odd_rows(odd_documents, no_documents):
    assert shingle_join.near_duplicates(no_documents).count() == 0
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(odd_documents).collect()}
    assert found == {1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (1, 4), 5: (1, 5), 6: (1, 5), 7: (1, 7), 8: (2, 8), 9: (1, 9)}
    kept = shingle_join.without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 5, 7, 8, 9]


def printed_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_whole_sets_are_compared_without_python(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d e"), (3, "a b x y")], "doc_id bigint, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a bigint, b bigint")
    ratings = spark.sparkContext.broadcast(shingle_join.word_ratings(docs))
    found = shingle_join._similar(docs, pairs, (2, 75, False), ratings)
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
    assert "Python" not in printed_plan(found, capsys)


def test_kept_texts_are_shuffled_once(spark, odd_documents, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = printed_plan(shingle_join.without_near_duplicates(odd_documents), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange hashpartitioning(_key" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "text#" in line]


def test_texts_that_stay_are_not_moved(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(60)]
    rows = [*enumerate(texts), (60, texts[7]), (61, texts[8]), (62, None), (62, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    kept = [r["doc_id"] for r in shingle_join.without_near_duplicates(docs).collect()]
    assert kept == [*range(60), 62]


def test_first_shingles_are_moved_once(spark, capsys):
    rows = [(1, 10, [5, 6]), (2, 10, [6, 7]), (3, 100, [6, 8]), (4, 10, [9, 7])]
    sets = spark.createDataFrame(rows, "doc_id bigint, n_shingles bigint, first array<bigint>")
    found = shingle_join._shared_postings(sets, 80)
    assert printed_plan(found, capsys).count("Exchange") == 1
    assert sorted((r["shingle"], r["model"], r["size"], r["place"], r["pivot"]) for r in found.collect()) == [
        (6, 1, 10, 1, 1), (6, 2, 10, 0, 1), (6, 3, 100, 0, 3), (7, 2, 10, 1, 2), (7, 4, 10, 1, 2)
    ]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 139)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["id"]: r["component"] for r in found} == {i: 10 for i in range(11, 61)} | {
        i: 100 for i in [*range(101, 140), 200]
    }


def test_likeness_estimates_jaccard():
    pick = random.Random(1)
    misses = []
    for share in (0, 20, 50, 80, 100):
        for _ in range(30):
            words = [str(pick.randrange(10**9)) for _ in range(400)]
            cut = len(words) * share // 100
            other = words[:cut] + [str(pick.randrange(10**9)) for _ in range(len(words) - cut)]
            a, b = shingle_set(" ".join(words), 5), shingle_set(" ".join(other), 5)
            prints = fingerprints.fingerprints(pa.array([" ".join(words), " ".join(other)]))
            misses.append(fingerprints.likeness(prints[:1], prints[1:])[0] - len(a & b) / len(a | b))
    assert abs(np.mean(misses)) < 0.01 and np.std(misses) < 0.04


def test_short_texts_are_unlike_and_equal_ones_alike():
    texts = ["one two", "one three", "one two", "", None, "one  two"]
    prints = fingerprints.fingerprints(pa.array(texts))
    assert prints[0] == prints[2] == prints[5] and prints[3] == prints[4] == ""
    assert fingerprints.likeness([prints[0], prints[0], "", ""], [prints[2], prints[1], "", prints[0]]) == pytest.approx(
        [1, 0, 1, 0], abs=0.1
    )


def test_neighbours_and_edited_texts(spark, small_dir, odd_documents, no_documents):
    assert fingerprints.half_replaced(no_documents).count() == 0
    assert fingerprints.half_replaced(odd_documents).count() == 10
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = sorted(docs.collect(), key=lambda r: -r["doc_id"])
    found = {r["doc_id"]: r for r in fingerprints.half_replaced(docs).collect()}
    own = fingerprints.fingerprints(pa.array([r["text"] for r in rows]))
    for i, row in enumerate(rows):
        text, after = row["text"], rows[(i + 1) % len(rows)]["text"]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        r = found[row["doc_id"]]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert r["fingerprint"] == own[i]
        assert r["near_next"] == fingerprints.likeness(own[i : i + 1], [own[(i + 1) % len(rows)]])[0]


@pytest.mark.parametrize("room", range(1, 40))
def test_closest_fill_matches_trying_everything(room):
    counts = {3: 2, 7: 1, 10: 3, 11: 1}
    sums = {3 * a + 7 * b + 10 * c + 11 * d for a in range(3) for b in range(2) for c in range(4) for d in range(2)}
    fill = packing.closest_fill(counts, room)
    assert sum(length * n for length, n in fill.items()) == max(s for s in sums if s <= room)
    assert all(n <= counts[length] for length, n in fill.items())


def test_windows_hold_every_piece_once_with_little_padding(spark, data_dir):
    rows = queries.packed_windows(spark, data_dir).toPandas()
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0], dtype="<u4")
        assert (pieces["doc_tokens"] == len(ids)).all() and pieces["length"].sum() == len(ids)
        assert list(pieces["start"]) == list(np.cumsum([0, *pieces["length"][:-1]]))
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    assert set(rows["doc_id"]) == set(texts)
    filled = 0
    for _, window in rows.sort_values("offset").groupby("sequence_id"):
        assert list(window["offset"]) == list(np.cumsum([0, *window["length"][:-1]]))
        assert window["length"].sum() <= 1024
        filled += 1
    assert rows["length"].sum() / (1024 * filled) > 0.99


def test_packing_takes_odd_rows(odd_documents, no_documents, ranks_path):
    assert packing.pack(no_documents, ranks_path).count() == 0
    rows = packing.pack(odd_documents, ranks_path).collect()
    assert sorted(r["doc_tokens"] for r in rows if r["doc_id"] in (1, 2)) == [1, 1]
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)


def test_ids_match_the_tokenizer_on_odd_spacing(ranks_path):
    from campaign_signals.llm.token_ids import read_ranks, word_ids

    encoder = word_ids(read_ranks(ranks_path))
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    pick = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "a", "it's", "Word", "12", "<|endoftext|>", "…", "é", " ", "!?", "\x00"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randrange(12)))
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        assert encoder.of(text) == ids.tobytes(), repr(text)


def test_a_text_of_rare_words_is_encoded_in_one_call(ranks_path, monkeypatch):
    """The words are made up for the test."""
    from campaign_signals.llm.token_ids import read_ranks, word_ids

    encoder, calls = word_ids(read_ranks(ranks_path)), []
    for name in ("encode", "encode_to_numpy"):
        call = getattr(encoder.encoding, name)
        monkeypatch.setattr(encoder.encoding, name, lambda *a, call=call, **k: calls.append(a) or call(*a, **k))
    text = " ".join(f"rare{i}word" for i in range(100))
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    assert np.frombuffer(encoder.of(text), dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(calls) == 1


@pytest.mark.parametrize("text", [" " * 1_500_000 + "x <|endoftext|> y", "\n" * 1_500_000 + "<|endoftext|>"])
def test_very_long_runs_of_blanks_are_encoded(ranks_path, text):
    from campaign_signals.llm.token_ids import read_ranks, word_ids

    expected = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(word_ids(read_ranks(ranks_path)).of(text), dtype=np.uint32).tolist() == expected
