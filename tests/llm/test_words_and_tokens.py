"""Token transducer, spelling variants and collocations against plain versions."""

from __future__ import annotations

import random
import re
from array import array
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from campaign_signals.llm import collocations, spelling_variants, token_transducer


@pytest.fixture(scope="module")
def ranks(ranks_path):
    return token_transducer.parse_ranks(token_transducer.read_ranks(ranks_path))


@pytest.fixture(scope="module")
def encoder(ranks):
    return token_transducer.TextEncoder(ranks)


@pytest.fixture(scope="module")
def merging(ranks):
    pattern = token_transducer.SPLIT.pattern
    return tiktoken.Encoding("merging", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@given(text=st.one_of(st.text(), st.text(alphabet="aeinst '\n\t-1é漢")))
def test_transducer_gives_the_ids_of_merging(encoder, merging, text):
    assert [*array("i", encoder.of(text))] == merging.encode_ordinary(text)


def test_transducer_gives_every_token_and_every_pair_of_tokens(encoder, merging, ranks):
    tokens = sorted(ranks)
    chance = random.Random(5)
    pieces = tokens[::7] + [chance.choice(tokens) + chance.choice(tokens) for _ in range(5000)]
    for piece in pieces:
        assert list(encoder.transducer.encode(piece)) == merging._core_bpe.encode_single_piece(piece)


def test_states_can_be_forgotten_at_any_place(ranks, merging, monkeypatch):
    monkeypatch.setattr(token_transducer, "MOST_STATES", 7)
    monkeypatch.setattr(token_transducer, "MOST_WORDS", 5)
    small = token_transducer.TextEncoder(ranks)
    text = "Every one of these words leads to states that are soon forgotten again. " + "Once" * 40 + " more"
    for t in (text, text[::-1], text):
        assert [*array("i", small.of(t))] == merging.encode_ordinary(t)


@given(data=st.binary(), cuts=st.lists(st.integers(0, 30)))
def test_streamed_characters_equal_decoding_at_once(data, cuts):
    text, unfinished, at = [], b"", 0
    for cut in [*cuts, len(data)]:
        characters, unfinished = token_transducer.read_characters(unfinished, data[at : at + cut])
        text.append(characters)
        at += cut
    text.append(token_transducer.MALFORMED if unfinished else "")
    assert "".join(text) == data.decode(errors="replace")


def test_texts_survive_encoding_and_decoding(odd_documents, no_documents, ranks_path, spark):
    encoded = token_transducer.encode(odd_documents, ranks_path)
    found = Counter((r["doc_id"], r["text"]) for r in token_transducer.decode(encoded, ranks_path).collect())
    assert found == Counter((r["doc_id"], r["text"] or "") for r in odd_documents.collect())
    assert token_transducer.decode(token_transducer.encode(no_documents, ranks_path), ranks_path).count() == 0
    blanks = spark.createDataFrame([(1, " " * 3_000_000 + "x" + "\n" * 3_000_000)], "doc_id int, text string")
    assert token_transducer.decode(token_transducer.encode(blanks, ranks_path), ranks_path).first()["text"] == blanks.first()["text"]


def test_round_trips_digest_ids_and_texts(odd_documents, no_documents, ranks_path, merging):
    def digests(text: str) -> tuple:
        ids = merging.encode_ordinary(text)
        return len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(text.encode()).hexdigest()

    found = Counter(tuple(r) for r in token_transducer.round_trips(odd_documents, ranks_path).collect())
    assert found == Counter((r["doc_id"], *digests(r["text"] or "")) for r in odd_documents.collect())
    assert token_transducer.round_trips(no_documents, ranks_path).count() == 0


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("block_words", [3, 20_000])
def test_near_words_match_comparing_all_pairs(spark, block_words):
    chance = random.Random(block_words)
    words = {"".join(chance.choices("abé", k=chance.randint(5, 8))): chance.randint(3, 9) for _ in range(400)}
    found = spelling_variants.with_near_words(
        spark.createDataFrame([*words.items()], "word string, n bigint"), block_words=block_words
    )
    expected = set()
    for word, n in words.items():
        near = [other for other in words if one_letter_apart(word, other)]
        form = min(near, key=lambda other: (-words[other], other), default=None)
        expected.add((word, n, len(near), form, words.get(form)))
    assert {tuple(r) for r in found.collect()} == expected


def test_variants_follow_forms_to_the_root(spark):
    # Made-up spellings, each twice as frequent as the one before.
    counts = {"wether": 3, "weather": 6, "weathers": 12, "weatherss": 24, "seldom": 2, "ÉTUDE": 4, "É": 9}
    texts = [(" ".join([word.title() if word.isascii() else word] * n),) for word, n in counts.items()] + [(None,)]
    found = spelling_variants.group_variants(spark.createDataFrame(texts, "text string"))
    assert {tuple(r) for r in found.collect()} == {
        ("wether", "weather", "weatherss", 3, 1, 6),
        ("weather", "weathers", "weatherss", 6, 2, 12),
        ("weathers", "weatherss", "weatherss", 12, 2, 24),
        ("weatherss", None, "weatherss", 24, 1, None),
        ("Étude", None, "Étude", 4, 0, None),
    }


def test_variants_take_odd_rows(odd_documents, no_documents):
    assert spelling_variants.group_variants(no_documents).count() == 0
    found = {r["word"]: r["n"] for r in spelling_variants.group_variants(odd_documents, least_letters=4).collect()}
    assert found == {"long": 40_000, "same": 3, "text": 3, "here": 4}


def plain_collocations(rows, most: int, least_count: int) -> set[tuple]:
    counts = defaultdict(Counter)
    lower = {i: i + 32 for i in range(65, 91)}
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, count in counts.items():
        total = sum(n for words, n in count.items() if len(words) == 1)
        frequent = {words: a for words, a in count.items() if len(words) > 1 and a >= least_count}
        ranking = []
        for words, a in frequent.items():
            if any(words in (other[:-1], other[1:]) and 2 * n >= a for other, n in frequent.items() if len(other) == 3):
                continue
            cuts = [(count[words[:k]], count[words[k:]]) for k in range(1, len(words))]
            score, left, right = min(((10**6 * a * a // (x * y), x, y) for x, y in cuts), key=lambda cut: cut[0])
            ranking.append((-score, -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranking)[:most], start=1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return found


@pytest.mark.parametrize("most", [1, 4, 1000])
def test_collocations_match_counting_every_phrase(spark, most):
    chance = random.Random(most)
    vocabulary = ["New", "york", "city", "the", "of", "a", "é", "it's", "\x85", "漢字"]
    weights = [3, 3, 3, 9, 8, 7, 2, 2, 1, 1]
    rows = []
    for i in range(300):
        words = chance.choices(vocabulary, weights, k=25) + ["new", "york", "city"] * (i % 3)
        rows.append((chance.choice(["en", "fr", None]), "".join(w + chance.choice("    \t,\n") for w in words)))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = collocations.best_phrases(docs, most=most, least_count=5)
    assert {tuple(r) for r in found.collect()} == plain_collocations(rows, most, least_count=5)


def test_collocations_take_odd_rows_and_large_counts(spark, odd_documents, no_documents):
    assert collocations.best_phrases(no_documents).count() == 0
    found = collocations.best_phrases(odd_documents).collect()
    assert [(r["phrase"], r["a"], r["l"], r["n"]) for r in found] == [("long long long", 39_998, 40_000, 40_009)]
    counts = [("en", "a b", 900_000_000_000_001)]
    parts = spark.createDataFrame([("en", "a", 900_000_000_000_001), ("en", "b", 900_000_000_000_002)], "lang string, phrase string, n bigint")
    scored = collocations._scored(spark.createDataFrame(counts, parts.schema), 2, parts).first()
    assert scored["score"] == 10**6 * counts[0][2] // 900_000_000_000_002 == 999_999
