"""Line removal, line quality, token counts and personal data."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from campaign_signals.llm import line_dedup, line_quality, personal_data, piece_counts, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_lines_on_many_sites_stay_only_where_they_come_first(spark):
    rows = [(i, f"own line {i}\n  Shared line.\n\nrare {i % 2}", f"site{i % 9}") for i in range(40)]
    rows += [(100 + i, "On seven sites.", f"site{i % 7}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = {r["doc"]["doc_id"]: r for r in line_dedup.remove_shared_lines(docs).collect()}
    assert found[0]["text"] == "own line 0\n  Shared line.\n\nrare 0" and found[0]["n_removed"] == 0
    assert found[1]["text"] == "own line 1\n\nrare 1"
    assert found[5]["text"] == "own line 5\n" and found[5]["n_removed"] == 2
    assert found[110]["text"] == "On seven sites."


def test_long_lines_go_in_tables_with_few_sites(spark):
    passage = "This passage of a made-up licence is far too long to turn up on three sites by chance."
    pair = "This made-up sentence stands on no more than two of the sites in the table."
    rows = [(i, f"own {i}\n{passage}\nRead more\n{pair if i < 2 else ''}", f"site{i % 3}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = {r["doc"]["doc_id"]: r["text"] for r in line_dedup.remove_shared_lines(docs).collect()}
    assert found[0] == rows[0][1]
    assert found[1] == f"own 1\nRead more\n{pair}"
    assert found[5] == "own 5\nRead more\n"


def test_line_removal_matches_exact_site_counts(spark, data_dir):
    docs = sorted(spark.read.parquet(f"{data_dir}/documents.parquet").collect())
    sites = defaultdict(set)
    for d in docs:
        for line in d["text"].split("\n"):
            sites[line.strip()].add(d["source"])

    def least(line: str) -> int:
        return line_dedup.LEAST_SITES_LONG if len(line) >= line_dedup.LONG_LINE else line_dedup.LEAST_SITES

    seen, expected = set(), {}
    for d in docs:
        kept = []
        for line in d["text"].split("\n"):
            if not line.strip() or len(sites[line.strip()]) < least(line.strip()) or line.strip() not in seen:
                kept.append(line)
            seen.add(line.strip())
        expected[d["doc_id"]] = "\n".join(kept)
    found = {r["doc_id"]: r["text"] for r in queries.shared_line_removal(spark, data_dir).collect()}
    assert found == expected


def test_line_removal_takes_odd_rows(odd_documents, no_documents):
    assert line_dedup.remove_shared_lines(no_documents).count() == 0
    rows = line_dedup.remove_shared_lines(odd_documents, least_sites=1).collect()
    assert len(rows) == 10
    assert {r["doc"]["doc_id"]: r["text"] for r in rows}[1] is None
    assert sorted(r["text"] for r in rows if r["doc"]["doc_id"] in (5, 6)) == ["", "same text here", "same text here"]


def plain_counts(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(repeated),
    )


def test_text_counts_match_plain_python(spark, data_dir, odd_documents):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(odd_documents.selectExpr("doc_id + 1000000 as doc_id", "text"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in line_quality.measured(docs).drop("clean_text").collect():
        found = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert found == plain_counts(texts[r["doc"]["doc_id"]])
        assert r["base_failed"] == (found[0] < 50 or 100 * found[4] > 50 * found[0])
        assert not (r["base_failed"] and r["kept"])


def test_windows_with_nearly_equal_hashes_are_no_repeats(spark):
    """The hashes of the first and the last three words differ in their low 17 bits only."""
    others = " ".join(f"other{i}" for i in range(66_000))
    text = f"w1257873 b c {others} one two three again one two three w15668013 b c"
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    assert line_quality.measured(docs).first()["n_repeat_words"] == 6


def test_failing_lines_go_and_gutted_documents_are_rejected(spark):
    prose = " ".join(f"plain{i}" for i in range(60)) + "."
    noise = " ".join(f"noise{i}###" for i in range(90))
    shouting = " ".join(f"LOUD{i}!!" for i in range(90))
    bar = " | ".join(f"Section{i}" for i in range(90))
    docs = spark.createDataFrame(
        [(1, f"{prose}\nHome | News | About\nAll rights reserved."), (2, noise), (3, shouting), (4, bar), (5, prose)],
        "doc_id int, text string",
    )
    kept = {r["doc_id"]: r["text"] for r in line_quality.cleaned_documents(docs).collect()}
    assert kept == {1: prose, 5: prose}


# Made-up pages: prose in several languages and scripts, and what surrounds it on a web page.
PROSE = [
    "The ferry leaves at nine, but nobody on the island minds if it is late. 'Soon!' is all they say.",
    "Der Zug hielt lange im Tal, und die Kinder zählten die Kühe am Hang; es waren siebzehn.",
    "« Où vas-tu ? » demanda la voisine, et il répondit qu'il allait au marché chercher du pain.",
    "¿Quién dejó la puerta abierta? Nadie lo supo, aunque el gato volvió a casa muy contento.",
    "Старый мост скрипел под телегой, а река внизу шумела так, что разговаривать было трудно.",
    "昨日の夜、庭の木の下で小さな猫が三匹、静かに雨がやむのを待っていました。",
]
CLUTTER = [
    "Startseite", "Mon compte", "Log in", "$$$ 50% --- >>> 70% $$$", "© 2024 Beispiel GmbH", "+++ 12:30 +++ 13:45 +++",
    "Inicio » Noticias » Deportes", "Tous droits réservés.", "===========", "1 2 3 4 5 6 7 8 9 10",
]


def test_rules_tell_prose_from_clutter_in_any_language(spark):
    lines = spark.createDataFrame([(line,) for line in PROSE + CLUTTER], "line string")
    failed = {r["line"] for r in lines.where(line_quality.failing(F.col("line"))).collect()}
    assert failed == set(CLUTTER)
    page = "\n".join(PROSE[:5])
    docs = [(1, f"{CLUTTER[0]}\n{page}\n{CLUTTER[4]}"), (2, "\n".join([PROSE[0], *CLUTTER * 9]))]
    kept = line_quality.cleaned_documents(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert [tuple(r) for r in kept] == [(1, page)]


def test_prose_that_mentions_a_notice_stays(spark):
    prose = " ".join(f"plain{i}" for i in range(60))
    article = f"{prose} changed its privacy policy {prose.replace('plain', 'more')}."
    notice = "We use cookies on this made-up site, as our privacy policy and terms of service say."
    docs = spark.createDataFrame([(1, article), (2, f"{article}\n{notice}")], "doc_id int, text string")
    assert {r["text"] for r in line_quality.cleaned_documents(docs).collect()} == {article}
    assert line_quality.cleaned_documents(docs).count() == 2


def test_good_documents_stay_and_noisy_ones_mostly_go(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = queries.line_quality_verdicts(spark, data_dir).join(labels, "doc_id").where("not base_failed").collect()
    good = [r["kept"] for r in rows if r["quality"]]
    poor = [r["kept"] for r in rows if not r["quality"]]
    assert sum(good) >= 0.99 * len(good)
    assert sum(poor) <= 0.2 * len(poor)


def test_quality_takes_odd_rows(odd_documents, no_documents):
    assert line_quality.measured(no_documents).count() == 0
    assert line_quality.cleaned_documents(odd_documents).columns == odd_documents.columns
    assert line_quality.measured(odd_documents).where("kept").count() == 0


def test_piece_counts_match_a_word_piece_tokenizer(spark, small_dir):
    path = queries.tokenizer_file("word_bpe_49k.json")
    vocabulary = (*piece_counts.read_vocabulary(path), piece_counts.END_MARK)
    greedy = Tokenizer(
        WordPiece({p: i for i, p in enumerate(vocabulary)}, unk_token="!", continuing_subword_prefix="", max_input_chars_per_word=10**6)
    )
    characters = piece_counts.byte_characters()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in piece_counts.with_piece_count(docs, path).collect():
        words = piece_counts.WORDS.findall(texts[r["doc_id"]].lower())
        coded = ["".join(characters[b] for b in w.encode()) + piece_counts.END_MARK for w in words]
        pieces = [p for w in coded for p in greedy.encode(w).tokens]
        assert r["n_pieces"] == len(pieces) - pieces.count(piece_counts.END_MARK)


@pytest.mark.parametrize(
    ("word", "count"), [("abcdx", 3), ("abcde", 1), ("abcdbc", 3), ("zab", 2), ("", 0), ("zz", 2), ("abcdabcde", 3)]
)
def test_piece_counter_on_hand_worked_words(word, count):
    counter = piece_counts.PieceCounter(["ab", "abcde", "bc", "cd", "x", "c", "d"])
    assert counter.count(word + piece_counts.END_MARK) == count


def test_piece_counts_take_odd_rows(odd_documents, no_documents):
    path = queries.tokenizer_file("word_bpe_49k.json")
    assert piece_counts.with_piece_count(no_documents, path).count() == 0
    counts = {r["doc_id"]: r["n_pieces"] for r in piece_counts.with_piece_count(odd_documents, path).collect()}
    assert [counts[i] for i in (1, 2, 3, 4, 7)] == [0, 0, 0, 1, 40_000]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TRICKY = (
    "a@b.c_x@d.e @@ x@y a@b@c.de 1.2.3.4.5.6.7.8 999.1.1.1 1.2.3.456.7.8.9 0001.2.3.4 "
    "4111 1111 1111 1111 4111-1111-1111-1112 +1 (23) 456-78.9) +12 +1"
)  # made-up values


def by_plain_patterns(text: str) -> str:
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            checks = {
                "email": lambda: True,
                "ip": lambda: all(int(x) <= 255 for x in m[0].split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and personal_data.luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15,
            }
            if checks[kind]():
                spans.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(spans)


def test_plain_personal_data_matches_the_patterns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, TRICKY), (-2, None)], "doc_id bigint, text string"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in personal_data.find_personal_data(docs).collect():
        expected = by_plain_patterns(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert set(filter(None, expected.split(","))) <= set(r["spans"].split(","))
        assert sum(r[f"n_{k}"] for k in PLAIN) == len(list(filter(None, expected.split(","))))


@pytest.mark.parametrize(
    ("text", "kind", "source"),
    [
        ("Write to jane.roe [at] mail (dot) example [dot] org today", "email", "jane.roe [at] mail (dot) example [dot] org"),
        ("ask jane at example dot org now", "email", "jane at example dot org"),
        ("ask jane at example dot ch now", "email", "jane at example dot ch"),
        ("ask jаne@exаmple.org now", "email", "jаne@exаmple.org"),  # Cyrillic а
        ("call plus one two three four five five five six seven eight nine.", "phone", "plus one two three four five five five six seven eight nine"),
        ("at １０.２０.３０.４０ there", "ip", "１０.２０.３０.４０"),
        ("call +1 five five five 123 4567 now", "phone", "+1 five five five 123 4567"),
        ("call +one (555) 123-4567 now", "phone", "+one (555) 123-4567"),
        ("paid by 4111 1111 1111 one one one one today", "card", "4111 1111 1111 one one one one"),
        ("host 10.20.30.four is down", "ip", "10.20.30.four"),
    ],
)
def test_disguised_data_maps_back_to_the_source(text, kind, source):
    """Names and numbers are made up."""
    added = personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert [text[a:b] for a, b in added[kind]] == [source]


def test_ordinary_phrases_are_no_personal_data():
    for text in ("We met at noon. The dot on the i.", "one two three four", "Москва и мир", "look at this dot matrix", "look at polka dot my dear"):
        assert not any(personal_data.disguised_spans(text, personal_data.plain_spans(text)).values())


def test_personal_data_takes_odd_rows(odd_documents, no_documents):
    assert personal_data.find_personal_data(no_documents).count() == 0
    assert {r["spans"] for r in personal_data.find_personal_data(odd_documents).collect()} == {""}
