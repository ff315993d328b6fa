"""Small document tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from campaign_signals.llm import queries

COLUMNS = "doc_id bigint, text string, source string, lang string, n_chars bigint, doc string, size int, line string"
ODD_ROWS = [
    (1, None, "a", "en", None, "x", 1, None),
    (2, "", "a", None, 0, None, 2, "x"),
    (3, " \n\t ", None, "en", 4, None, 3, None),
    (4, "one", None, None, 3, None, None, None),
    (5, "same text here", "b", "en", 14, None, None, None),
    (5, "same text here", "b", "en", 14, None, None, None),
    (6, "same text here", "b", "en", 14, None, None, None),
    (7, "long " * 40_000, "c", "en", 200_000, None, None, None),
    (8, "Ünïcode ñ 漢字 \U0001f600 ends\n\nhere", "c", "de", None, None, None, None),
    (9, "x" * 100_000, "é", "fr", 100_000, None, None, None),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, blank and very long texts, repeated rows, and columns named like the operators' own."""
    return spark.createDataFrame(ODD_ROWS, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return queries.tokenizer_file("byte_bpe_50k.tiktoken")
