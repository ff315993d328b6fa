"""Words of a text as Spark expressions: runs of characters other than the six ASCII white-space ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BETWEEN_WORDS = r"[ \t-\r]+"


def words(text: Column) -> Column:
    """Words in order; an empty array for a null or blank text."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BETWEEN_WORDS)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.size(words(text))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row.

    The optimizer may copy an expression to wherever its column is used. Inside
    a function over an array that would compute it again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
