"""Location-name hygiene: every weather table joins on the exact name string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's Unicode character classes).
_WS = r"(?U)\s"


def fold_name(name: Column) -> Column:
    """Trim, collapse inner white space to one space, then Unicode lower case."""
    trimmed = F.regexp_replace(name, rf"^{_WS}+|{_WS}+$", "")
    return F.lower(F.regexp_replace(trimmed, rf"{_WS}+", " "))


def is_untidy(name: Column) -> Column:
    """Leading, trailing or repeated white space, or white space other than a space."""
    return F.regexp_like(name, F.lit(r"(?U)^\s|\s$|\s{2}|[^ \S]"))
