"""Structured Streaming forms of the ingest and the running figures.

The ``*.sql`` files here state, over the finished tables, what each stream's
final result is; the tests compare the streams with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Reference SQL of a streaming query's final result."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
