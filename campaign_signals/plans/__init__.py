"""Named queries over a folder of tables, and their reference SQL.

Each ``*.sql`` file beside these modules states, in plain SQL over the same
tables, what one query returns with its default parameters. The test suite
runs them on an independent engine and compares the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
