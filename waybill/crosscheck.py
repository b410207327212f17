"""Load the DuckDB reference SQL that independently defines each query's expected result.

Each statement is stored next to its query as ``NAME.sql`` and reads the input tables as views. A ``${other}``
placeholder includes ``other.sql`` as a subquery. The reference SQL is run only by tests, never by jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_reference_sql(name: str) -> bool:
    return name in _files()


def load_reference_sql(name: str) -> str:
    """Return the named SQL statement with its includes expanded."""
    return expand_sql_includes(_files()[name].read_text(encoding="utf-8"))


def expand_sql_includes(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_reference_sql(match[1])})", sql
    )
