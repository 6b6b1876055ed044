"""Reference SQL for job results, run in DuckDB against views named after the input tables.

The queries are in ``sql`` directories next to the code they describe. They favour readability
over scalability, and the tests compare each job's output with its query. A ``${name}``
placeholder expands to the query in ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return bool(_find_sql_files(name))


def load_sql_definition(name: str) -> str:
    """Load the SQL for a job or intermediate table, expanding placeholders recursively."""
    files = _find_sql_files(name)
    if not files:
        raise KeyError(f"No SQL definition of {name}")
    sql = files[0].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )


def _find_sql_files(name: str) -> list[Path]:
    return list(PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
