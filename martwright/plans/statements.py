"""Reference SQL implementations of the queries, used by tests to verify results.

The statements use DuckDB's dialect and read the raw inputs by name. No job runs them. Each is a
file in the `sql` folder next to its query; a `-- Uses: a, b` line declares the other files that
it reads as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIRS = tuple(
    Path(__file__).parent / domain / "sql" for domain in ("dining", "viewing")
)

_USES_PATTERN = re.compile(r"^-- Uses: (.*)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the SQL file `name` as a self-contained statement."""
    return with_dependencies(_read(name))


def with_dependencies(sql: str) -> str:
    """Prepend a CTE for each file that the statement depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(text) for name in line.split(", ")
        ):
            if name not in ctes:
                collect_dependencies(_read(name))
                ctes[name] = _read(name)

    collect_dependencies(sql)
    clauses = ",\n".join(f"{name} AS (\n{text})" for name, text in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read(name: str) -> str:
    (file,) = (file for folder in SQL_DIRS for file in folder.glob(f"{name}.sql"))
    return file.read_text(encoding="utf-8")
