"""Resolve declared column names against a source's columns."""

from __future__ import annotations

from collections.abc import Sequence


class MissingColumns(ValueError):
    """Raised when a source is missing a declared column."""


def normalize_column_name(name: str) -> str:
    """Lowercase and remove spaces and underscores, so `ServerEmpID` matches `server_emp_id`."""
    return name.lower().replace("_", "").replace(" ", "")


def resolve_column_indexes(
    required: Sequence[str], available: Sequence[str], source: str
) -> list[int]:
    """Return each required column's index in `available`, matched by `normalize_column_name`."""
    normalized_names = [normalize_column_name(name) for name in available]
    missing = [
        name for name in required if normalize_column_name(name) not in normalized_names
    ]
    if missing:
        raise MissingColumns(f"{source} lacks the columns {', '.join(missing)}.")
    return [normalized_names.index(normalize_column_name(name)) for name in required]
