"""Column expression helpers for processing parts of a text within a single row."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would re-evaluate it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a literal column of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def extract_matches(text: Column, pattern: str) -> Column:
    """Return an array of all matches of `pattern` in `text`."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of `pattern` with the elements of the `replacements` array, in order."""
    segments = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(segments, "")
