"""Format-preserving pseudonyms for personal data, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.expressions import (
    typed_literal,
    extract_matches,
    let,
    replace_matches,
)
from martwright.llm.feistel import permute
from martwright.llm.personal_formats import (
    NUMBER_FORMATS,
    SECRET_FORMAT,
    SECRET_CONTEXT,
    WORD_FORMATS,
    PiiFormat,
)

_FORMATS = (*WORD_FORMATS, *NUMBER_FORMATS, SECRET_FORMAT)

# One pass finds all kinds. The guards in front reject most places after a look at one character.
_CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(kind.pattern for kind in WORD_FORMATS)}"
    rf"|{SECRET_CONTEXT}{SECRET_FORMAT.pattern}"
    rf"|(?=[\d(+])(?<!\d\.)(?:{'|'.join(kind.pattern for kind in NUMBER_FORMATS)}))"
)


def with_pseudonyms(docs: DataFrame, key: str, *, inverse: bool = False) -> DataFrame:
    """Replace personal values in `text`, and add `replaced`, the kind of each in their order.

    Card, bank account, social security and phone numbers, IP and MAC addresses and dates are
    checked, and permuted under `key` among the valid values of their format. So are the local parts
    of emails, and credentials. Equal values get equal pseudonyms in every document, however they
    are spaced, and different ones never do. All other characters stay, as do values that fail their
    check.

    Whoever has the key can get the values back with `inverse`, though a day may return in another
    spelling. A digest of the key is part of the query plan, so guard event logs like the key.

    A null text stays null and an empty one empty, both with nothing replaced. Only the text counts,
    so ids may be null and rows repeated. Nothing is shuffled.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    digest = sha256(key.encode()).hexdigest()
    text = F.col("text")

    def rewritten(outcomes: Column) -> Column:
        kinds = F.coalesce(
            F.array_compact(outcomes["kind"]), F.array().cast("array<string>")
        )
        changed = F.when(
            F.size(kinds) > 0,
            replace_matches(text, _CANDIDATE_PATTERN, outcomes["value"]),
        )
        return F.struct(changed.otherwise(text).alias("text"), kinds.alias("kinds"))

    outcomes = F.transform(
        extract_matches(text, _CANDIDATE_PATTERN),
        lambda v: _pseudonymise_candidate(v, digest, inverse),
    )
    both = docs.withColumn("replaced", let(outcomes, rewritten))
    return both.withColumns(
        {"text": F.col("replaced.text"), "replaced": F.col("replaced.kinds")}
    )


def _pseudonymise_candidate(value: Column, key: str, inverse: bool) -> Column:
    """A candidate's new `value` and its `kind`, or its old value and null if it is not valid."""
    fitting = (
        F.when(value.rlike(f"^(?:{f.pattern})$"), n) for n, f in enumerate(_FORMATS)
    )

    def of_kind(kind: Column) -> Column:
        def choose(part: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(F.when(kind == n, part(f)) for n, f in enumerate(_FORMATS))
            )

        name = typed_literal([f.name for f in _FORMATS], "array<string>")[kind]
        ranges = typed_literal(
            [f.ranges for f in _FORMATS], "array<array<array<array<bigint>>>>"
        )[kind]
        moved = let(
            choose(lambda f: f.numbers(value)),
            lambda numbers: _permute_within_ranges(
                numbers, ranges, F.concat(F.lit(key), name), inverse
            ),
        )

        def described(numbers: Column) -> Column:
            is_valid = numbers.isNotNull()
            written = F.when(
                is_valid, choose(lambda f: f.written(value, numbers))
            ).otherwise(value)
            return F.struct(
                written.alias("value"), F.when(is_valid, name).alias("kind")
            )

        return let(moved, described)

    return let(F.coalesce(*fitting), of_kind)


def _permute_within_ranges(
    numbers: Column, ranges: Column, key: Column, inverse: bool
) -> Column:
    """The numbers permuted within their ranges; null if one of them lies in none."""

    def range_of(number: Column, place: Column) -> Column:
        options = ranges[F.least(place, F.size(ranges) - 1)]
        return F.get(
            F.filter(options, lambda option: number.between(option[0], option[1])), 0
        )

    def within(own: Column) -> Column:
        offsets = F.zip_with(numbers, own, lambda number, limits: number - limits[0])
        sizes = F.transform(own, lambda limits: limits[1] - limits[0] + 1)
        permuted = permute(offsets, sizes, key, inverse=inverse)
        shifted = F.zip_with(permuted, own, lambda offset, limits: offset + limits[0])
        return F.when(F.forall(own, lambda limits: limits.isNotNull()), shifted)

    return let(F.transform(numbers, range_of), within)
