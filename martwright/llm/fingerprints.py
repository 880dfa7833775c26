"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in built-in functions only.

A text is its terms, each weighted by how often it occurs. Two fingerprints agree in each sample
with a chance equal to the generalised Jaccard similarity: the sum of the terms' lower weights over
the sum of their higher weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hexadecimal digits kept of each sample. Different samples look alike once in 16 million times.
HEX_DIGITS_PER_SAMPLE = 6


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64, seed: int = 0
) -> DataFrame:
    """The columns `keys` and a `fingerprint`: a string of `samples` groups of hexadecimal digits.

    Terms are the lower-cased runs between white space. Null, empty and blank texts have the empty
    term alone, and so share a fingerprint. There is one row for each different key and text; null
    is a key like any other, and a repeated row appears once. No rows give no fingerprints.

    All terms of a text are sampled in the task that reads it, so one row per text is shuffled.
    """
    hidden = [f"key_{place}" for place in range(len(keys))]
    terms = _weighted_terms(docs.select(*keys, "text").toDF(*hidden, "text"), hidden)
    lowest = (
        F.min(_weighted_minhash_sample(seed, number)).alias(f"sample_{number}")
        for number in range(samples)
    )
    sampled = terms.groupBy(*hidden, "text_hash").agg(*lowest)

    def digits(sample: Column) -> Column:
        # One term and step bids the same at every weight, but for errors that a float rounds away.
        hashed = F.xxhash64(sample.cast("float"))
        return F.lpad(
            F.hex(F.pmod(hashed, 16**HEX_DIGITS_PER_SAMPLE)), HEX_DIGITS_PER_SAMPLE, "0"
        )

    groups = F.transform(
        F.array(*(f"sample_{number}" for number in range(samples))), digits
    )
    return sampled.select(*hidden, F.array_join(groups, "")).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The share of samples in which two fingerprints agree; null if either is null."""
    lefts, rights = (
        F.regexp_extract_all(side, F.lit(f".{{{HEX_DIGITS_PER_SAMPLE}}}"), 0)
        for side in (left, right)
    )
    agreements = F.array_remove(
        F.zip_with(lefts, rights, lambda one, other: one == other), False
    )
    return F.try_divide(F.array_size(agreements), F.array_size(lefts))


def _weighted_terms(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per term of each text, counted within its own row by sorting the terms' hashes."""
    words = r"array_remove(split(lower(coalesce(text, '')), '\\s+'), '')"
    hashed = docs.selectExpr(
        *keys,
        "xxhash64(text) AS text_hash",
        f"sort_array(transform({words}, word -> xxhash64(word))) AS terms",
    )
    run_ends = "filter(sequence(0, size(terms)), i -> i > 0 AND NOT terms[i - 1] <=> get(terms, i))"
    terms = hashed.withColumn("ends", F.expr(run_ends)).selectExpr(
        "*", "posexplode_outer(ends) AS (run, run_end)"
    )
    return terms.selectExpr(
        *keys,
        "text_hash",
        "coalesce(get(terms, run_end - 1), xxhash64('')) AS term",
        "coalesce(run_end, 1) - coalesce(get(ends, run - 1), 0) AS weight",
    )


def _weighted_minhash_sample(seed: int, number: int) -> Column:
    """A term's bid for one sample. The lowest wins, and identifies both the term and its step `t`.

    The method draws `r` and `c` from Gamma(2, 1) and `beta` from U(0, 1), and bids
    `a = c / exp(r * (t - beta + 1))`, where `t = floor(ln(weight) / r + beta)`.

    Here both gamma variates are sums of two exponentials: `c = e0 + e1`, and `r = e2 - ln(e0 / c)`
    with `beta = e2 / r`. Since a sum's shares are uniform and independent of it, the three have
    just the required distribution, and the bid becomes `a = e0 * exp(-r * t)`. Stated as the
    probability `1 - exp(-a)`, it is the first uniform draw itself whenever `t` is 0. That always
    holds at weight 1, so most terms cost one hash and no logarithm.
    """

    def uniform(draw: int) -> str:
        bits = f"shiftrightunsigned(xxhash64(xxhash64({seed}, {number}, {draw}) ^ term), 12)"
        return f"(({bits} + 0.5D) * {2.0**-52}D)"

    u0, u1, u2 = map(uniform, range(3))
    e0 = f"(-log1p(-{u0}))"
    r = f"ln((1 - ln({u1}) / {e0}) / {u2})"
    # `r * t` is `ln(weight) + e2` less its remainder by `r`. So written, `r` is computed once.
    a = f"{e0} * {u2} / weight * exp(ln(weight / {u2}) % {r})"
    return F.expr(f"if(weight = 1, {u0}, -expm1(-{a}))")
