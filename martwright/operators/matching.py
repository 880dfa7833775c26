"""Match names to a master list by exact match, substring or edit distance.

All three use equi-joins on keys derived from the text, which avoids a cross join without missing
any matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import match_key
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialize

NO_MATCH, EQUAL, CONTAINED = 0, 1, 2


def match_names(
    df: DataFrame,
    name_col: str,
    master_df: DataFrame,
    master_col: str,
    order_col: str,
    max_length: int,
) -> DataFrame:
    """Add each row's `match_tier` and a `master` struct with its best match (null if unmatched).

    `EQUAL` means the names match ignoring case and padding. `CONTAINED` means the row's name is a
    literal, case-insensitive substring of the master name. Matches are ranked by tier, then by the
    master's lowest `order_col`. Names in `df` must not be longer than `max_length`.
    """
    normalized = {EQUAL: match_key(F.col(name_col)), CONTAINED: F.lower(name_col)}
    join_keys = {
        tier: _prefix_with_tier(tier, text) for tier, text in normalized.items()
    }
    query_keys_df = df.select(F.explode(F.array(*join_keys.values())).alias("_key"))

    payload_cols = [column for column in master_df.columns if column != order_col]
    entries_df = master_df.select(
        F.struct(order_col, *payload_cols).alias("_entry"), master_col
    )
    exact_df = entries_df.select(
        "_entry", _prefix_with_tier(EQUAL, match_key(F.col(master_col))).alias("_key")
    )
    # Lower-casing can turn one character into two.
    substrings_df = _explode_substrings(entries_df, F.lower(master_col), 2 * max_length)
    candidates_df = exact_df.union(
        substrings_df.select("_entry", _prefix_with_tier(CONTAINED, F.col("_part")))
    )
    matches = lookup_join(candidates_df, query_keys_df, ["_key"], "left_semi").groupBy(
        "_key"
    )
    matches = materialize(matches.agg(F.min("_entry").alias("_entry")))

    result_df = df
    for tier, join_key in join_keys.items():
        lookup_df = matches.toDF("_key", f"_entry_{tier}")
        keyed_df = result_df.withColumn("_key", join_key)
        keys_df = df.select(join_key.alias("_key"))
        result_df = lookup_join(
            keyed_df, lookup_df, ["_key"], spread_by=name_col, sample_from=keys_df
        )
    exact_match = F.col(f"_entry_{EQUAL}")
    substring_match = F.col(f"_entry_{CONTAINED}")
    tier = F.when(exact_match.isNotNull(), EQUAL).when(
        substring_match.isNotNull(), CONTAINED
    )
    return result_df.select(
        *df.columns,
        tier.otherwise(NO_MATCH).alias("match_tier"),
        F.coalesce(exact_match, substring_match).alias("master"),
    )


def find_nearest_texts(
    texts_df: DataFrame, candidates_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return the nearest `entry` and its `edit_distance` for each `text` within `max_edits` of one.

    `candidates_df` has the columns `text` and `entry`; ties are broken by the lowest entry. Uses
    symmetric delete matching: texts within the limit become equal after up to `max_edits` deletions
    from each, so only pairs that share a deletion variant are compared.
    """
    queries_df = texts_df.select("text").distinct()
    grouped = candidates_df.dropna(subset=["text"]).groupBy(
        F.col("text").alias("candidate")
    )
    unique_candidates_df = grouped.agg(F.min("entry").alias("entry"))
    # Materialize first so that the join is planned using the sizes after the explode.
    query_variants_df, candidate_variants_df = (
        materialize(with_deletion_variants(df, column, max_edits).distinct())
        for df, column in ((queries_df, "text"), (unique_candidates_df, "candidate"))
    )
    pairs_df = (
        query_variants_df.join(candidate_variants_df, "remainder")
        .drop("remainder")
        .distinct()
    )
    scored_df = pairs_df.withColumn(
        "edit_distance", F.levenshtein("text", "candidate", max_edits)
    )
    best_match = F.min(
        F.expr("if(edit_distance >= 0, struct(edit_distance, entry), NULL)")
    )
    return (
        scored_df.groupBy("text")
        .agg(best_match.alias("best"))
        .dropna()
        .select("text", "best.*")
    )


def with_deletion_variants(
    df: DataFrame, text_col: str, max_deletions: int
) -> DataFrame:
    """Return one row per way to delete up to `max_deletions` characters, hashed as `remainder`."""
    variants_df = df.withColumns(
        {"_rest": F.col(text_col), "_before": F.length(text_col) + 1}
    )
    for _ in range(max_deletions):
        # Each deletion is to the left of the previous one; position 0 deletes nothing.
        position = F.explode(F.expr("sequence(0, greatest(_before - 1, 0))"))
        variant = F.expr(
            "concat(left(_rest, _before - 1), substring(_rest, _before + 1))"
        )
        variants_df = variants_df.withColumn("_before", position).withColumn(
            "_rest", variant
        )
    return variants_df.select(*df.columns, F.xxhash64("_rest").alias("remainder"))


def _prefix_with_tier(tier: int, text: Column) -> Column:
    return F.concat(F.lit(f"{tier}:"), text)


def _explode_substrings(df: DataFrame, text: Column, max_length: int) -> DataFrame:
    """Return one row per substring `_part` of `text`, up to `max_length` characters long."""
    starts_df = df.withColumn("_text", text).filter("_text != ''")
    starts_df = starts_df.withColumn(
        "_start", F.explode(F.expr("sequence(1, length(_text))"))
    )
    suffixes_df = starts_df.withColumn(
        "_tail", F.expr(f"substring(_text, _start, {max_length})")
    )
    lengths_df = suffixes_df.withColumn(
        "_length", F.explode(F.expr("sequence(1, length(_tail))"))
    )
    return lengths_df.select(*df.columns, F.expr("left(_tail, _length) AS _part"))
