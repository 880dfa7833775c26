"""Viewer-level metrics that cannot be derived from the additive daily fact table.

Each query first aggregates the viewings to one row per user and group, so that accounts with very
high event counts do not skew the downstream stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.measures import sum_or_zero
from martwright.operators.joins import lookup_join, union_all
from martwright.operators.ranking import top_per_group
from martwright.operators.sketches import distinct_estimate, distinct_sketch
from martwright.plans.viewing.dimensions import Calendar
from martwright.sources.scratch import materialize

TOP_ASSETS = 10
# Share of the transaction feed at which a user or asset counts as a heavy hitter.
HEAVY_HITTER_SHARE = 0.001

# Bit set in the grouping ID (`rolled_up`) when the corresponding cube column is rolled up.
GROUPING_ID_BITS = {
    "streaming_year": 8,
    "country_pk": 4,
    "sport_pk": 2,
    "device_type": 1,
}

_NON_YEAR_DIMENSIONS = ("country_pk", "sport_pk", "device_type")
_BITS_PER_LONG = 64


def cube(viewings: DataFrame, calendar: Calendar) -> DataFrame:
    """Cube events, seconds and exact distinct viewers by year, country, sport and device.

    A distinct count per grouping set would expand each user's rows 16x. Instead, a user's active
    years are encoded as 64-bit masks, and viewer counts are summed across countries because each
    user has only one. This reduces the expansion to 4x, for the sport and device grouping sets.
    """
    base_years = range(calendar.first.year, calendar.last.year + 1, _BITS_PER_LONG)
    year_masks = {f"years_from_{base_year}": base_year for base_year in base_years}

    def year_bit(base_year: int) -> Column:
        offset = f"year(streaming_date) - {base_year}"
        return F.expr(
            f"if({offset} BETWEEN 0 AND {_BITS_PER_LONG - 1}, shiftleft(1L, {offset}), 0)"
        )

    grouping_keys = ["streaming_year", "user_id"]
    pre_aggregated = materialize(
        viewings.withColumn("streaming_year", F.year("streaming_date"))
        .groupingSets(
            [[*_NON_YEAR_DIMENSIONS, key] for key in grouping_keys],
            *_NON_YEAR_DIMENSIONS,
            *grouping_keys,
        )
        .agg(
            F.sum("streaming_event_count").alias("total_events"),
            F.sum("streaming_time_sec").alias("total_seconds"),
            *(
                F.bit_or(year_bit(base_year)).alias(name)
                for name, base_year in year_masks.items()
            ),
        )
    )

    sum_exprs = [F.sum(name).alias(name) for name in ("total_events", "total_seconds")]
    totals = (
        pre_aggregated.filter("streaming_year IS NOT NULL")
        .cube(*GROUPING_ID_BITS)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_exprs)
    )
    viewer_counts = _viewer_counts(_drop_null_users(pre_aggregated), year_masks)
    grouped = union_all([totals, viewer_counts]).groupBy("rolled_up", *GROUPING_ID_BITS)
    return grouped.agg(*sum_exprs, sum_or_zero("count").alias("viewers"))


def top_assets(viewings: DataFrame, k: int = TOP_ASSETS) -> DataFrame:
    """Return the top `k` assets by minutes streamed for each year and `country_id`."""
    aggregations = {
        "total_minutes": sum_or_zero("minutes_streamed"),
        "total_events": F.count("*"),
        "viewers": F.count_distinct("user_id"),
    }
    asset_totals = (
        viewings.filter("country_id IS NOT NULL AND asset_id IS NOT NULL")
        .groupBy(F.year("streaming_date").alias("year"), "country_id", "asset_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    group_cols = ["year", "country_id"]
    ranked = top_per_group(
        asset_totals, group_cols, [F.desc("total_minutes"), "asset_id"], k, "asset_rank"
    )
    return ranked.select(*group_cols, "asset_rank", "asset_id", *aggregations)


def cohort_retention(viewings: DataFrame) -> DataFrame:
    """Compute monthly retention, with cohorts defined by each user's first viewing month."""
    cohort_age = F.months_between("month", "cohort_month").cast("int")
    # Every user is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        _drop_null_users(viewings)
        .select("user_id", _month())
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def sport_overlap(viewings: DataFrame) -> DataFrame:
    """Compute audience sizes, shared viewers and Jaccard similarity for overlapping sport pairs.

    Users are first grouped by the set of sports they watch, so pairs are generated once per
    distinct set rather than per user or viewing.
    """
    sport_set_counts = (
        _drop_null_users(viewings)
        .select("user_id", "sport_name")
        .distinct()
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("sport_name")).alias("sports"))
        .groupBy("sports")
        .count()
    )
    # Include self-pairs, which give each sport's audience size.
    pair_counts = materialize(
        sport_set_counts.select("*", F.posexplode("sports").alias("index", "sport_a"))
        .withColumn(
            "sport_b", F.expr("explode(slice(sports, index + 1, size(sports)))")
        )
        .groupBy("sport_a", "sport_b")
        .agg(F.sum("count").alias("shared_viewers"))
    )

    audience_sizes = pair_counts.filter("sport_a = sport_b").select(
        "sport_a", "shared_viewers"
    )
    overlaps = pair_counts.filter("sport_a != sport_b")
    for sport_col, viewers_col in (("sport_a", "viewers_a"), ("sport_b", "viewers_b")):
        overlaps = lookup_join(
            overlaps, audience_sizes.toDF(sport_col, viewers_col), [sport_col]
        )
    return overlaps.selectExpr(
        "sport_a",
        "sport_b",
        "viewers_a",
        "viewers_b",
        "shared_viewers",
        "shared_viewers / (viewers_a + viewers_b - shared_viewers) AS overlap",
    )


def monthly_sketches(viewings: DataFrame) -> DataFrame:
    """Compute the event count and a bounded-size distinct-viewer sketch per sport and month."""
    return (
        _drop_null_users(viewings)
        .groupBy("sport_pk", _month())
        .agg(
            F.count("*").alias("events"),
            distinct_sketch("user_id").alias("viewer_sketch"),
        )
    )


def viewers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up sketches to monthly, yearly and all-time events and estimated viewers per sport."""
    periods = [
        F.date_format("month", "yyyy-MM"),
        F.date_format("month", "yyyy"),
        F.lit("all"),
    ]
    approx_viewers = distinct_estimate("viewer_sketch")
    return (
        sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("sport_pk", "period")
        .agg(F.sum("events").alias("total_events"), approx_viewers.alias("viewers"))
    )


def _viewer_counts(user_years: DataFrame, year_masks: dict[str, int]) -> DataFrame:
    """Return partial user counts that sum to the distinct viewers of each cube row."""
    rollup_cols = ("sport_pk", "device_type")
    subsets = [(), rollup_cols[:1], rollup_cols[1:], rollup_cols]
    grouping_id = sum(F.grouping(name) * GROUPING_ID_BITS[name] for name in rollup_cols)
    mask_counts = (
        user_years.groupingSets(
            [["user_id", "country_pk", *subset] for subset in subsets],
            "user_id",
            *_NON_YEAR_DIMENSIONS,
        )
        .agg(
            grouping_id.alias("rolled_up"),
            *(F.bit_or(name).alias(name) for name in year_masks),
        )
        .groupBy("rolled_up", *_NON_YEAR_DIMENSIONS, *year_masks)
        .count()
    )
    # Emit each count for every year in its bitmask and for its country, plus both NULL rollups.
    bit_positions = f"sequence(0, {_BITS_PER_LONG - 1})"
    active_years = (
        F.expr(
            f"transform(filter({bit_positions}, bit -> bit_get({name}, bit) = 1), bit -> {base_year} + bit)"
        )
        for name, base_year in year_masks.items()
    )
    counts = mask_counts.withColumn(
        "streaming_year", F.explode(F.concat(*active_years, F.lit([None])))
    ).withColumn("country_pk", F.expr("explode(array(country_pk, NULL))"))
    rollup_bits = (
        F.isnull(name).cast("int") * GROUPING_ID_BITS[name]
        for name in ("streaming_year", "country_pk")
    )
    return counts.withColumn("rolled_up", sum(rollup_bits, F.col("rolled_up")))


def _month() -> Column:
    return F.trunc("streaming_date", "month").alias("month")


def _drop_null_users(viewings: DataFrame) -> DataFrame:
    return viewings.filter("user_id IS NOT NULL")
