"""Restate the fact table after sport or country corrections, without re-reading the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import union_all
from martwright.operators.partitions import count_rows_by_partition
from martwright.operators.screens import KeyScreen
from martwright.plans.viewing.feeds import Feeds, assign_fact_keys
from martwright.plans.viewing.schema import (
    APPLIED_COUNTRY_MAP,
    APPLIED_SPORT_MAP,
    FACT,
    FACT_GRAIN,
    MEASURES,
    STAGING,
)
from martwright.plans.viewing.star import (
    Star,
    record_maps,
    require_staging,
    with_recorded_maps,
    with_stored_sports,
)
from martwright.schema import Table
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import rebalance_by_partition


def restate_fact(
    star: Star, asset_sports: DataFrame, user_countries: DataFrame
) -> DataFrame:
    """Restate the fact table by applying corrected mappings to the staged transactions.

    The mappings must be full snapshots: one `sport_name` per `asset_id` and one `country_id` per
    `user_id`. Existing fact rows and sports keep their surrogate keys, and new keys continue from
    the highest. Only changed year partitions are overwritten, and the operation is idempotent.

    Only transactions whose asset or user differs from the recorded mappings are reassigned. If
    another job has since written to the fact or staging table, all transactions are re-aggregated.

    Returns every fact row that existed before or after, with its `action`: 'inserted', 'updated',
    'unchanged', or 'deleted' (with both measures set to 0).
    """
    warehouse = star.warehouse
    require_staging(warehouse)
    sport_map = _cast_to_schema(asset_sports, APPLIED_SPORT_MAP)
    country_map = _cast_to_schema(user_countries, APPLIED_COUNTRY_MAP)
    current_fact = warehouse.read(FACT)
    staged = warehouse.read(STAGING)
    with warehouse.change() as change:
        inputs = {"assets": sport_map.selectExpr("sport_name AS sport")}
        feeds = with_stored_sports(change, inputs, star.calendar)
        feeds.asset_sports, feeds.user_countries = sport_map, country_map
        previous_feeds = with_recorded_maps(change, feeds)
        if previous_feeds is None:
            retractions, additions = current_fact, feeds.fact_cells(staged)
        else:
            changed_assets = _get_changed_keys(
                previous_feeds.asset_sports, sport_map, "asset_id"
            )
            changed_users = _get_changed_keys(
                previous_feeds.user_countries, country_map, "user_id"
            )
            if changed_assets.isEmpty() and changed_users.isEmpty():
                return current_fact.drop(FACT.partition_by).withColumn(
                    "action", F.lit("unchanged")
                )
            affected = _get_affected_transactions(staged, changed_assets, changed_users)
            retractions, additions = previous_feeds.fact_cells(
                affected
            ), feeds.fact_cells(affected)
        merged = materialize(_apply_fact_deltas(current_fact, retractions, additions))

        new_rows = merged.filter("fact_pk IS NULL").drop("fact_pk")
        inserted, max_key = assign_fact_keys(
            new_rows, after=warehouse.highest_key(FACT)
        )
        restated = union_all([merged.filter("fact_pk IS NOT NULL"), inserted])
        if changed_years := list(
            count_rows_by_partition(FACT, merged.filter("action != 'unchanged'"))
        ):
            rows_to_write = restated.filter(
                F.col(FACT.partition_by).isin(changed_years)
            ).filter("action != 'deleted'")
            change.replace(
                FACT,
                rebalance_by_partition(FACT, rows_to_write),
                changed_years,
                max_key,
            )
        record_maps(change, feeds)
    return restated.select("fact_pk", *FACT_GRAIN, *MEASURES, "action")


def _cast_to_schema(corrections: DataFrame, table: Table) -> DataFrame:
    return materialize(
        corrections.select(*(F.col(f.name).cast(f.type) for f in table.fields))
    )


def _get_changed_keys(
    old_map: DataFrame, new_map: DataFrame, key_col: str
) -> DataFrame:
    """Return the keys that were inserted, deleted or updated between two versions of a mapping."""
    signed = union_all(
        [old_map.withColumn("_sign", F.lit(-1)), new_map.withColumn("_sign", F.lit(1))]
    )
    net_changes = signed.groupBy(*new_map.columns).agg(F.sum("_sign").alias("_gain"))
    return materialize(net_changes.filter("_gain != 0").select(key_col))


def _get_affected_transactions(
    staged: DataFrame, assets: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each transaction for the given assets or users once; may include false positives."""
    asset_filter = KeyScreen.of(assets, ["asset_id"])
    user_filter = KeyScreen.of(users, ["user_id"])
    unmatched = asset_filter.failing(staged, ["asset_id"])
    return asset_filter.passing(staged, ["asset_id"]).union(
        user_filter.passing(unmatched, ["user_id"])
    )


def _apply_fact_deltas(
    current_fact: DataFrame, retractions: DataFrame, additions: DataFrame
) -> DataFrame:
    """Subtract `retractions`, add `additions`, and label each fact row with its `action`."""
    grain_cols = [FACT.partition_by, *FACT_GRAIN]
    dfs = [
        current_fact.withColumn("before", F.struct(*MEASURES)),
        retractions.select(
            *grain_cols, *((-F.col(name)).alias(name) for name in MEASURES)
        ),
        additions,
    ]
    merged = (
        union_all(dfs)
        .groupBy(*grain_cols)
        .agg(
            F.max("fact_pk").alias("fact_pk"),
            F.struct(*(F.max(f"before.{name}").alias(name) for name in MEASURES)).alias(
                "before"
            ),
            *(F.sum(name).alias(name) for name in MEASURES),
        )
    )
    action = (
        F.when(F.col("streaming_event_count") == 0, "deleted")
        .when(F.isnull("fact_pk"), "inserted")
        .when(F.col("before") != F.struct(*MEASURES), "updated")
        .otherwise("unchanged")
    )
    return merged.select(*grain_cols, "fact_pk", *MEASURES, action.alias("action"))
