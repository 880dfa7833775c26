"""Tests that approximate queries stay within their documented error bounds."""

import pytest

from martwright.operators.sketches import find_heavy_hitters
from martwright.plans.dining import queries as dining
from martwright.plans.viewing import queries as viewing
from tests.support import query_single_row, rows


@pytest.fixture(params=["sf0.01", "awkward_dir", "empty_dir"])
def folder(request, data_root):
    name = request.param
    return (
        str(data_root / name)
        if name.startswith("sf")
        else request.getfixturevalue(name)
    )


def test_viewer_estimates_are_within_tolerance_and_event_counts_exact(spark, folder):
    error_counts = query_single_row(
        viewing.approx_viewers_rollup(spark, folder),
        folder,
        """
-- Uses: viewings
SELECT
    count(*) FILTER (total_events IS DISTINCT FROM events) AS miscounted,
    count(*) FILTER (viewers < 1 OR abs(viewers - users) > greatest(0.05 * users, 2)) AS far_off
FROM (
    SELECT sport_pk, period, count(*) AS events, count(DISTINCT user_id) AS users
    FROM (
        SELECT *, unnest([strftime(streaming_date, '%Y-%m'), streaming_year::TEXT, 'all']) AS period
        FROM viewings
        WHERE user_id IS NOT NULL
    )
    GROUP BY sport_pk, period
)
FULL JOIN result USING (sport_pk, period)""",
    )
    assert error_counts == {"miscounted": 0, "far_off": 0}


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    error_counts = query_single_row(
        dining.approx_visit_quantiles(spark, folder),
        folder,
        """
-- Uses: loaded_sales
SELECT count(*) FILTER (is_sound IS NOT TRUE) AS unsound
FROM (
    SELECT
        count(*) = min(visits) AND bool_or(observed = estimate)
        AND count(*) FILTER (observed < estimate) <= (q + 0.002) * count(*)
        AND count(*) FILTER (observed <= estimate) >= (q - 0.002) * count(*) AS is_sound
    FROM (
        SELECT *, unnest(['wait_time', 'gross']) AS measure, unnest([wait_time, gross]) AS observed
        FROM loaded_sales
    )
    FULL JOIN (
        SELECT *, unnest([0.5, 0.9, 0.99]) AS q, unnest([p50, p90, p99]) AS estimate FROM result
    ) USING (rest_id, meal_type, measure)
    GROUP BY rest_id, meal_type, measure, q
)""",
    )
    assert error_counts == {"unsound": 0}


def test_finds_all_heavy_hitter_users_and_assets(spark, folder):
    error_counts = query_single_row(
        viewing.approx_heavy_keys(spark, folder),
        folder,
        """
SELECT
    count(*) FILTER (held >= 0.001 * total AND estimated_rows IS NULL) AS missed,
    count(estimated_rows) FILTER (coalesce(held, 0) < 0.0005 * total_rows) AS light,
    count(*) FILTER (abs(estimated_rows - held) > 0.0005 * total OR total_rows <> total) AS far_off
FROM (
    SELECT
        column_name, key_value, count(*) AS held, sum(held) OVER (PARTITION BY column_name) AS total
    FROM streaming_txns UNPIVOT (key_value FOR column_name IN (user_id, asset_id))
    GROUP BY column_name, key_value
)
FULL JOIN result USING (column_name, key_value)""",
    )
    assert error_counts == {"missed": 0, "light": 0, "far_off": 0}


def test_finds_key_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 1 THEN '' WHEN id % 3000 IN (0, 2, 3) THEN 'just heavy'
        WHEN id % 3000 = 5 THEN 'light' ELSE string(id) END AS k"""
    result_df = find_heavy_hitters(
        spark.range(1_500_000, numPartitions=70).selectExpr(key_expr), ["k"], 0.001
    )
    (_, hot_key, hot_count, _), (_, threshold_key, threshold_count, total) = rows(
        result_df
    )
    assert (hot_key, threshold_key, total) == ("", "just heavy", 1_500_000)
    assert 0 <= hot_count - 500_000 < 750 and 0 <= threshold_count - 1500 < 750
