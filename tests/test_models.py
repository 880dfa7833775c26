"""Test that the models beat naive baselines on holdout data, without data leakage."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.plans.dining import models as dining_models
from martwright.plans.dining import queries as dining
from martwright.plans.dining.extract import Extract
from martwright.plans.statements import load_statement
from martwright.plans.viewing import models as viewing_models
from martwright.plans.viewing import queries as viewing
from martwright.plans.viewing.feeds import Feeds
from martwright.plans.viewing.recommendations import AFFINITY_PRIOR, recommend
from martwright.sources.inputs import InputFolder
from tests import samples
from tests.support import query_single_row, connect_duckdb, rows

PREDICTION_CONSTRAINTS = {
    dining.impute_party_size: "estimated_size >= 1",
    dining.predict_tips: "predicted_tip BETWEEN 0 AND 1e12",
    viewing.forecast_sport_demand: "forecast_events BETWEEN 0 AND 1e6",
    viewing.predict_viewer_lapse: "lapse_probability BETWEEN 0 AND 1",
    viewing.recommend_assets: "rec_rank BETWEEN 1 AND 10",
    viewing.segment_viewers: "segment BETWEEN 1 AND 8",
}


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def inputs(spark, sample_dir):
    return InputFolder(spark, sample_dir, samples.INPUTS.values())


@pytest.mark.parametrize("query", PREDICTION_CONSTRAINTS)
def test_predictions_in_range_on_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, query
):
    in_range_df = (
        query(spark, awkward_dir).selectExpr(PREDICTION_CONSTRAINTS[query]).distinct()
    )
    assert rows(in_range_df) == [(True,)]
    assert query(spark, empty_dir).isEmpty()


def test_party_size_imputation_beats_median_baseline(spark, folder):
    metrics = query_single_row(
        dining.impute_party_size(spark, folder),
        folder,
        """
-- Uses: dining_load
SELECT
    count(*) FILTER (recorded_size <> party_size OR estimated_size IS NULL) AS wrong,
    avg(abs(estimated_size - recorded_size)) / avg(abs(recorded_size - (
        SELECT median(party_size) FROM dining_load ANTI JOIN result USING (visit_id)
    ))) AS error_ratio
FROM dining_load
LEFT JOIN result USING (visit_id)
WHERE year(visit_date) >= 2025""",
    )
    assert metrics["wrong"] == 0 and metrics["error_ratio"] < 0.4


def test_tip_predictions_beat_mean_baseline(spark, folder):
    metrics = query_single_row(
        dining.predict_tips(spark, folder),
        folder,
        """
-- Uses: loaded_sales
SELECT
    count(*) FILTER (result.tip IS DISTINCT FROM held_out.tip) AS wrong,
    sqrt(avg((predicted_tip - result.tip) ^ 2) / avg(
        (result.tip - (SELECT avg(tip) FROM loaded_sales WHERE year < 2025)) ^ 2
    )) AS error_ratio
FROM (FROM loaded_sales WHERE year >= 2025) held_out
FULL JOIN result USING (visit_id)""",
    )
    assert metrics["wrong"] == 0 and metrics["error_ratio"] < 0.4


def test_party_size_defaults_to_one_and_tip_to_zero_without_training_data(spark):
    extract = Extract(samples.inputs(spark, raw_visits=[{"visit_date": "2025-01-01"}]))
    sizes_df = dining_models.estimate_party_sizes(
        extract.visits(*dining_models.SIZE_COLUMNS)
    )
    tips_df = dining_models.predict_tips(extract.visits(*dining_models.TIP_COLUMNS))
    assert (rows(sizes_df), rows(tips_df)) == ([(1, 2, 1)], [(1, 8, 0.0)])


@pytest.mark.parametrize(
    ("model", "columns", "target"),
    [
        (
            dining_models.estimate_party_sizes,
            dining_models.SIZE_COLUMNS,
            "recorded_size",
        ),
        (dining_models.predict_tips, dining_models.TIP_COLUMNS, "tip"),
    ],
)
def test_holdout_targets_do_not_leak_into_dining_models(inputs, model, columns, target):
    visits_df = Extract(inputs).visits(*columns)
    perturbed_df = visits_df.withColumn(
        target, F.expr(f"{target} * if(year(visit_date) >= 2025, 9, 1)")
    )
    assert np.allclose(
        rows(model(visits_df).drop(target)), rows(model(perturbed_df).drop(target))
    )


def test_holdout_events_do_not_leak_into_viewing_models(inputs):
    feeds = Feeds(inputs)
    before_cutoff = F.col("streaming_date") < date(2025, 1, 1)

    def get_predictions(staged_df):
        facts_df = feeds.viewings("sport_name", of=staged_df)
        demand_df = viewing_models.forecast_demand(facts_df, feeds.calendar)
        churn_df = viewing_models.predict_churn(staged_df)
        return (
            rows(demand_df, "sport_name", "full_date", F.round("forecast_events", 6)),
            rows(churn_df, "user_id", F.round("lapse_probability", 6)),
            rows(recommend(feeds.described("sport_pk", of=staged_df))),
        )

    assert get_predictions(feeds.staged) == get_predictions(
        feeds.staged.where(before_cutoff)
    )


def test_demand_forecast_beats_prior_year_mean_baseline(spark, data_root):
    folder = str(data_root / "sf0.1")
    metrics = query_single_row(
        viewing.forecast_sport_demand(spark, folder),
        folder,
        """
-- Uses: rolling_daily_viewing
SELECT
    count(*) FILTER (actual_events IS DISTINCT FROM day_events) AS wrong,
    avg(abs(forecast_events - day_events)) / avg(abs(usual - day_events)) AS error_ratio
FROM (
    SELECT
        *,
        avg(day_events) FILTER (year(full_date) = 2024) OVER (PARTITION BY sport_name) AS usual
    FROM rolling_daily_viewing
    QUALIFY year(full_date) = 2025
)
FULL JOIN result USING (sport_name, full_date)""",
    )
    assert metrics["wrong"] == 0 and metrics["error_ratio"] < 0.7


def test_churn_model_exceeds_auc_threshold(spark, folder):
    metrics = query_single_row(
        viewing.predict_viewer_lapse(spark, folder),
        folder,
        """
-- Uses: stage_transactions
SELECT
    count(*) FILTER ((recent, silent) IS DISTINCT FROM (recent_events, lapsed)) AS wrong,
    (
        SELECT avg((1 + sign(gone.lapse_probability - stayed.lapse_probability)) / 2)
        FROM result gone JOIN result stayed ON gone.lapsed > stayed.lapsed
    ) AS pairs_in_order
FROM (
    SELECT
        user_id,
        count(*) FILTER (streaming_date BETWEEN '2024-07-01' AND '2024-12-31') AS recent,
        count(*) FILTER (streaming_date BETWEEN '2025-01-01' AND '2025-06-30') = 0 AS silent
    FROM stage_transactions
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING recent > 0
)
FULL JOIN result USING (user_id)""",
    )
    assert metrics["wrong"] == 0 and metrics["pairs_in_order"] > 0.75


RECOMMENDATION_SCORES_SQL = """
-- Uses: stage_transactions
WITH history AS (
    SELECT DISTINCT user_id, asset_id FROM stage_transactions
    WHERE year(streaming_date) < 2025 AND user_id IS NOT NULL AND asset_id IS NOT NULL
),
later AS (SELECT user_id, asset_id FROM stage_transactions WHERE year(streaming_date) = 2025),
unwatched AS (
    SELECT
        user_id, asset_id,
        row_number() OVER (PARTITION BY user_id ORDER BY n DESC, asset_id) AS place
    FROM (SELECT asset_id, count(*) AS n, list(user_id) AS users FROM history GROUP BY asset_id)
    JOIN (SELECT DISTINCT user_id FROM history) ON NOT list_contains(users, user_id)
),
popular AS (FROM unwatched WHERE place <= 10)
SELECT
    (SELECT count(*) FROM popular) AS due,
    (SELECT count(*) FROM result) AS given,
    (SELECT count(*) FROM unwatched SEMI JOIN result USING (user_id, asset_id)) AS sound,
    (SELECT count(*) FROM popular p JOIN result r ON r.user_id = p.user_id AND rec_rank = place)
        AS ranked,
    (SELECT count(*) FROM result SEMI JOIN later USING (user_id, asset_id))
        / (SELECT count(*) FROM popular SEMI JOIN later USING (user_id, asset_id)) AS hit_ratio"""


def test_recommendations_beat_popularity_baseline(spark, folder):
    metrics = query_single_row(
        viewing.recommend_assets(spark, folder), folder, RECOMMENDATION_SCORES_SQL
    )
    assert metrics["due"] == metrics["given"] == metrics["sound"] == metrics["ranked"]
    assert metrics["hit_ratio"] > 1.5


def test_recommends_all_unwatched_assets_when_fewer_than_k(spark, awkward_dir):
    metrics = query_single_row(
        viewing.recommend_assets(spark, awkward_dir),
        awkward_dir,
        RECOMMENDATION_SCORES_SQL,
    )
    assert (
        0 < metrics["due"] == metrics["given"] == metrics["sound"] == metrics["ranked"]
    )


def test_recommendations_match_brute_force_scoring(inputs):
    transactions_df = Feeds(inputs).described("sport_pk")
    train_df = transactions_df.where("year(streaming_date) < 2025").dropna(
        subset=["user_id", "asset_id"]
    )
    history = set(rows(train_df, "user_id", "asset_id", "sport_pk"))
    viewer_counts = Counter((asset, sport) for _, asset, sport in history)
    user_sport_counts = Counter((user, sport) for user, _, sport in history)
    sport_counts = Counter(sport for _, _, sport in history)

    def get_top_assets(user):
        def score(asset, sport):
            affinity = (
                user_sport_counts[user, sport] / sport_counts[sport] * len(history)
            )
            return (AFFINITY_PRIOR + affinity) * viewer_counts[asset, sport]

        ranked = sorted(
            (-score(*item), item[0])
            for item in viewer_counts
            if (user, *item) not in history
        )
        return [
            (user, rank, asset) for rank, (_, asset) in enumerate(ranked[:2], start=1)
        ]

    expected = [
        row
        for user in sorted({user for user, _ in user_sport_counts})
        for row in get_top_assets(user)
    ]
    assert rows(recommend(transactions_df, k=2)) == expected


def test_segments_are_compact_and_assign_viewers_to_nearest_centroid(spark, folder):
    segments = (
        viewing.segment_viewers(spark, folder)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    viewings_sql = f"FROM ({load_statement('viewings')}) WHERE user_id IS NOT NULL AND sport_pk > 0"
    counts = (
        connect_duckdb(folder)
        .execute(viewings_sql)
        .df()
        .groupby(["user_id", "sport_pk"])
        .size()
    )
    counts = counts.unstack(fill_value=0).sort_index()
    assert counts.sum(axis=1).to_dict() == segments.total_events.to_dict()

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = segments.segment.to_numpy() - 1
    assert set(labels) == set(range(8))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(8)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[np.arange(len(labels)), labels].sum() < 0.7 * profiles.var(
        axis=0
    ).sum() * len(labels)
