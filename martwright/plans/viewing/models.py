"""Models trained on viewing history: demand forecasting, churn prediction and segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.forecasting import forecast_daily_counts
from martwright.plans.viewing.dimensions import Calendar
from martwright.plans.viewing.feeds import aggregate_measures
from martwright.plans.viewing.schema import UNKNOWN_MEMBER
from martwright.sources.scratch import materialize

DEFAULT_CUTOFF = date(2025, 1, 1)
SEGMENTS = 8

# A viewer is considered churned after this many months of inactivity.
CHURN_MONTHS = 6


def forecast_demand(facts: DataFrame, calendar: Calendar) -> DataFrame:
    """Forecast daily events per sport for the calendar's last year, training on earlier years."""
    daily_counts = aggregate_measures(
        facts.filter("sport_name IS NOT NULL"), "sport_name", "streaming_date"
    )
    daily_counts = materialize(
        daily_counts.selectExpr(
            "sport_name", "streaming_date AS full_date", "streaming_event_count AS n"
        )
    )
    forecast_year = calendar.last_years(1)
    forecasts = forecast_daily_counts(
        daily_counts,
        "sport_name",
        "full_date",
        "n",
        calendar.first,
        forecast_year.first,
        forecast_year.last,
    )
    return forecasts.join(daily_counts, ["sport_name", "full_date"], "left").selectExpr(
        "sport_name",
        "full_date",
        "coalesce(n, 0) AS actual_events",
        "forecast AS forecast_events",
    )


def predict_churn(transactions: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Predict six-month churn probability for viewers active in the six months before `cutoff`.

    Trains a logistic regression on all viewers' earlier six-month periods. `cutoff` must be the
    first day of a month. Later viewings are only used to report the actual outcome in `lapsed`.
    """
    period_features = materialize(_build_viewer_period_features(transactions, cutoff))
    period_features = period_features.withColumn(
        "features", array_to_vector("features")
    )
    training_df = period_features.filter("period < -1").withColumn(
        "label", F.col("lapsed").cast("double")
    )
    scoring_df = period_features.filter("period = -1")

    (churn_rate,) = training_df.agg(F.avg("label")).first()
    if churn_rate in (None, 0.0, 1.0):
        predictions = scoring_df
        probability = F.lit(0.5 if churn_rate is None else churn_rate)
    else:
        model = LogisticRegression(maxIter=20, regParam=0.001, tol=1e-4).fit(
            training_df
        )
        predictions = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    return predictions.select(
        "user_id",
        F.col("events").alias("recent_events"),
        "lapsed",
        probability.alias("lapse_probability"),
    )


def segment(
    viewings: DataFrame, num_sports: int, num_segments: int = SEGMENTS
) -> DataFrame:
    """Cluster viewers with k-means, using each sport's share of their viewings as features."""
    valid_viewings = viewings.filter(
        f"user_id IS NOT NULL AND sport_pk != {UNKNOWN_MEMBER}"
    )
    user_events = (
        valid_viewings.groupBy("user_id", "sport_pk")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("total_events"),
            F.map_from_entries(F.collect_list(F.struct("sport_pk", "count"))).alias(
                "events"
            ),
        )
    )
    shares_expr = f"transform(sequence(1L, {num_sports}), pk -> coalesce(events[pk], 0) / total_events)"
    profiles = materialize(
        user_events.selectExpr("user_id", "total_events", f"{shares_expr} AS features")
    )
    if profiles.isEmpty():
        return profiles.select("user_id", "total_events", F.lit(1).alias("segment"))

    profiles = profiles.withColumn("features", array_to_vector("features"))
    model = KMeans(k=num_segments, maxIter=100, tol=1e-3, seed=0).fit(profiles)
    predictions = model.transform(profiles)
    return predictions.selectExpr(
        "user_id", "total_events", "prediction + 1 AS segment"
    )


def _build_viewer_period_features(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Build one row per viewer and active six-month period, where `period` -1 ends at `cutoff`.

    `features` covers activity up to the end of the period; `lapsed` flags inactivity in the next.
    """
    month_offset = f"(year(streaming_date) - {cutoff.year}) * 12 + month(streaming_date) - {cutoff.month}"
    with_period = transactions.filter("user_id IS NOT NULL").withColumn(
        "period", F.expr(f"int(floor(({month_offset}) / {CHURN_MONTHS}))")
    )
    period_activity = (
        with_period.filter("period <= 0")
        .groupBy("user_id", "period")
        .agg(
            F.count("*").alias("events"),
            F.min("streaming_date").alias("first_day"),
            F.max("streaming_date").alias("last_day"),
        )
    )

    user_window = Window.partitionBy("user_id").orderBy("period")
    period_end = F.add_months(F.lit(cutoff), (F.col("period") + 1) * CHURN_MONTHS)
    days_inactive = F.datediff(period_end, "last_day")
    tenure_days = F.datediff("last_day", F.min("first_day").over(user_window))
    cumulative_events = F.sum("events").over(user_window)
    # Events expected since the last viewing, based on the viewer's historical rate.
    expected_events = (
        days_inactive * cumulative_events / (tenure_days + 30 * CHURN_MONTHS)
    )
    features = (
        F.col("events"),
        cumulative_events,
        tenure_days,
        days_inactive,
        expected_events,
    )
    is_retained = F.lead("period").over(user_window).eqNullSafe(F.col("period") + 1)
    return period_activity.select(
        "user_id",
        "period",
        "events",
        F.array(*map(F.log1p, features)).alias("features"),
        (~is_retained).alias("lapsed"),
    )
