"""Single-call entry points that run the viewing jobs on a directory of raw inputs.

Queries that write tables use a temporary warehouse in shared scratch space. The others read
directly from the feeds and return the same rows as they would from a loaded star schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.sketches import find_heavy_hitters
from martwright.plans.viewing import (
    audience,
    dimensions,
    models,
    ranges,
    recommendations,
    schema,
    staging,
)
from martwright.plans.viewing.dimensions import CALENDAR, Calendar
from martwright.plans.viewing.feeds import (
    Feeds,
    aggregate_measures,
    assign_fact_keys,
    without_csv_feed,
)
from martwright.plans.viewing.ranges import YearRanges
from martwright.sources.inputs import InputFolder
from martwright.sources.jdbc import Database
from martwright.sources.warehouse import Warehouse


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, union and deduplicate both transaction feeds; the operational feed takes precedence."""
    return _build_feeds(spark, data_dir).staged


def map_users_to_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each subscriber to a single country via postal code and city."""
    return _build_feeds(spark, data_dir).user_countries


def build_dim_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's distinct sports, with surrogate keys assigned in name order."""
    return _build_feeds(spark, data_dir).dim_sport.rows


def map_assets_to_sports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each asset to one sport, and write the sport dimension and conflicting catalogue rows."""
    feeds = _build_feeds(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.change() as change:
        conflicts = dimensions.get_conflicting_assets(
            feeds.inputs["assets"], feeds.asset_sports
        )
        change.save("overruled_asset", conflicts)
        change.replace(schema.DIM_SPORT, feeds.dim_sport.rows)
    return dimensions.asset_sport_keys(feeds.asset_sports, feeds.dim_sport.rows)


def append_new_transactions(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Stage the operational feed, append the CSV feed, and return each CSV line's load outcome.

    The feed is delivered repeatedly to simulate sender retries; only the first delivery adds rows.
    """
    inputs = _inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.change() as change:
        staging.replace_staging(change, Feeds(without_csv_feed(inputs)).staged)
    outcomes = [
        staging.append_delivery(warehouse, inputs["csv_txns"])
        for _ in range(deliveries)
    ]
    return outcomes[0]


def write_fact_year_ranges(
    spark: SparkSession, data_dir: str, year_ranges: YearRanges | None = None
) -> DataFrame:
    """Write the fact table partitioned by year range, and return a summary of each partition."""
    warehouse = Warehouse.temporary(spark)
    fact = assign_fact_keys(_build_feeds(spark, data_dir).fact_cells())
    ranges.write_ranges(warehouse, fact.rows, year_ranges or YearRanges())
    return ranges.summarize_ranges(warehouse)


def publish_fact_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    publications: int = 2,
) -> DataFrame:
    """Publish the fact table to a relational database, overwriting it each time, and read it back.

    `database` defaults to the one configured on the session, falling back to an embedded database.
    """
    target = database or Database.of_session(spark)
    fact, max_key = assign_fact_keys(_build_feeds(spark, data_dir).fact_cells())
    for _ in range(publications):
        target.publish(schema.FACT.name, fact)
    return target.read(spark, schema.FACT.name, "fact_pk", 1, max_key)


def viewing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube events, seconds and exact distinct viewers by year, country, sport and device."""
    feeds = _build_feeds(spark, data_dir)
    return audience.cube(feeds.viewings("country_pk", "sport_pk"), feeds.calendar)


def top_assets_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most watched assets for each country and year."""
    return audience.top_assets(_build_feeds(spark, data_dir).viewings("country_id"))


def viewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention, with cohorts defined by each user's first viewing month."""
    return audience.cohort_retention(_build_feeds(spark, data_dir).viewings())


def sport_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise audience overlap between sports."""
    return audience.sport_overlap(_build_feeds(spark, data_dir).viewings("sport_name"))


def approx_viewers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per sport and month, and estimate monthly, yearly and all-time viewers."""
    warehouse = Warehouse.temporary(spark)
    sketches = audience.monthly_sketches(
        _build_feeds(spark, data_dir).viewings("sport_pk")
    )
    warehouse.save({"viewer_sketch": sketches})
    return audience.viewers_by_period(warehouse.read("viewer_sketch"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter users and assets in the operational feed."""
    transactions = _inputs(spark, data_dir)["streaming_txns"]
    return find_heavy_hitters(
        transactions, ["user_id", "asset_id"], audience.HEAVY_HITTER_SHARE
    )


def forecast_sport_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily events per sport for the calendar's last year."""
    feeds = _build_feeds(spark, data_dir)
    return models.forecast_demand(feeds.viewings("sport_name"), feeds.calendar)


def predict_viewer_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently active viewer's churn probability for the next six months."""
    return models.predict_churn(_build_feeds(spark, data_dir).staged)


def recommend_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unwatched assets to each viewer."""
    return recommendations.recommend(
        _build_feeds(spark, data_dir).described("sport_pk")
    )


def segment_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into eight segments by the mix of sports they watch."""
    feeds = _build_feeds(spark, data_dir)
    return models.segment(feeds.viewings("sport_pk"), feeds.dim_sport.highest)


def _inputs(spark: SparkSession, data_dir: str) -> InputFolder:
    return InputFolder(spark, data_dir, schema.INPUTS)


def _build_feeds(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> Feeds:
    return Feeds(_inputs(spark, data_dir), calendar)


def _build_fact_with_sport_names(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    """Build fact rows by sport name, which avoids generating sport and fact surrogate keys."""
    attributes = ("country_pk", "sport_name", *names)
    viewings = _build_feeds(spark, data_dir).viewings(*attributes)
    return aggregate_measures(viewings, "streaming_date", "device_type", *attributes)
