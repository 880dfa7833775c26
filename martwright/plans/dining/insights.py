"""Additional sales reports by location, meal, server and customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import to_report_decimal, rounded_ratio, sum_or_zero
from martwright.functions.parsing import parse_decimal, parse_mixed_date
from martwright.operators.periods import build_scd2_history
from martwright.operators.ranking import (
    quantile_scores,
    with_median_contribution,
    with_rank,
)
from martwright.plans.dining import schema
from martwright.plans.dining.sales import (
    gross_amount,
    net_amount,
    paid_amount,
    visit_year,
)
from martwright.schema import RATE
from martwright.sources.scratch import materialize

SCORE_LEVELS = 5
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Maps each payment method id to its revenue column.
_METHOD_COLUMNS = {1: "mobile_net", 2: "cash_net", 3: "card_net"}


def revenue_rollup(sales: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Roll up yearly visits and amounts by restaurant, city, state and overall.

    Sales are pre-aggregated by restaurant so that only the totals are expanded per grouping set.
    """
    yearly_totals = sales.groupBy("rest_id", visit_year()).agg(
        F.count_if("is_first_sale").alias("visits"),
        F.sum(gross_amount()).alias("gross"),
        F.sum(net_amount()).alias("net"),
        F.sum(paid_amount()).alias("total_paid"),
    )
    keys = ["year", "state", "city", "rest_name"]
    grouping_sets = [keys[:depth] for depth in range(1, len(keys) + 1)]
    grain = F.get(
        F.lit(["restaurant", "city", "state", "all"]), F.bit_count(F.grouping_id())
    )
    totals = (
        yearly_totals.join(restaurants, "rest_id")
        .groupingSets(grouping_sets, *keys)
        .agg(
            grain.alias("grain"),
            F.sum("visits").alias("visits"),
            to_report_decimal(F.sum("gross")).alias("gross"),
            to_report_decimal(F.sum("net"), 4).alias("net"),
            to_report_decimal(F.sum("total_paid")).alias("total_paid"),
        )
    )
    return totals.select("grain", *keys, "visits", "gross", "net", "total_paid")


def meal_payment_mix(sales: DataFrame) -> DataFrame:
    """Total visits, alcohol visits and revenue by payment method per restaurant, year and meal."""
    revenue_by_method = (
        to_report_decimal(
            sum_or_zero(F.when(F.col("method_id") == method, net_amount())), 4
        ).alias(name)
        for method, name in _METHOD_COLUMNS.items()
    )
    meal_names = F.create_map(
        *(F.lit(part) for meal in schema.MEALS.items() for part in meal)
    )
    meal_name = meal_names[F.col("meal_type")].alias("meal_name")
    return sales.groupBy("rest_id", visit_year(), meal_name).agg(
        F.count_if("is_first_sale").alias("visits"),
        F.count_if(F.expr("is_first_sale AND ordered_alcohol")).alias("alcohol_visits"),
        *revenue_by_method,
    )


def server_tip_ranking(sales: DataFrame) -> DataFrame:
    """Rank each restaurant's servers by tip rate (tips / gross), with exact median wait times."""
    server_keys = ["rest_id", "server_id"]
    totals_by_wait = (
        sales.dropna(subset=["server_id"])
        .groupBy(*server_keys, "wait_time")
        .agg(
            F.count_if("is_first_sale").alias("visits"),
            F.sum("tip").alias("tips"),
            F.sum(gross_amount()).alias("gross"),
        )
    )
    server_stats = (
        with_median_contribution(
            totals_by_wait, server_keys, "wait_time", "visits", "share"
        )
        .groupBy(*server_keys)
        .agg(
            F.sum("visits").alias("visits"),
            to_report_decimal(F.sum("tips")).alias("total_tips"),
            to_report_decimal(F.sum("gross")).alias("gross"),
            rounded_ratio(F.sum("tips"), F.sum("gross"), 4).alias("tip_rate"),
            F.sum("share").alias("median_wait"),
        )
    )
    return with_rank(materialize(server_stats), ["rest_id"], "tip_rate", "tip_rank")


def customer_value_scores(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores of 1 to 5 for customers with visits."""
    # Keep anonymous visits as one null-key row so they count toward the overall latest visit date.
    totals = materialize(
        sales.groupBy("cust_id").agg(
            F.max(F.unix_date("visit_date")).alias("last_day"),
            F.count_if("is_first_sale").alias("visits"),
            to_report_decimal(sum_or_zero(net_amount()), 4).alias("net_spent"),
        )
    )
    customer_totals = totals.dropna(subset=["cust_id"])
    measures = {
        "recency_score": F.col("last_day"),
        "frequency_score": F.col("visits"),
        "spend_score": F.col("net_spent"),
    }
    latest_day = totals.agg(F.max("last_day")).scalar()
    scored = quantile_scores(customer_totals, measures, SCORE_LEVELS)
    return scored.join(customers.select("cust_id", "loyalty_member"), "cust_id").select(
        "cust_id",
        "loyalty_member",
        (latest_day - F.col("last_day")).alias("days_since"),
        "visits",
        "net_spent",
        *measures,
    )


def visit_quantiles(sales: DataFrame) -> DataFrame:
    """Compute approximate quantiles of wait time and gross bill per restaurant and meal."""

    def quantiles_in_hundredths(value: Column) -> Column:
        return F.percentile_approx(
            (value.cast("decimal(16, 2)") * 100).cast("bigint"),
            list(QUANTILES.values()),
            QUANTILE_ACCURACY,
        )

    group_keys = ["rest_id", "meal_type"]
    summaries = sales.groupBy(*group_keys).agg(
        F.count("*").alias("visits"),
        quantiles_in_hundredths(F.col("wait_time")).alias("wait_time"),
        quantiles_in_hundredths(gross_amount()).alias("gross"),
    )
    quantile_columns = (
        F.expr(f"CAST(hundredths[{index}] * 0.01 AS decimal(18, 2)) AS {name}")
        for index, name in enumerate(QUANTILES)
    )
    unpivoted = summaries.unpivot(
        [*group_keys, "visits"], ["wait_time", "gross"], "measure", "hundredths"
    )
    return unpivoted.select(*group_keys, "measure", "visits", *quantile_columns)


def pay_history(raw_visits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of employee hourly rates, using each day's last valid rate."""
    # Raw values repeat throughout a day, so group first to avoid parsing them for every line.
    raw_rates = raw_visits.filter("server_emp_id != ''")
    raw_rates = raw_rates.groupBy("server_emp_id", "visit_date", "hourly_rate").agg(
        F.max("line_no").alias("line_no")
    )
    parsed_fields = F.struct(
        parse_mixed_date(F.col("visit_date")).alias("day"),
        parse_decimal(F.col("hourly_rate"), RATE).alias("rate"),
    )
    parsed_rates = raw_rates.select(
        "server_emp_id", "line_no", F.inline(F.array(parsed_fields))
    )
    daily_rates = (
        parsed_rates.filter("day IS NOT NULL AND rate >= 0")
        .groupBy("server_emp_id", "day")
        .agg(F.max_by("rate", "line_no").alias("hourly_rate"))
    )
    return build_scd2_history(daily_rates, "server_emp_id", "day", "hourly_rate")
