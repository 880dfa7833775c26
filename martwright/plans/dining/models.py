"""Party size and tip models, trained on visits before a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.effects import fit_effects
from martwright.plans.dining.sales import gross_amount

DEFAULT_CUTOFF = date(2025, 1, 1)

SIZE_COLUMNS = (
    "visit_id",
    "rest_id",
    "visit_date",
    "meal_type",
    "food_bill",
    "recorded_size",
)
TIP_COLUMNS = (
    *("visit_id", "rest_id", "server_id", "visit_date", "wait_time", "meal_type"),
    *("food_bill", "alcohol_bill", "method_id", "tip"),
)

# Bucket width and maximum bucket index for wait times.
WAIT_STEP_MINUTES = 15
WAIT_STEPS = 3
_LARGEST_INT = 2**31 - 1


def estimate_party_sizes(visits: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Estimate the party size of visits that have no recorded size or fall on or after `cutoff`.

    The food bill is divided by the predicted bill per guest for that meal and restaurant. The
    model is fitted on a log scale to limit the influence of outliers such as mistyped bills.
    """
    is_training = F.col("visit_date") < cutoff
    food_bill = F.col("food_bill").cast("double")
    log_price = F.log(food_bill / F.col("recorded_size"))
    model = fit_effects(
        visits.filter(is_training), log_price, [["meal_type"], ["rest_id"]]
    )

    predictions = model.predict(
        visits.filter(~is_training | F.col("recorded_size").isNull()), "log_price"
    )
    guest_count = F.greatest(F.round(food_bill / F.exp("log_price")), F.lit(1))
    estimated_size = F.least(guest_count, F.lit(_LARGEST_INT)).cast("int")
    return predictions.select(
        "visit_id", "recorded_size", estimated_size.alias("estimated_size")
    )


def predict_tips(visits: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Predict tips for visits on or after `cutoff` as a fitted tip rate times the gross bill.

    The features are service type, meal type, payment method, wait time, server and restaurant.
    """
    features = visits.withColumns(
        {
            "is_served": F.col("server_id").isNotNull(),
            "wait_step": F.expr(
                f"least(wait_time DIV {WAIT_STEP_MINUTES}, {WAIT_STEPS})"
            ),
        }
    )
    is_training = F.col("visit_date") < cutoff
    gross = gross_amount().cast("double")
    # Cap the tip rate at 100% to limit the influence of mistyped tips on the model.
    tip_rate = F.when(gross > 0, F.least(F.col("tip") / gross, F.lit(1.0)))
    factors = [
        ["is_served", "meal_type"],
        ["is_served", "method_id", "wait_step"],
        ["server_id"],
    ]
    model = fit_effects(features.filter(is_training), tip_rate, [*factors, ["rest_id"]])

    predicted_tip = gross * F.greatest("share", F.lit(0.0))
    predictions = model.predict(features.filter(~is_training), "share")
    return predictions.select("visit_id", "tip", predicted_tip.alias("predicted_tip"))
