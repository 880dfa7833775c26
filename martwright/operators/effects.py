"""An additive model of categorical effects, fitted with aggregations and applied with lookup joins.

Coefficients are stored as DataFrames, so high-cardinality factors such as customer are supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialize

# Shrinkage prior: the number of zero-effect pseudo-observations added to each level.
PRIOR_ROWS = 3


@dataclass(frozen=True)
class Effects:
    """A global mean (None if there was no training data) and a coefficient table per factor."""

    mean: float | None
    tables: tuple[tuple[Sequence[str], DataFrame], ...] = ()

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. A null or unseen level has no effect."""
        predictions_df = df.withColumn(output_col, F.lit(self.mean).cast("double"))
        for factor, effects_df in self.tables:
            predictions_df = lookup_join(
                predictions_df, effects_df, factor, sample_from=df
            )
            adjusted = F.col(output_col) + F.coalesce("_effect", F.lit(0.0))
            predictions_df = predictions_df.withColumn(output_col, adjusted).drop(
                "_effect"
            )
        return predictions_df


def fit_effects(
    train_df: DataFrame, target: Column, factors: Sequence[Sequence[str]]
) -> Effects:
    """Fit each factor (a list of columns) to the residuals of the preceding factors.

    The training data is scanned once. Rows with a null target are ignored.
    """
    columns = dict.fromkeys(column for factor in factors for column in factor)
    stats_df = train_df.groupBy(*columns).agg(
        F.sum(target).alias("_sum"), F.count(target).alias("_n")
    )
    stats_df = materialize(stats_df.filter("_n > 0"))
    (mean,) = stats_df.agg(F.sum("_sum") / F.sum("_n")).first()

    model = Effects(mean)
    effect = F.expr(f"sum(_sum - _n * _estimate) / (sum(_n) + {PRIOR_ROWS}) AS _effect")
    for factor in factors:
        predictions_df = model.predict(
            stats_df.dropna(subset=list(factor)), "_estimate"
        )
        effects_df = materialize(predictions_df.groupBy(*factor).agg(effect))
        model = Effects(mean, (*model.tables, (factor, effects_df)))
    return model
