"""Forecast daily counts for many time series in parallel."""

from __future__ import annotations

import sys
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAYS_PER_YEAR = 365.25
YEARLY_HARMONICS = 3
# Half-life of the exponential decay that down-weights older observations.
HALF_LIFE_YEARS = 1.5
# Growth slows over time, so only this fraction of the fitted trend is extrapolated.
TREND_DAMPING = 0.3
# L2 penalty that keeps the coefficients of a nearly empty series finite.
RIDGE = 5.0
NEWTON_STEPS = 25


def forecast_daily_counts(
    df: DataFrame,
    series_col: str,
    date_col: str,
    count_col: str,
    train_start: date,
    start: date,
    end: date,
) -> DataFrame:
    """Return a daily `forecast` from `start` to `end` inclusive for each string in `series_col`.

    Fits a Poisson regression per series on trend, weekday and yearly seasonality, using the days
    from `train_start` up to but excluding `start`; missing days count as 0. Counts are
    pre-aggregated in Spark, so a task receives at most one row per series and day.
    """
    train_days = (start - train_start).days
    total_days = (end - train_start).days + 1
    indexed_df = df.select(
        series_col, F.datediff(date_col, F.lit(train_start)).alias("index"), count_col
    )
    history_df = indexed_df.filter(F.col("index").between(0, train_days - 1))
    daily_df = history_df.groupBy(series_col, "index").agg(
        F.sum(count_col).alias("count")
    )

    def forecast_series(history: pa.Table) -> pa.Table:
        counts = np.zeros(train_days)
        counts[history["index"].to_numpy()] = history["count"].to_numpy()
        horizon = np.arange(train_days, total_days, dtype=np.int32)
        series_ids = pa.repeat(history[series_col][0], len(horizon))
        return pa.table(
            {
                series_col: series_ids,
                "index": horizon,
                "forecast": _extrapolate(counts, total_days),
            }
        )

    schema = f"`{series_col}` string, index int, forecast double"
    forecasts_df = daily_df.groupBy(series_col).applyInArrow(forecast_series, schema)
    return forecasts_df.select(
        series_col, F.date_add(F.lit(train_start), "index").alias(date_col), "forecast"
    )


def _extrapolate(counts: np.ndarray, total_days: int) -> np.ndarray:
    """Fit the observed counts and return the expected counts for the remaining days."""
    index = np.arange(total_days)
    years = (index - len(counts)) / DAYS_PER_YEAR
    angles = 2 * np.pi * np.outer(years, np.arange(1, YEARLY_HARMONICS + 1))
    trend = np.where(years > 0, years * TREND_DAMPING, years)
    design = np.column_stack(
        [trend, np.eye(7)[index % 7], np.sin(angles), np.cos(angles)]
    )
    x_train = design[: len(counts)]
    x_future = design[len(counts) :]

    weights = 0.5 ** (-years[: len(counts)] / HALF_LIFE_YEARS)
    level = np.average(counts, weights=weights)
    coefficients = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        expected = level * np.exp(x_train @ coefficients)
        gradient = x_train.T @ (weights * (counts - expected)) - RIDGE * coefficients
        hessian = (x_train.T * (weights * expected)) @ x_train + RIDGE * np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(np.abs(step).max(), 1.0)
    return level * np.exp(x_future @ coefficients)
