"""Tests for features, baselines and the gradient-boosted model: data leakage, exact formulas and holdout accuracy."""

import bisect
import math

import pytest
from pyspark.ml.linalg import Vectors

from stockloom.operators import baselines
from tests.support import day, make_df, rows_of

DAILY_SCHEMA = "product_id string, date date, quantity bigint"
SPLIT_SCHEMA = f"{DAILY_SCHEMA}, data_split string"


def make_weekly_demand(scale_after_cutoff=1):
    """Generate 160 days of demand with weekly seasonality, which puts the train/test cutoff at day 100.

    Product 'late' has 30 days of history at the cutoff, and 'gone' ends a week before it.
    """
    day_ranges = {
        "small": (1, 160),
        "large": (1, 160),
        "late": (71, 160),
        "gone": (1, 93),
        "new": (140, 160),
    }
    return [
        (
            product,
            date,
            base_demand
            * (3 if day(date).weekday() >= 5 else 1)
            * (scale_after_cutoff if date > 100 else 1),
        )
        for (product, (start, end)), base_demand in zip(
            day_ranges.items(), (10, 50, 20, 20, 5)
        )
        for date in range(start, end + 1)
    ]


def reference_prediction(model, history, date):
    lags = [history[-lag] for lag in (1, 7, 14, 28)]
    rolling_means = [sum(history[-window:]) / window for window in (7, 14, 30)]
    features = zip(
        model.stages[0].getSplitsArray(),
        [*lags, *rolling_means, date.weekday(), date.month],
    )
    return model.stages[-1].predict(
        Vectors.dense([bisect.bisect_right(splits, x) - 1 for splits, x in features])
    )


def test_exp_smoothing_uses_optimal_initial_level_and_ignores_test_rows(spark):
    records = [
        ("A", 1, 10, "train"),
        ("A", 2, 20, "train"),
        ("A", 3, 999, "test"),
        ("B", 3, 5, "test"),
    ]
    forecasts = baselines.forecast_exp_smoothing(make_df(spark, SPLIT_SCHEMA, records))
    assert rows_of(forecasts, "product_id", "forecast_demand") == [
        ("A", pytest.approx(15.302, abs=1e-3)),
        ("B", None),
    ]


def test_search_alpha_breaks_ties_by_smallest_alpha(spark):
    records = [
        (product, n, n if product == "rising" else 7)
        for product in ("flat", "rising")
        for n in range(1, 30)
    ]
    best_alphas = baselines.search_alpha(
        make_df(spark, DAILY_SCHEMA, [*records, ("single", 1, 1)])
    )
    assert rows_of(best_alphas, "product_id", "best_alpha") == [
        ("flat", 0.1),
        ("rising", 0.9),
    ]
