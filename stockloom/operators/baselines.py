"""Moving average and exponential smoothing baselines for benchmarking trained models.

The two are not directly comparable: the moving average uses the previous day's actual demand within the
holdout, while exponential smoothing forecasts the whole holdout from its last training day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.recurrences import fit_exp_smoothing
from stockloom.functions.smoothing import DEFAULT_ALPHA, smoothing_weight
from stockloom.operators.accuracy import forecast_metrics
from stockloom.operators.features import (
    HOLDOUT_DAYS,
    feature_table,
    last_feature_date,
    product_timeline,
    time_split,
)

MOVING_AVERAGE = "moving_average"
EXP_SMOOTHING = "exp_smoothing"
CANDIDATE_ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

# Errors within this relative tolerance of the minimum are treated as ties.
_TIE_TOLERANCE = 1e-9


def forecast_moving_average(features: DataFrame) -> DataFrame:
    """Forecast each test row with the mean of the product's previous 30 selling days."""
    return _test_forecasts(
        features.withColumn("forecast_demand", F.col("roll_mean_30"))
    )


def forecast_exp_smoothing(
    features: DataFrame, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Forecast each test row with the product's smoothed level; null for products without training rows."""
    level = _smoothed_level(F.col("data_split") == "train", alpha)
    return _test_forecasts(features.withColumn("forecast_demand", level))


def baseline_forecasts(features: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Compute both baseline forecasts in a single pass, labeled by ``model_name``."""
    _, test_rows = time_split(
        features.withColumn(
            "level", _smoothed_level(F.col("data_split") == "train", alpha)
        )
    )
    return _unpivot_forecasts(test_rows, ["date", "product_id"])


def rolling_backtest(
    daily_demand: DataFrame,
    num_folds: int = 6,
    holdout_days: int = HOLDOUT_DAYS,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Evaluate both baselines on successive holdouts, refitting on all earlier data (expanding window).

    Fold 1 is the most recent. All fold levels are computed over one window, so rows are not duplicated per fold.
    """
    fold_no = F.col("fold_no")
    last_date = F.col("last_date")
    fold_levels = F.array(
        *(_smoothed_level(fold_no > fold, alpha) for fold in range(1, num_folds + 1))
    )
    test_rows = (
        feature_table(daily_demand)
        .withColumn("last_date", last_feature_date(daily_demand))
        .withColumn(
            "fold_no",
            (F.floor(F.datediff(last_date, "date") / holdout_days) + 1).cast("int"),
        )
        .withColumn("level", F.get(fold_levels, fold_no - 1))
        .filter(fold_no <= num_folds)
        .withColumn("cutoff_date", F.date_sub(last_date, fold_no * holdout_days))
    )
    forecasts = _unpivot_forecasts(test_rows, ["fold_no", "cutoff_date"])
    return forecast_metrics(forecasts, ["fold_no", "model_name", "cutoff_date"])


def search_alpha(
    train: DataFrame, alphas: Sequence[float] = CANDIDATE_ALPHAS
) -> DataFrame:
    """Grid search for the best-fitting alpha and its smoothed level for each product with at least two rows.

    Ties are broken by the smallest alpha.
    """
    quantities = F.sort_array(F.collect_list(F.struct("date", "quantity")))["quantity"]
    return (
        train.groupBy("product_id")
        .agg(F.count("*").alias("train_rows"), quantities.alias("quantities"))
        .filter(F.col("train_rows") >= 2)
        .withColumn(
            "best", fit_exp_smoothing("quantities", sorted(alphas), _TIE_TOLERANCE)
        )
        .select(
            "product_id",
            "train_rows",
            F.col("best.alpha").alias("best_alpha"),
            F.col("best.level").alias("forecast_demand"),
        )
    )


def _smoothed_level(is_training: Column, alpha: float) -> Column:
    """Return the product's final training level on all of its rows. Training rows must precede all other rows."""
    product_window = product_timeline()
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = smoothing_weight(
        F.row_number().over(product_window),
        F.count(F.when(is_training, 1)).over(unbounded_window),
        alpha,
    )
    return F.sum(F.when(is_training, weight * F.col("quantity"))).over(unbounded_window)


def _test_forecasts(features: DataFrame) -> DataFrame:
    _, test_rows = time_split(features)
    return test_rows.select(
        "date",
        "product_id",
        F.col("quantity").alias("actual_demand"),
        "forecast_demand",
    )


def _unpivot_forecasts(test_rows: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    forecast_columns = {
        MOVING_AVERAGE: F.col("roll_mean_30"),
        EXP_SMOOTHING: F.col("level"),
    }
    wide_forecasts = test_rows.withColumns(
        {"actual_demand": F.col("quantity"), **forecast_columns}
    )
    return wide_forecasts.unpivot(
        [*id_columns, "actual_demand"],
        list(forecast_columns),
        "model_name",
        "forecast_demand",
    )
