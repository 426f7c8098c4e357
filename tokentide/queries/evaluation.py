"""Queries for baseline forecasts and the accuracy of logged forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tokentide.functions.days import ONE_DAY, day_start
from tokentide.operators import baselines, evaluation
from tokentide.operators.prices import daily_median
from tokentide.operators.series import series_at_cutoffs
from tokentide.plans.pooled_models import linear_holdout_test
from tokentide.queries.common import (
    TEST_CUTOFF,
    TODAY,
    load_daily,
    load_forecast_log,
    load_trades,
    output_folder,
)
from tokentide.sources.readers import read_cutoffs


def _forecasts(spark: SparkSession, data_dir: str, log: str | None) -> DataFrame:
    latest_forecasts = evaluation.get_latest_forecasts(
        load_forecast_log(spark, data_dir, log)
    )
    return latest_forecasts.select(*evaluation.FORECAST_KEY, "predicted")


def naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of the naive baseline, which predicts each day's median as the last known one."""
    return baselines.naive_forecast(load_daily(spark, data_dir))


def backtest_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four baseline forecasts at each cutoff as a benchmark for the LSTM."""
    return baselines.baseline_forecasts(
        series_at_cutoffs(load_trades(spark, data_dir), read_cutoffs(spark, data_dir))
    )


def exponential_smoothing_forecast(
    spark: SparkSession, data_dir: str, *, day: date = TODAY
) -> DataFrame:
    """Forecast today's median by exponential smoothing tuned per contract, which suits short histories too."""
    return baselines.exponential_smoothing(load_daily(spark, data_dir, day))


def linear_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TEST_CUTOFF,
    lookback: int = 7,
    output: str | None = None,
) -> DataFrame:
    """Fit one linear autoregression across all contracts and evaluate it from the cutoff onwards."""
    return linear_holdout_test(
        load_trades(spark, data_dir), cutoff, output_folder(spark, output), lookback
    )


def forecasts_with_actuals(
    spark: SparkSession, data_dir: str, *, log: str | None = None
) -> DataFrame:
    """Join each model's latest forecast per contract and day to the actual median."""
    return evaluation.attach_actuals(
        _forecasts(spark, data_dir, log), load_daily(spark, data_dir)
    )


def forecast_metrics(
    spark: SparkSession, data_dir: str, *, log: str | None = None
) -> DataFrame:
    """Compute MAE, RMSE, MAPE and R squared per model and contract."""
    return evaluation.compute_error_metrics(
        forecasts_with_actuals(spark, data_dir, log=log), evaluation.FORECASTER_KEY
    )


def model_skill_against_naive(
    spark: SparkSession, data_dir: str, *, log: str | None = None
) -> DataFrame:
    """Compute each model's skill score against the naive baseline (last known median) on the same days."""
    return evaluation.compute_skill_scores(
        _forecasts(spark, data_dir, log), load_daily(spark, data_dir)
    )


def best_model_forecast(
    spark: SparkSession, data_dir: str, *, days: int = 28, log: str | None = None
) -> DataFrame:
    """Select one forecast per contract and day, from the model with the lowest trailing MAE on that contract."""
    return evaluation.select_best_forecasts(
        forecasts_with_actuals(spark, data_dir, log=log), days
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, *, log: str | None = None
) -> DataFrame:
    """Compute 80% prediction intervals from each model's past residuals and flag whether they cover the actual."""
    return evaluation.compute_prediction_intervals(
        forecasts_with_actuals(spark, data_dir, log=log)
    )


def forecast_error_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    recent_days: int = 7,
    base_days: int = 28,
    log: str | None = None,
) -> DataFrame:
    """Flag models for retraining where their recent error on a contract is well above that of the base period."""
    start_day = today - (recent_days + base_days) * ONE_DAY
    daily = daily_median(
        load_trades(spark, data_dir, today).filter(col("ts") >= day_start(start_day))
    )
    forecasts = _forecasts(spark, data_dir, log).filter(
        col("target_day").between(start_day, today)
    )
    return evaluation.detect_error_drift(
        evaluation.attach_actuals(forecasts, daily), today, recent_days, base_days
    )


def forecast_lookahead_audit(
    spark: SparkSession, data_dir: str, *, log: str | None = None
) -> DataFrame:
    """Audit logged forecasts for look-ahead bias: each may only use trades from before its target day."""
    return evaluation.audit_lookahead(
        load_forecast_log(spark, data_dir, log), load_trades(spark, data_dir)
    )
