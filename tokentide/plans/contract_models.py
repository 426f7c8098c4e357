"""Jobs that train per-contract networks outside the daily run, for on-demand forecasts or later scoring."""

from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    size,
    var_pop,
    when,
)

from tokentide.functions.numeric import ZERO_TOLERANCE, array_sum
from tokentide.operators.scoring import forecast_cutoff_day, clip_forecast
from tokentide.operators.series import PRICE, daily_inputs, series_before_cutoff
from tokentide.operators.trades import history_before, select_contracts
from tokentide.operators.training import Training, fit_networks
from tokentide.plans.model_store import ModelStore
from tokentide.session import cached
from tokentide.sources.tables import Table


def _fit_before(trades: DataFrame, cutoff: date, training: Training) -> DataFrame:
    daily = daily_inputs(history_before(trades, cutoff), training.features)
    return fit_networks(
        series_before_cutoff(daily, cutoff, training.features), training
    )


def forecast_contract(
    trades: DataFrame,
    contract_id: str,
    day: date,
    output: str,
    training: Training = Training(),
) -> DataFrame:
    """Forecast `day` for a single contract and write its model, scaler and forecast to a per-contract subfolder."""
    spark = trades.sparkSession
    folder = f"{output}/contract-{quote(contract_id, safe='')}"
    forecasts = Table(spark, folder, "forecasts", "day")
    with cached(
        _fit_before(select_contracts(trades, [contract_id]), day, training)
    ) as fitted:
        if not fitted.count():
            raise ValueError(f"Contract {contract_id!r} has no trades before {day}.")
        ModelStore(spark, folder).save(
            fitted, day, lambda: forecasts.put(_bounded_forecast(fitted), day)
        )
    return forecasts.get(day).drop("unadjusted")


def _bounded_forecast(fitted: DataFrame) -> DataFrame:
    """Return the forecast clipped between half the minimum and twice the maximum daily median.

    It is clipped because a buyer acts on this value alone. `unadjusted` records any out-of-range prediction.
    Falls back to the last median when there are fewer than `lookback` + 1 trading days.
    """
    n_days = size(array_compact("median_price"))
    forecast = when(
        n_days > col("lookback"), coalesce("unadjusted", "predicted")
    ).otherwise(col("last_median"))
    clipped = forecast_cutoff_day(fitted).withColumns(
        clip_forecast(forecast, array_min(PRICE) / 2, array_max(PRICE) * 2)
    )
    counts = [
        array_sum("n_tx").cast("long").alias("n_tx"),
        n_days.cast("long").alias("n_days"),
    ]
    return clipped.select(
        "contract_id", "day", *counts, "last_median", "predicted", "unadjusted"
    )


def train_models(
    trades: DataFrame, cutoff: date, output: str, training: Training
) -> DataFrame:
    """Train one network per contract and store it, with its scalers, in the `cutoff` partition.

    Returns the stored models joined with `training_report`, which holds the price scaler and the variance
    of the scaled labels. That variance is the loss of a baseline that always predicts the mean.
    """
    store = ModelStore(trades.sparkSession, output)
    report = Table(trades.sparkSession, output, "training_report", "cutoff")
    with cached(_fit_before(trades, cutoff, training)) as fitted:
        store.save(fitted, cutoff, lambda: report.put(_label_variances(fitted), cutoff))
    return store.models.get(cutoff).join(report.get(cutoff), ["contract_id", "cutoff"])


def _label_variances(fitted: DataFrame) -> DataFrame:
    labels = fitted.selectExpr(
        "contract_id",
        "lookback",
        "scalers[0] AS scaler",
        "posexplode(labels) AS (place, label)",
    )
    variance = var_pop("label")
    return (
        labels.filter("place >= lookback AND label IS NOT NULL")
        .groupBy("contract_id", "scaler.center", "scaler.spread")
        .agg(
            when(variance < ZERO_TOLERANCE**2, 0.0)
            .otherwise(variance)
            .alias("label_variance")
        )
    )
