"""Queries that train LSTM models and use them to forecast daily median prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tokentide.functions.days import ONE_DAY, days_between
from tokentide.operators.series import PRICE, PRICE_AND_COUNT, PRICE_ONLY, ROBUST
from tokentide.operators.stored_models import (
    EXCHANGE_TRAINING,
    flag_active_models,
    get_pooled_network,
    score_with_contract_models,
    score_with_pooled,
    invalid_models,
)
from tokentide.operators.trades import most_traded_contract
from tokentide.operators.training import Training
from tokentide.plans import backtesting, pooled_models
from tokentide.plans.contract_models import forecast_contract, train_models
from tokentide.plans.daily_forecast import DailyForecast, to_forecast_log
from tokentide.plans.promotion import forecast_from_store, promote_models
from tokentide.queries.common import (
    TEST_CUTOFF,
    TODAY,
    VALIDATION_CUTOFF,
    load_daily,
    load_models,
    load_trades,
    output_folder,
)
from tokentide.session import create_small_dataframe
from tokentide.sources.readers import read_cutoffs, read_table
from tokentide.sources.tables import Table

ACTIVITY_TRAINING = Training(features=(PRICE, "n_tx", "volume", "n_tokens", "n_buyers"))
POOLED_TRAINING = Training(epochs=9)

# Stored models are also run by external systems, which only support center/spread scaling.
RENEWAL_TRAINING = Training(scaling=ROBUST, error_limit=0.05, prior=0.05)


def forecast_today_median(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = TODAY,
    pooled: bool = False,
    output: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Train an LSTM on each contract's trades through yesterday and predict today's median price.

    Contracts with insufficient history fall back to their last median, as indicated by the `model` column.
    """
    job = DailyForecast(spark, output_folder(spark, output), training, pooled)
    return job.run(load_trades(spark, data_dir), day).drop("n_tx")


def pooled_forecast_today(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = TODAY,
    output: str | None = None,
    training: Training = POOLED_TRAINING,
) -> DataFrame:
    """Train a pooled LSTM on trades through yesterday and forecast today's median for all contracts, even new ones.

    Forecasts are also written to `pooled/forecast_log` under the output folder, which other commands accept as `log`.
    """
    output_dir = output_folder(spark, output)
    forecasts = DailyForecast(spark, output_dir, training, pooled=True).run(
        load_trades(spark, data_dir), day
    )
    Table(spark, f"{output_dir}/pooled", "forecast_log", "target_day").put(
        to_forecast_log(forecasts, day), day
    )
    return forecasts.drop("n_tx")


def forecast_one_contract(
    spark: SparkSession,
    data_dir: str,
    *,
    contract: str | None = None,
    day: date = TODAY,
    output: str | None = None,
    training: Training = Training(hidden_units=16, epochs=100),
) -> DataFrame:
    """Predict today's median for one contract, by default the one with the most trades."""
    trades = load_trades(spark, data_dir, day)
    if contract is None and (contract := most_traded_contract(trades)) is None:
        schema = "contract_id string, day date, n_tx bigint, n_days bigint, last_median double, predicted double"
        return create_small_dataframe(spark, [], schema)
    return forecast_contract(
        trades, contract, day, output_folder(spark, output), training
    )


def daily_forecast_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = TODAY - 2 * ONE_DAY,
    last: date = TODAY,
    pooled: bool = False,
    output: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Backfill the daily forecast for each incomplete day in a range, using only the data available at the time.

    Without an output folder, simulate failure recovery: the second day's run is interrupted midway, then restarted.
    """
    trades = load_trades(spark, data_dir)
    output_dir = output_folder(spark, output)
    if output is None and first < last:
        interrupted_job = DailyForecast(spark, output_dir, training, pooled)
        interrupted_job.catch_up(trades, first, first)
        interrupted_job.store_series_as_published(trades, first + ONE_DAY)
    return DailyForecast(spark, output_dir, training, pooled).catch_up(
        trades, first, last
    )


def train_contract_models(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TEST_CUTOFF,
    output: str | None = None,
    training: Training = EXCHANGE_TRAINING,
) -> DataFrame:
    """Train one LSTM per contract on all trades before the cutoff and save it with its scaler."""
    models = train_models(
        load_trades(spark, data_dir), cutoff, output_folder(spark, output), training
    )
    stats_columns = ["n_train", "center", "spread", "label_variance"]
    return models.select(
        "contract_id", "cutoff", *stats_columns, "hidden_units", "weights", "train_loss"
    )


def backtest_lstm(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Backtest the forecast pipeline, retraining at each cutoff, and return predictions alongside actuals."""
    cutoffs = read_cutoffs(spark, data_dir)
    return backtesting.backtest(
        load_trades(spark, data_dir), cutoffs, output_folder(spark, output), training
    )


def backtest_scoreboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Compare the typical relative error of the LSTM and the baselines at each backtest cutoff."""
    cutoffs = read_cutoffs(spark, data_dir)
    return backtesting.scoreboard(
        load_trades(spark, data_dir), cutoffs, output_folder(spark, output), training
    )


def lstm_holdout_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TEST_CUTOFF,
    output: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Train each contract's LSTM once and evaluate its one-day-ahead forecasts from the cutoff onward."""
    return backtesting.holdout_test(
        load_trades(spark, data_dir), cutoff, output_folder(spark, output), training
    )


def activity_lstm_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TEST_CUTOFF,
    output: str | None = None,
    training: Training = ACTIVITY_TRAINING,
) -> DataFrame:
    """Evaluate LSTMs that use daily volume and trade, token and buyer counts as features alongside the median."""
    return backtesting.holdout_test(
        load_trades(spark, data_dir), cutoff, output_folder(spark, output), training
    )


def lstm_parameter_search(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = VALIDATION_CUTOFF,
    last: date = TEST_CUTOFF - ONE_DAY,
    output: str | None = None,
) -> DataFrame:
    """Grid search each contract's lookback and hidden size, using validation error from `cutoff` through `last`."""
    param_grid = [
        Training(lookback=days, hidden_units=units)
        for days in (7, 14)
        for units in (4, 16)
    ]
    trades = load_trades(spark, data_dir)
    return backtesting.search_parameters(
        trades, cutoff, last, output_folder(spark, output), param_grid
    )


def pooled_lstm_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TEST_CUTOFF,
    output: str | None = None,
    training: Training = POOLED_TRAINING,
) -> DataFrame:
    """Train one LSTM on all contracts to help those with sparse data, and evaluate it from the cutoff onward."""
    trades = load_trades(spark, data_dir)
    return pooled_models.pooled_holdout_test(
        trades, cutoff, output_folder(spark, output), training
    )


def fine_tuned_lstm_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TEST_CUTOFF,
    pooled_epochs: int = POOLED_TRAINING.epochs,
    tuning_epochs: int = 15,
    output: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Fine-tune the pooled LSTM per contract and evaluate the benefit for sparse contracts from the cutoff onward."""
    trades = load_trades(spark, data_dir)
    output_dir = output_folder(spark, output)
    return pooled_models.fine_tuning_test(
        trades, cutoff, output_dir, training, pooled_epochs, tuning_epochs
    )


def promote_retrained_models(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = TODAY,
    test_days: int = 14,
    output: str | None = None,
    training: Training = RENEWAL_TRAINING,
) -> DataFrame:
    """Retrain each contract's LSTM and promote it only if it beats the stored model over the last `test_days` days."""
    models = read_table(spark, data_dir, "stored_models")
    return promote_models(
        load_trades(spark, data_dir),
        models,
        day,
        output_folder(spark, output),
        test_days,
        training,
    )


def promoted_model_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = TODAY,
    store: str | None = None,
    renew: bool = True,
    output: str | None = None,
    training: Training = RENEWAL_TRAINING,
) -> DataFrame:
    """Refresh the model store, predict today's median with each contract's active model and report the model used.

    `store` defaults to the output folder. If `renew` is false, use the models from the last refresh.
    """
    output_dir = output_folder(spark, output)
    if renew:
        promote_retrained_models(
            spark, data_dir, day=day, output=store or output_dir, training=training
        )
    return forecast_from_store(
        load_trades(spark, data_dir), store or output_dir, day, output_dir
    ).drop("model_id")


def continue_pooled_training(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TODAY,
    lookback: int = 7,
    epochs: int = 20,
    learning_rate: float = 0.01,
    output: str | None = None,
) -> DataFrame:
    """Continue training the latest stored pooled LSTM on the full history, checkpointing epochs so a run can resume."""
    models = read_table(spark, data_dir, "stored_models")
    network = get_pooled_network(
        models.filter(models["lookback"] == lookback), PRICE_ONLY
    )
    trades = load_trades(spark, data_dir)
    return pooled_models.continue_training(
        trades, network, cutoff, output_folder(spark, output), epochs, learning_rate
    )


def validate_stored_models(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Validate all stored models, quarantine invalid ones and flag those active today."""
    models = load_models(spark, data_dir, store)
    rejected_table = Table(
        spark, output_folder(spark, output), "rejected_models", "checked_on"
    )
    rejected_table.put(invalid_models(models), today)
    return flag_active_models(models, rejected_table.get(today), today)


def score_stored_models(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = TEST_CUTOFF,
    last: date = TODAY,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Forecast each contract and day with the stored LSTM active on that day, and write the results."""
    models = load_models(spark, data_dir, store)
    table = Table(spark, output_folder(spark, output), "stored_model_forecasts", "day")
    table.replace(
        score_with_contract_models(
            load_daily(spark, data_dir, last), models, first, last
        ),
        days_between(first, last),
    )
    forecasts = table.read()
    return forecasts.filter(forecasts["day"].between(first, last))


def score_pooled_model(
    spark: SparkSession, data_dir: str, *, first: date = TEST_CUTOFF, last: date = TODAY
) -> DataFrame:
    """Score every contract and day with the stored pooled LSTM that uses price and trade count features."""
    network = get_pooled_network(
        read_table(spark, data_dir, "stored_models"), PRICE_AND_COUNT, first
    )
    return score_with_pooled(
        load_daily(spark, data_dir, last), network, first, last
    ).drop("horizon")


def week_ahead_forecast(
    spark: SparkSession, data_dir: str, *, today: date = TODAY, horizon: int = 7
) -> DataFrame:
    """Forecast `horizon` days autoregressively with the stored pooled LSTM, starting today."""
    network = get_pooled_network(
        read_table(spark, data_dir, "stored_models"), PRICE_ONLY, today
    )
    return score_with_pooled(
        load_daily(spark, data_dir, today), network, today, today, horizon
    )
