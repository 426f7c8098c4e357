"""Streaming jobs that generate forecasts, evaluate them and raise price alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tokentide.functions.days import MIN_DATE, ONE_DAY, is_in_days, utc_day
from tokentide.operators.buyers import price_alerts
from tokentide.operators.evaluation import (
    FORECAST_KEY,
    attach_actuals,
    is_valid_forecast,
    get_latest_forecasts,
)
from tokentide.operators.scoring import Network
from tokentide.operators.series import (
    PRICE_AND_COUNT,
    apply_scalers,
    days_since_first,
    fit_scalers,
    series_before_cutoff,
    traded_between,
)
from tokentide.operators.stored_models import score_with_pooled
from tokentide.operators.trades import (
    CONTRACT_KEY,
    CONTRACT_DAY_KEY,
    distinct_days,
    valid_trades,
)
from tokentide.operators.training import Training, fit_networks, train_networks
from tokentide.plans.daily_forecast import forecast_rows
from tokentide.plans.model_store import ModelStore
from tokentide.session import cpu_bound_task_count, cached
from tokentide.sources.tables import Table
from tokentide.streaming.batches import coalesce_to_state_partitions, each_batch
from tokentide.streaming.closing import DayCloseResult, close_days, with_closed_days


def next_day_forecasts(
    rows: DataFrame, network: Network | None, output: str
) -> DataStreamWriter:
    """When a contract's trading day closes, append its forecast for the next day to `next_day_forecasts`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        close_result = close_days(batch_df, batch_id, output)
        forecasts_table = Table(
            batch_df.sparkSession, output, "next_day_forecasts", "batch"
        )
        if not close_result and forecasts_table.exists():
            return
        targets_df = close_result.medians(close_result.days()).select(
            "contract_id", (col("day") + 1).alias("day")
        )
        # Use sort-merge joins: there is one target per newly closed median, so a broadcast would grow with the batch.
        history_df = close_result.medians().join(
            targets_df.select("contract_id").distinct().hint("merge"),
            CONTRACT_KEY,
            "left_semi",
        )
        first_target_day = (
            max(close_result.first, network.cutoff if network else MIN_DATE) + ONE_DAY
        )
        scored_df = score_with_pooled(
            history_df, network, first_target_day, close_result.open_from
        )
        forecasts_df = scored_df.join(
            targets_df.hint("merge"), CONTRACT_DAY_KEY, "left_semi"
        )
        forecasts_table.put(forecasts_df.drop("horizon"), batch_id)

    return each_batch(with_closed_days(rows), output, process_batch, cache=False)


def retrained_forecasts(
    rows: DataFrame,
    output: str,
    training: Training = Training(),
    update_epochs: int = 10,
) -> DataStreamWriter:
    """Incrementally retrain each contract's network as days close, and maintain a forecast for the open day.

    Models and scalers are stored with the open day as their cutoff, and `current_forecasts` holds one
    row per contract. Contracts with newly closed trading days warm-start from their stored weights and
    train for `update_epochs`; all other models are unchanged.
    """
    if unsupported_features := sorted(set(training.features) - set(PRICE_AND_COUNT)):
        raise ValueError(
            f"A stream keeps only {' and '.join(PRICE_AND_COUNT)} of a closed day, not {unsupported_features}."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        close_result = close_days(batch_df, batch_id, output)
        store = ModelStore(batch_df.sparkSession, output)
        forecasts_table = Table(batch_df.sparkSession, output, "current_forecasts")
        if not close_result and forecasts_table.exists():
            return
        with cached(
            _update_networks(close_result, store, training, update_epochs)
        ) as fitted_df:
            store.save(
                fitted_df,
                close_result.open_from,
                lambda: forecasts_table.put(forecast_rows(fitted_df)),
            )

    return each_batch(with_closed_days(rows), output, process_batch, cache=False)


def _update_networks(
    close_result: DayCloseResult,
    store: ModelStore,
    training: Training,
    update_epochs: int,
) -> DataFrame:
    daily_medians_df = close_result.medians()
    series_df = series_before_cutoff(
        daily_medians_df, close_result.open_from, training.features
    )
    if not close_result:
        return fit_networks(series_df, training)
    models_df = store.load(close_result.first, training.features)
    warm_start_df = models_df.selectExpr(
        "contract_id", "weights AS start_weights", "scalers AS old_scalers"
    )
    # Co-partition the models with their series; a broadcast would first collect all weights on the driver.
    warm_start_df = warm_start_df.repartition(
        cpu_bound_task_count(daily_medians_df), "contract_id"
    ).hint("merge")
    is_new = isnull("start_weights")
    needs_training = is_new | traded_between(
        greatest(days_since_first(lit(close_result.first)), lit(0))
    )
    training_df = (
        fit_scalers(series_df, training.features, training.scaling)
        .join(warm_start_df, CONTRACT_KEY, "left")
        .withColumns(
            {
                "scalers": when(needs_training, col("scalers")).otherwise(
                    col("old_scalers")
                ),
                "epochs": when(is_new, training.epochs)
                .when(needs_training, update_epochs)
                .otherwise(0),
            }
        )
    )
    return train_networks(apply_scalers(training_df, training.features), training).drop(
        "start_weights", "old_scalers"
    )


def forecast_errors(rows: DataFrame, log: DataFrame, output: str) -> DataStreamWriter:
    """Evaluate a forecast stream against a trade stream as days close, writing to `forecast_errors`.

    Only forecasts issued before the end of their target day are included. A forecast that arrives
    after that day has closed is still evaluated, so neither stream has to wait for the other.
    """
    eligible_forecasts_df = log.filter(
        is_valid_forecast() & (utc_day("issued_at") <= col("target_day"))
    )
    day_close_stream = with_closed_days(rows)
    combined_stream = day_close_stream.unionByName(
        coalesce_to_state_partitions(eligible_forecasts_df), allowMissingColumns=True
    )
    log_only_columns = [
        name for name in log.columns if name not in day_close_stream.columns
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        close_result = close_days(
            batch_df, batch_id, output, other_columns=log_only_columns
        )
        new_forecasts_df = close_result.others.filter("forecast_id IS NOT NULL").select(
            *log.columns
        )
        forecasts_table = Table(spark, output, "issued_forecasts", "target_day")
        forecasts_table.add(new_forecasts_df, batch_id)
        late_forecasts_df = new_forecasts_df.filter(
            col("target_day") < lit(close_result.first)
        )
        target_days = close_result.days() + distinct_days(
            late_forecasts_df, "target_day"
        )
        # Use a sort-merge join: both sides have similar row counts, so broadcasting the medians gains little.
        evaluated_df = attach_actuals(
            get_latest_forecasts(forecasts_table.get(*target_days)),
            close_result.medians(target_days).hint("merge"),
        )
        errors_df = evaluated_df.filter("actual IS NOT NULL").select(
            *FORECAST_KEY, "forecast_id", "predicted", "actual", "error"
        )
        Table(spark, output, "forecast_errors", "target_day").replace(errors_df)

    return each_batch(combined_stream, output, process_batch, cache=False)


def alerts(
    rows: DataFrame, read_log: Callable[[], DataFrame], output: str, factor: float = 2.0
) -> DataStreamWriter:
    """Append one alert to `price_alerts` for each trade priced far from the stored forecast for its day.

    The forecast log is reloaded for every batch to pick up forecasts issued after the stream started.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        trades_df = valid_trades(batch_df)
        alerts_table = Table(batch_df.sparkSession, output, "price_alerts", "day")
        trade_days = distinct_days(trades_df)
        forecasts_df = read_log().filter(is_in_days("target_day", trade_days))
        new_alerts_df = price_alerts(trades_df, forecasts_df, factor).withColumn(
            "day", utc_day("ts")
        )
        if alerts_table.exists():
            existing_alerts_df = alerts_table.get(*trade_days).filter(
                col("batch") < batch_id
            )
            new_alerts_df = new_alerts_df.join(
                existing_alerts_df.select("tx_id"), "tx_id", "left_anti"
            )
        alerts_table.add(new_alerts_df, batch_id)

    return each_batch(
        rows.select("tx_id", "contract_id", "ts", "price"), output, process_batch
    )
