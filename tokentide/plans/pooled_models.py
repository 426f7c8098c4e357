"""Jobs that fit one pooled model across all contracts, so contracts with sparse history benefit from shared data."""

from dataclasses import replace
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tokentide.functions.lstm import Adam
from tokentide.operators.baselines import fit_linear
from tokentide.operators.evaluation import miss
from tokentide.operators.pooled import Epoch, fit_pooled, train_pooled_adam
from tokentide.operators.quantiles import exact_quantiles
from tokentide.operators.scoring import Network, forecast_held_out_days
from tokentide.operators.series import (
    build_sequences,
    scale_series,
    holdout_series,
    value_on,
)
from tokentide.operators.stored_models import EXCHANGE_TRAINING
from tokentide.operators.trades import CONTRACT_DAY_KEY, history_before
from tokentide.operators.training import Training, train_networks, with_network_metadata
from tokentide.plans.backtesting import HOLDOUT_COLUMNS, ERROR_QUANTILES
from tokentide.plans.model_store import ModelStore
from tokentide.session import cached, create_small_dataframe, run_concurrently
from tokentide.sources.files import Folder
from tokentide.sources.tables import Table

LOSS_CURVE_SCHEMA = "epoch int, n_train bigint, loss double"
PREDICTION_COLUMNS = ("pooled_predicted", "tuned_predicted", "scratch_predicted")

# Fine-tuning uses a lower learning rate than training from scratch to preserve what the pooled model learned.
TUNING_RATE_FACTOR = 0.2


class TrainingLog:
    """Per-epoch JSON checkpoints under `training_log`, holding the loss and the state needed to resume training."""

    def __init__(self, spark: SparkSession, output: str, run_id: str):
        self._spark = spark
        self._folder = Folder(
            spark, Folder(spark, output).make(f"training_log/{run_id}")
        )

    def append(self, epoch: Epoch) -> None:
        record = {
            "epoch": epoch.number,
            "n_train": epoch.n_train,
            "loss": epoch.loss,
            "weights": list(epoch.weights),
        }
        if epoch.adam:
            record |= {
                "mean": epoch.adam.mean.tolist(),
                "square": epoch.adam.square.tolist(),
            }
        self._folder.write_json(f"epoch-{epoch.number:05}.json", record)

    def latest(self, max_epoch: int) -> Adam | None:
        """Restore the optimiser from the latest complete checkpoint up to `max_epoch`, if there is one."""
        for epoch in range(max_epoch, -1, -1):
            if record := self._folder.read_json(f"epoch-{epoch:05}.json"):
                return Adam(
                    np.array(record["weights"]),
                    np.array(record["mean"]),
                    np.array(record["square"]),
                    epoch,
                )
        return None

    def losses(self) -> DataFrame:
        return self._spark.read.schema(LOSS_CURVE_SCHEMA).json(self._folder.path)


def _network_from_epoch(last_epoch: Epoch, cutoff: date, training: Training) -> Network:
    hyperparams = (
        training.lookback,
        training.hidden_units,
        training.features,
        training.scaling,
    )
    return Network(cutoff, *hyperparams, last_epoch.weights)


def pooled_model(
    spark: SparkSession, last_epoch: Epoch | None, cutoff: date, training: Training
) -> DataFrame:
    """Return the last epoch's network, if any, as one row. A null `contract_id` means it applies to all contracts."""
    schema = "contract_id string, cutoff date, weights array<double>, n_train bigint, train_loss double"
    rows = (
        [(None, cutoff, last_epoch.weights, last_epoch.n_train, last_epoch.loss)]
        if last_epoch
        else []
    )
    return with_network_metadata(create_small_dataframe(spark, rows, schema), training)


def pooled_holdout_test(
    trades: DataFrame, cutoff: date, output: str, training: Training
) -> DataFrame:
    """Train one network on all contracts' examples before `cutoff` and forecast every later trading day.

    Writes the model, per-contract scalers, per-epoch loss and `holdout_forecasts`. Returns the forecasts.
    """
    spark = trades.sparkSession
    training_log = TrainingLog(spark, output, f"{cutoff}-fresh")
    forecasts_table = Table(spark, output, "holdout_forecasts", "cutoff")
    series = holdout_series(trades, cutoff, training.features)
    with cached(scale_series(series, training.features, training.scaling)) as scaled:
        last_epoch = fit_pooled(scaled, training, training_log.append)
        if last_epoch is None:
            schema = "contract_id string, day date, n_train bigint, last_median double, actual double, predicted double"
            return create_small_dataframe(spark, [], schema)
        forecasts = forecast_held_out_days(
            scaled, _network_from_epoch(last_epoch, cutoff, training)
        )
        forecasts = forecasts.withColumn(
            "n_train", lit(last_epoch.n_train).cast("long")
        )
        ModelStore(spark, output).save(
            scaled,
            cutoff,
            lambda: forecasts_table.put(forecasts.select(*HOLDOUT_COLUMNS), cutoff),
            pooled=pooled_model(spark, last_epoch, cutoff, training),
        )
    return forecasts_table.get(cutoff).drop("cutoff", "unadjusted")


def fine_tuning_test(
    trades: DataFrame,
    cutoff: date,
    output: str,
    training: Training,
    pooled_epochs: int,
    tuning_epochs: int,
) -> DataFrame:
    """Compare the pooled network with fine-tuned and from-scratch per-contract networks from `cutoff` onwards.

    Writes models and scalers to the `pooled` and `tuned` folders, plus `fine_tuned_forecasts` and
    `fine_tuning_errors` (each forecast's relative errors by training set size). Returns the forecasts.
    """
    spark = trades.sparkSession
    pooled_config = replace(training, epochs=pooled_epochs)
    tuning_config = replace(
        training,
        epochs=tuning_epochs,
        learning_rate=training.learning_rate * TUNING_RATE_FACTOR,
    )
    training_log = TrainingLog(spark, output, f"{cutoff}-fresh")
    forecasts_table = Table(spark, output, "fine_tuned_forecasts", "cutoff")
    with cached(
        scale_series(
            holdout_series(trades, cutoff, training.features),
            training.features,
            training.scaling,
        )
    ) as scaled:
        last_epoch = fit_pooled(scaled, pooled_config, training_log.append)
        if last_epoch is None:
            price_fields = ", ".join(
                f"{name} double"
                for name in ("last_median", "actual", *PREDICTION_COLUMNS)
            )
            return create_small_dataframe(
                spark,
                [],
                f"contract_id string, day date, n_train bigint, {price_fields}",
            )
        with cached(
            train_networks(scaled, tuning_config, origin=last_epoch.weights)
        ) as tuned_models:
            forecasts = _join_forecasts(
                forecast_held_out_days(
                    scaled, _network_from_epoch(last_epoch, cutoff, training)
                ),
                forecast_held_out_days(tuned_models),
                forecast_held_out_days(train_networks(scaled, training)),
            )
            ModelStore(spark, f"{output}/tuned").save(
                tuned_models, cutoff, lambda: forecasts_table.put(forecasts, cutoff)
            )
        ModelStore(spark, f"{output}/pooled").save(
            scaled, cutoff, pooled=pooled_model(spark, last_epoch, cutoff, training)
        )
    Table(spark, output, "fine_tuning_errors", "cutoff").put(
        _errors_by_history_length(forecasts_table.get(cutoff)), cutoff
    )
    return forecasts_table.get(cutoff).drop("cutoff")


def _join_forecasts(
    pooled: DataFrame, tuned: DataFrame, from_scratch: DataFrame
) -> DataFrame:
    return (
        tuned.withColumnRenamed("predicted", "tuned_predicted")
        .join(
            pooled.selectExpr(*CONTRACT_DAY_KEY, "predicted AS pooled_predicted"),
            CONTRACT_DAY_KEY,
        )
        .join(
            from_scratch.selectExpr(
                *CONTRACT_DAY_KEY, "predicted AS scratch_predicted"
            ),
            CONTRACT_DAY_KEY,
        )
        .select(
            *CONTRACT_DAY_KEY, "n_train", "last_median", "actual", *PREDICTION_COLUMNS
        )
    )


def _errors_by_history_length(forecasts: DataFrame) -> DataFrame:
    """Compute relative error quantiles per forecast type and `min_examples` bucket (1, 4, 16, 64, ...)."""
    min_examples = expr("shiftleft(1L, int((length(bin(n_train)) - 1) div 2 * 2))")
    scorable = forecasts.filter("actual > 0").withColumn("min_examples", min_examples)
    unpivoted = scorable.unpivot(
        ["min_examples", "actual"],
        ["last_median", *PREDICTION_COLUMNS],
        "forecast",
        "predicted",
    )
    relative_errors = unpivoted.withColumn("miss", miss() / col("actual"))
    return exact_quantiles(
        relative_errors,
        ["forecast", "min_examples"],
        "miss",
        ERROR_QUANTILES,
        "n_days",
        has_copies=False,
    )


def continue_training(
    trades: DataFrame,
    network: Network | None,
    cutoff: date,
    output: str,
    epochs: int,
    learning_rate: float,
) -> DataFrame:
    """Continue training a stored pooled network, minimising squared error over all examples before `cutoff`.

    Checkpoints after every epoch so an interrupted run can resume. The new model and its scalers
    are written under `cutoff`; the original model is left in place. Returns the loss curve.
    """
    spark = trades.sparkSession
    if network is None:
        return create_small_dataframe(spark, [], LOSS_CURVE_SCHEMA)
    hyperparams = {
        name: getattr(network, name)
        for name in ("features", "scaling", "lookback", "hidden_units")
    }
    training = replace(
        EXCHANGE_TRAINING,
        **hyperparams,
        epochs=epochs,
        learning_rate=learning_rate,
        anneal=False,
    )
    training_log = TrainingLog(
        spark, output, f"{cutoff}-from-{network.model_id}-rate-{learning_rate}"
    )
    series = holdout_series(history_before(trades, cutoff), cutoff, training.features)
    with cached(scale_series(series, training.features, training.scaling)) as scaled:
        if last_epoch := train_pooled_adam(
            scaled,
            training,
            training_log.latest(epochs) or Adam.start(network.weights),
            training_log.append,
        ):
            ModelStore(spark, output).save(
                scaled, cutoff, pooled=pooled_model(spark, last_epoch, cutoff, training)
            )
    return training_log.losses().filter(col("epoch") <= epochs)


def linear_holdout_test(
    trades: DataFrame, cutoff: date, output: str, lookback: int = 7
) -> DataFrame:
    """Fit one autoregressive model on all contracts' examples before `cutoff` and forecast the holdout set.

    Writes `linear_model` and `linear_forecasts`; both are empty without training examples. Returns the forecasts.
    """
    spark = trades.sparkSession
    models_table = Table(spark, output, "linear_model", "cutoff")
    forecasts_table = Table(spark, output, "linear_forecasts", "cutoff")
    with cached(scale_series(holdout_series(trades, cutoff))) as scaled:
        examples = build_sequences(scaled, lookback).filter("y IS NOT NULL")
        model = fit_linear(examples.filter("day < cutoff"), lookback)
        model_df = create_small_dataframe(
            spark,
            [(model.n_train, model.intercept, list(model.coefficients))],
            "n_train bigint, intercept double, coefficients array<double>",
        )
        forecasts = examples.filter("day >= cutoff").select(
            "contract_id",
            "day",
            lit(model.n_train).cast("long").alias("n_train"),
            model.predict().alias("predicted"),
            value_on("median_price", "day").alias("actual"),
        )
        run_concurrently(
            spark,
            lambda: models_table.put(model_df.filter("n_train > 0"), cutoff),
            lambda: forecasts_table.put(forecasts.filter("n_train > 0"), cutoff),
        )
    return forecasts_table.get(cutoff).drop("cutoff")
