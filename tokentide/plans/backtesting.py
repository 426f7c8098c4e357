"""Jobs that evaluate per-contract networks on out-of-sample days."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, lit, row_number

from tokentide.functions.days import ONE_DAY
from tokentide.operators.baselines import baseline_forecasts
from tokentide.operators.evaluation import (
    compute_metrics_with_baseline,
    miss,
    with_error,
)
from tokentide.operators.quantiles import exact_quantiles
from tokentide.operators.scoring import forecast_cutoff_day, forecast_held_out_days
from tokentide.operators.series import (
    days_since_first,
    holdout_series,
    series_at_cutoffs,
    traded_between,
    value_on,
)
from tokentide.operators.skew import materialize
from tokentide.operators.trades import history_before
from tokentide.operators.training import Training, fit_networks
from tokentide.plans.model_store import ModelStore, model_rows
from tokentide.session import cached
from tokentide.sources.tables import Table

HOLDOUT_COLUMNS = [
    "contract_id",
    "day",
    "n_train",
    "last_median",
    "actual",
    "predicted",
    "unadjusted",
]
CANDIDATE = ["contract_id", "lookback", "hidden_units"]
ERROR_QUANTILES = {"median_miss": 0.5, "p90_miss": 0.9}


def backtest(
    trades: DataFrame,
    cutoffs: Sequence[date],
    output: str,
    training: Training = Training(),
) -> DataFrame:
    """Run a rolling-origin backtest, refitting scalers and networks at each cutoff (Tashman, 2000).

    Writes and returns `backtest_forecasts`. Also writes `backtest_metrics`, aggregated by cutoff and model.
    """
    forecasts = Table(trades.sparkSession, output, "backtest_forecasts", "cutoff")
    metrics = Table(trades.sparkSession, output, "backtest_metrics", "cutoff")
    predictions = _forecast_at_cutoffs(
        series_at_cutoffs(trades, cutoffs, training.features), training
    )
    output_columns = [
        "contract_id",
        "cutoff",
        "model",
        "n_train",
        "last_median",
        "predicted",
        "actual",
        "error",
    ]
    forecasts.replace(
        with_error(predictions).select(*output_columns, "unadjusted"), cutoffs
    )
    metrics.replace(
        compute_metrics_with_baseline(forecasts.get(*cutoffs), ["cutoff", "model"]),
        cutoffs,
    )
    return forecasts.get(*cutoffs).select(*output_columns)


def scoreboard(
    trades: DataFrame,
    cutoffs: Sequence[date],
    output: str,
    training: Training = Training(),
) -> DataFrame:
    """Compare the LSTM with the baseline forecasts on the same contracts at each cutoff.

    Price levels vary widely across contracts, so errors are relative to the actual median. Quantiles
    are reported because a few outlier days would dominate a mean. Only contracts with a positive
    median on the cutoff day can be scored. Writes and returns `scoreboard`.
    """
    table = Table(trades.sparkSession, output, "scoreboard", "cutoff")
    scorable = series_at_cutoffs(trades, cutoffs, training.features).filter(
        value_on("median_price", "cutoff") > 0
    )
    with cached(scorable) as series:
        lstm_forecasts = _forecast_at_cutoffs(series, training).withColumn(
            "method", lit("lstm")
        )
        baselines = baseline_forecasts(series).withColumnRenamed("baseline", "method")
        columns = [
            "cutoff",
            "method",
            "contract_id",
            (miss() / col("actual")).alias("miss"),
        ]
        errors = materialize(
            lstm_forecasts.select(*columns).union(baselines.select(*columns)), "misses"
        )
        table.replace(
            exact_quantiles(
                errors, ["cutoff", "method"], "miss", ERROR_QUANTILES, "n_contracts"
            ),
            cutoffs,
        )
    return table.get(*cutoffs)


def _forecast_at_cutoffs(series: DataFrame, training: Training) -> DataFrame:
    return forecast_cutoff_day(fit_networks(series, training)).withColumn(
        "actual", value_on("median_price", "cutoff")
    )


def holdout_test(
    trades: DataFrame, cutoff: date, output: str, training: Training = Training()
) -> DataFrame:
    """Train each contract's network once on data before `cutoff` and forecast every held-out trading day.

    Writes the models, scalers, `holdout_forecasts` and per-contract `holdout_metrics`. Returns the forecasts.
    """
    spark = trades.sparkSession
    forecasts = Table(spark, output, "holdout_forecasts", "cutoff")
    metrics = Table(spark, output, "holdout_metrics", "cutoff")
    with cached(
        fit_networks(holdout_series(trades, cutoff, training.features), training)
    ) as fitted:

        def evaluate_holdout() -> None:
            forecasts.put(
                forecast_held_out_days(fitted).select(*HOLDOUT_COLUMNS), cutoff
            )
            metrics.put(
                compute_metrics_with_baseline(forecasts.get(cutoff), ["contract_id"]),
                cutoff,
            )

        ModelStore(spark, output).save(fitted, cutoff, evaluate_holdout)
    return forecasts.get(cutoff).drop("cutoff", "unadjusted")


def search_parameters(
    trades: DataFrame,
    cutoff: date,
    last_day: date,
    output: str,
    candidates: Sequence[Training],
) -> DataFrame:
    """Select the hyperparameters with the lowest validation MAE for each contract.

    Each candidate is trained on data before `cutoff` and validated through `last_day`. Ties go to the
    shorter lookback, then to fewer hidden units. Only contracts on which every candidate can be trained
    and validated are included. Writes `search_results` (returned) and `chosen_models`.
    """
    shapes = {(training.lookback, training.hidden_units) for training in candidates}
    if not candidates or len(shapes) < len(candidates):
        raise ValueError(
            "Give at least one candidate, and no two with the same lookback and hidden_units."
        )
    results = Table(trades.sparkSession, output, "search_results", "cutoff")
    chosen_models = Table(trades.sparkSession, output, "chosen_models", "cutoff")

    features = sorted(
        {feature for training in candidates for feature in training.features}
    )
    max_lookback = lit(max(training.lookback for training in candidates))
    series = holdout_series(
        history_before(trades, last_day + ONE_DAY), cutoff, features
    )
    split_index = days_since_first("cutoff")
    eligible = series.filter(
        traded_between(max_lookback, split_index) & traded_between(split_index)
    )

    candidate_fits = [fit_networks(eligible, training) for training in candidates]
    with cached(reduce(DataFrame.unionByName, candidate_fits)) as fitted:
        results.put(_validation_errors(fitted), cutoff)
        best_candidates = (
            results.get(cutoff).filter("chosen").select(*CANDIDATE, "valid_mae")
        )
        chosen_models.put(
            model_rows(fitted.join(best_candidates, CANDIDATE), "scalers", "valid_mae"),
            cutoff,
        )
    return results.get(cutoff).drop("cutoff")


def _validation_errors(fitted: DataFrame) -> DataFrame:
    errors = (
        forecast_held_out_days(fitted)
        .groupBy(*CANDIDATE, "n_train")
        .agg(
            count("*").alias("n_valid"),
            avg(miss("last_median")).alias("naive_mae"),
            avg(miss()).alias("valid_mae"),
        )
    )
    rank_window = Window.partitionBy("contract_id").orderBy(
        "valid_mae", "lookback", "hidden_units"
    )
    return errors.withColumn("chosen", row_number().over(rank_window) == 1)
