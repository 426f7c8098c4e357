"""Tests for the model training jobs: metadata and stored outputs, forecast accuracy and data leakage."""

import math
import statistics
from collections import defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests import by_hand
from tests.by_hand import DAY, JUNE, TODAY
from tests.support import (
    assert_same_rows,
    at,
    copy_with_overrides,
    list_parquet_files,
    to_sorted_rows,
    settings,
    stop_at,
    write_tables,
)
from tokentide.operators.stored_models import score_with_contract_models
from tokentide.operators.training import Training
from tokentide.plans.daily_forecast import DailyForecast
from tokentide.queries import buyers, evaluation, forecasting, streams
from tokentide.queries.common import load_daily, load_trades
from tokentide.sources.tables import Table


def expected_forecast_metadata(
    history: by_hand.PriceHistory, day: date
) -> tuple[str, int, float]:
    n_train = len(history.example_days(day))
    return "lstm" if n_train else "naive", n_train, history.last_median(day)


def assert_plausible(rows: list, data_dir: str) -> None:
    histories = by_hand.build_price_histories(by_hand.trades(data_dir))
    assert all(
        0 <= row.predicted <= 2 * max(histories[row.contract_id].medians.values())
        for row in rows
    )
    assert all(row.predicted == row.last_median for row in rows if row.model == "naive")


def median_relative_error(rows: list, forecast_col: str) -> float:
    return statistics.median(
        abs(row[forecast_col] - row.actual) / row.actual for row in rows if row.actual
    )


def perturb_future_prices(
    data_dir: str, output_dir: Path, cutoff: date, condition: str = "true"
) -> str:
    """Copy the tables, altering prices on or after `cutoff` and reordering the trades."""
    price_expr = f"if(ts >= TIMESTAMPTZ '{cutoff}', price * 50 + 1, price) AS price"
    trades_sql = f"SELECT * REPLACE ({price_expr}) FROM token_trades WHERE {condition} ORDER BY md5(tx_id)"
    return copy_with_overrides(data_dir, output_dir, token_trades=trades_sql)


@pytest.fixture(scope="module")
def first_run(spark, awkward, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("forecast"))
    return (
        output_dir,
        forecasting.forecast_today_median(spark, awkward, output=output_dir).collect(),
    )


@pytest.fixture(scope="module")
def weekly_cycle(tmp_path_factory):
    """Write 200 days of trades for four contracts whose daily median follows a noiseless weekly sine wave."""
    trades = []
    for contract in range(1, 5):
        for offset in range(200):
            median_price = contract * (100 + 20 * math.sin(2 * math.pi * offset / 7))
            ts = at("2023-12-24 10:00") + offset * DAY
            trades += [
                (
                    f"{contract}-{offset}-{factor}",
                    str(contract),
                    "1",
                    ts,
                    median_price * factor,
                    "ann",
                    ts,
                )
                for factor in (0.9, 1, 5)
            ]
    cutoffs = [(day,) for day in JUNE[:7]]
    return write_tables(
        tmp_path_factory.mktemp("cycle"), token_trades=trades, backtest_cutoffs=cutoffs
    )


def test_every_contract_with_history_gets_one_forecast(spark, awkward, first_run):
    output_dir, rows = first_run
    histories = by_hand.build_price_histories(by_hand.trades(awkward), TODAY)
    expected = [
        (contract, TODAY, *expected_forecast_metadata(history, TODAY))
        for contract, history in histories.items()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert_plausible(rows, awkward)
    row_counts = {
        name: spark.read.parquet(f"{output_dir}/{name}").count()
        for name in ("daily_series", "scalers", "models")
    }
    assert row_counts == {
        "daily_series": sum(len(history.medians) for history in histories.values()),
        "scalers": len(histories),
        "models": sum(row.model == "lstm" for row in rows),
    }


@pytest.mark.parametrize(
    "query",
    [
        forecasting.forecast_today_median,
        forecasting.daily_forecast_catch_up,
        streams.stream_retrain_forecast,
    ],
)
def test_sample_forecasts_are_close_to_last_median(spark, small_sample, query):
    rows = (
        query(spark, small_sample)
        .filter("model = 'lstm' AND last_median > 0")
        .collect()
    )
    assert len(rows) >= 10
    assert (
        0.67 < statistics.median(row.predicted / row.last_median for row in rows) < 1.5
    )


def test_forecast_is_independent_of_future_trades_other_contracts_and_row_order(
    spark, awkward, first_run, tmp_path
):
    perturbed_dir = perturb_future_prices(
        awkward, tmp_path, TODAY, "contract_id IN ('steady', 'gappy', 'young')"
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        },
    ):
        rows = forecasting.forecast_today_median(spark, perturbed_dir).collect()
    assert len(rows) == 3
    assert set(rows) <= set(first_run[1])


def test_rerun_overwrites_only_its_own_date_partition(
    spark, awkward, first_run, output
):
    forecasting.forecast_today_median(spark, awkward, day=TODAY - DAY, output=output)
    previous_day_files = list_parquet_files(output)
    forecasting.forecast_today_median(
        spark, awkward, output=output, training=Training(epochs=1)
    )
    assert_same_rows(
        forecasting.forecast_today_median(spark, awkward, output=output),
        first_run[1],
        tolerance=0,
    )
    assert previous_day_files < list_parquet_files(output)


def test_backtest_matches_daily_job_at_each_cutoff(spark, awkward, output):
    rows = forecasting.backtest_lstm(spark, awkward, output=output).collect()
    histories = by_hand.build_price_histories(by_hand.trades(awkward))
    expected = [
        (
            contract,
            cutoff,
            *expected_forecast_metadata(history, cutoff),
            history.medians.get(cutoff),
        )
        for cutoff in [
            row["cutoff"] for row in by_hand.table(awkward, "backtest_cutoffs")
        ]
        for contract, history in histories.items()
        if history.first < cutoff
    ]
    assert_same_rows([(*row[:5], row.actual) for row in rows], expected)
    scored_rows = [row for row in rows if row.actual is not None]
    assert all(
        row.error == pytest.approx(row.predicted - row.actual, abs=1e-9)
        for row in scored_rows
    )
    daily_forecast_df = forecasting.forecast_today_median(
        spark, awkward, day=date(2024, 6, 25)
    )
    assert_same_rows(
        [row[:6] for row in rows if row.cutoff == date(2024, 6, 25)],
        daily_forecast_df,
        tolerance=0,
    )
    metrics = (
        spark.read.parquet(f"{output}/backtest_metrics")
        .filter("forecast = 'predicted'")
        .collect()
    )
    assert sum(row.n_days for row in metrics) == len(scored_rows)


def test_scoreboard_aggregates_lstm_and_baseline_backtests(spark, awkward):
    lstm_df = forecasting.backtest_lstm(spark, awkward).selectExpr(
        "cutoff", "'lstm'", "predicted", "actual"
    )
    baseline_df = evaluation.backtest_baselines(spark, awkward).select(
        "cutoff", "baseline", "predicted", "actual"
    )
    relative_errors = defaultdict(list)
    for cutoff, method, predicted, actual in (
        lstm_df.union(baseline_df).filter("actual > 0").collect()
    ):
        relative_errors[cutoff, method].append(abs(predicted - actual) / actual)
    expected = [
        (*key, len(values), *np.quantile(values, [0.5, 0.9]))
        for key, values in relative_errors.items()
    ]
    assert expected
    assert_same_rows(forecasting.backtest_scoreboard(spark, awkward), expected)


def test_catch_up_is_point_in_time_correct_and_resumes_after_interruption(
    spark, awkward, tmp_path, output
):
    days = JUNE[-3:]
    trades_df = load_trades(spark, awkward)
    with stop_at(
        Table,
        "put",
        lambda table, rows, day: table.folder.path.endswith("models")
        and day == days[1],
    ):
        DailyForecast(spark, output).catch_up(trades_df, days[0], days[-1])
    assert to_sorted_rows(
        DailyForecast(spark, output).published().select("day").distinct()
    ) == [(days[0],)]
    first_day_files = {
        file for file in list_parquet_files(output) if str(days[0]) in file
    }

    rows = forecasting.daily_forecast_catch_up(spark, awkward, output=output).collect()
    assert first_day_files < list_parquet_files(output)
    expected = []
    for day in days:
        available_trades = [
            trade
            for trade in by_hand.trades(awkward)
            if trade["indexed_at"].date() < day
        ]
        for contract, history in by_hand.build_price_histories(
            available_trades, day
        ).items():
            model, *metadata = expected_forecast_metadata(history, day)
            expected.append(
                (
                    contract,
                    day,
                    model,
                    sum(map(len, history.prices.values())),
                    *metadata,
                )
            )
    assert_same_rows([row[:-1] for row in rows], expected)
    assert_plausible(rows, awkward)

    snapshot_dir = copy_with_overrides(
        awkward,
        tmp_path,
        token_trades=f"FROM token_trades WHERE indexed_at < '{TODAY}'",
    )
    full_refresh_df = forecasting.daily_forecast_catch_up(
        spark, snapshot_dir, first=TODAY
    )
    assert_same_rows(
        [row for row in rows if row.day == TODAY], full_refresh_df, tolerance=0
    )


def test_single_contract_forecast_defaults_to_most_traded_contract(
    spark, awkward, output
):
    history = by_hand.build_price_histories(by_hand.trades(awkward), TODAY)["steady"]
    (row,) = forecasting.forecast_one_contract(spark, awkward, output=output).collect()
    n_tx = sum(map(len, history.prices.values()))
    assert row[:-1] == (
        "steady",
        TODAY,
        n_tx,
        len(history.medians),
        history.last_median(TODAY),
    )
    assert (
        min(history.medians.values()) / 2
        < row.predicted
        < 2 * max(history.medians.values())
    )
    assert row.predicted != row.last_median
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/contract-steady/models").select("contract_id")
    ) == [("steady",)]


def test_single_contract_forecast_falls_back_to_last_median_for_short_history(
    spark, awkward
):
    (row,) = forecasting.forecast_one_contract(
        spark, awkward, contract="unlinked"
    ).collect()
    assert (row.n_days, row.predicted) == (4, 3.0)


def test_single_contract_forecast_raises_without_prior_trades(spark, awkward):
    with pytest.raises(ValueError, match="no trades before"):
        forecasting.forecast_one_contract(spark, awkward, contract="new_today")


def test_stored_models_match_reference_loss_and_predictions_after_reload(
    spark, small_sample, output
):
    forecasting.train_contract_models(
        spark, small_sample, cutoff=date(2024, 2, 1), output=output
    )
    february_files = list_parquet_files(output)
    rows = forecasting.train_contract_models(
        spark, small_sample, output=output
    ).collect()
    assert february_files < list_parquet_files(output)

    histories = by_hand.build_price_histories(by_hand.trades(small_sample))
    assert {row.contract_id for row in rows} == {
        c for c, history in histories.items() if history.example_days(JUNE[0])
    }
    expected = []
    for row in rows:
        history = histories[row.contract_id]
        (center, _), (spread, _) = history.scaler(JUNE[0])
        windows, labels = history.examples(JUNE[0])
        loss = by_hand.loss(np.array(row.weights), row.hidden_units, windows, labels)
        actual_stats = (
            row.n_train,
            row.center,
            row.spread,
            row.label_variance,
            row.train_loss,
        )
        assert actual_stats == pytest.approx(
            (len(labels), center, spread, np.var(labels), loss), rel=1e-9
        )
        model = {**row.asDict(), "lookback": 7, "features": ["filled_price"]}
        expected.append((row.contract_id, *history.forecast(model, JUNE[4])[0]))
    assert sum(row.train_loss for row in rows) < 0.9 * sum(
        row.label_variance for row in rows
    )

    scored_df = score_with_contract_models(
        load_daily(spark, small_sample),
        spark.read.parquet(f"{output}/models"),
        JUNE[4],
        JUNE[4],
    )
    assert_same_rows(
        scored_df.select("contract_id", "scaled_output", "predicted"), expected
    )


HOLDOUT_QUERIES = [
    forecasting.lstm_holdout_forecast,
    forecasting.activity_lstm_forecast,
    forecasting.pooled_lstm_forecast,
]


@pytest.mark.parametrize("query", HOLDOUT_QUERIES)
def test_lstm_outperforms_naive_baseline_on_holdout_month(spark, sample, query):
    rows = query(spark, sample).collect()
    assert len(rows) > 500
    assert median_relative_error(rows, "predicted") < 0.95 * median_relative_error(
        rows, "last_median"
    )


@pytest.mark.parametrize("query", HOLDOUT_QUERIES)
def test_holdout_forecast_has_no_lookahead_leakage(spark, awkward, tmp_path, query):
    histories = by_hand.build_price_histories(by_hand.trades(awkward))
    n_train = {
        contract: len(history.example_days(JUNE[0]))
        for contract, history in histories.items()
    }
    if query is forecasting.pooled_lstm_forecast:
        n_train = {
            c: sum(n_train.values()) * (history.first < JUNE[0])
            for c, history in histories.items()
        }
    expected = [
        (
            contract,
            day,
            n_train[contract],
            history.last_median(day),
            history.medians[day],
        )
        for contract, history in histories.items()
        for day in history.example_days()
        if day >= JUNE[0] and n_train[contract]
    ]
    result_df = query(spark, awkward)
    assert_same_rows(result_df.drop("predicted"), expected)

    perturbed_df = query(spark, perturb_future_prices(awkward, tmp_path, JUNE[9]))
    assert_same_rows(
        *[
            df.filter(f"day <= '{JUNE[9]}'").drop("actual")
            for df in (perturbed_df, result_df)
        ],
        tolerance=1e-12,
    )


@pytest.mark.parametrize(
    "query", [forecasting.lstm_holdout_forecast, forecasting.backtest_lstm]
)
def test_lstm_learns_weekly_seasonality(spark, weekly_cycle, query):
    rows = query(spark, weekly_cycle).collect()
    lstm_mae = statistics.mean(abs(row.predicted - row.actual) for row in rows)
    assert lstm_mae < 0.7 * statistics.mean(
        abs(row.last_median - row.actual) for row in rows
    )
    assert lstm_mae < 0.7 * statistics.mean(
        abs(100 * int(row.contract_id) - row.actual) for row in rows
    )


def test_lstm_learns_weekly_seasonality_across_shapes_and_amplitudes(spark, tmp_path):
    shapes = {
        "ramp": [-3, -2, -1, 0, 1, 2, 3],
        "weekend": [0, 0, 0, 0, 0, 3, 3],
        "spike": [0, 0, 0, 0, 0, 0, 3],
    }
    trades = [
        (
            f"{name}{amplitude}-{n}",
            f"{name}{amplitude}",
            "1",
            ts,
            100.0 + amplitude * shape[n % 7],
            "ann",
            ts,
        )
        for name, shape in shapes.items()
        for amplitude in (0.5, 25)
        for n, ts in enumerate(at("2023-12-24") + offset * DAY for offset in range(174))
    ]
    holdout_df = forecasting.lstm_holdout_forecast(
        spark, write_tables(tmp_path, token_trades=trades)
    )
    error_ratios_df = holdout_df.groupBy("contract_id").agg(
        expr("sum(abs(predicted - actual)) / sum(abs(last_median - actual))")
    )
    assert [ratio < 0.8 for _, ratio in error_ratios_df.collect()] == [True] * 6


def test_daily_forecast_tracks_strong_seasonality_level_shifts_and_trends(
    spark, tmp_path
):
    cycles = [[1] * 4 + [high] * 3 for high in (10, 20, 100)] + [
        [1000] * 6 + [1],
        [0, 0, 0, 5, 5, 5, 5],
    ]
    series = {
        f"{n}-{phase}": (cycle * 26)[phase:]
        for n, cycle in enumerate(cycles)
        for phase in range(7)
    }
    series |= {
        "rise": [1] * 110 + [30] * 61,
        "fall": [1000] * 110 + [1] * 61,
        "decline": 0.97 ** np.arange(171),
    }
    trades = [
        (
            f"{name}-{n}",
            name,
            "1",
            at(str(TODAY)) + (n - 170) * DAY,
            float(medians[n]),
            "ann",
            at("2024-01-01"),
        )
        for name, medians in series.items()
        for n in range(170)
    ]
    rows = forecasting.forecast_today_median(
        spark, write_tables(tmp_path, token_trades=trades)
    ).collect()
    for n in range(len(cycles)):
        phase_results = [
            (row, series[row.contract_id][170])
            for row in rows
            if row.contract_id.startswith(f"{n}-")
        ]
        naive_error = sum(
            abs(row.last_median - actual) for row, actual in phase_results
        )
        assert (
            sum(abs(row.predicted - actual) for row, actual in phase_results)
            < 0.5 * naive_error
        )
    forecast_ratios = {
        row.contract_id: row.predicted / row.last_median
        for row in rows
        if row.contract_id.isalpha()
    }
    assert forecast_ratios == pytest.approx(
        {"rise": 1, "fall": 1, "decline": 0.97}, abs=0.05
    )


def test_clipped_forecast_records_unadjusted_value(spark, awkward, output):
    unstable_config = Training(epochs=1, learning_rate=100.0)
    (row,) = forecasting.forecast_one_contract(
        spark, awkward, output=output, training=unstable_config
    ).collect()
    assert spark.read.parquet(
        f"{output}/contract-steady/forecasts"
    ).first().unadjusted not in (None, row.predicted)
    forecasting.forecast_today_median(
        spark, awkward, output=output, training=unstable_config
    )
    clipped_df = spark.read.parquet(f"{output}/forecasts").filter("unadjusted < 0")
    assert to_sorted_rows(clipped_df.select("predicted").distinct()) == [(0.0,)]


def test_catch_up_reprocesses_days_written_by_different_job_or_config(
    spark, awkward, output
):
    expected = forecasting.daily_forecast_catch_up(
        spark, awkward, output=output
    ).collect()
    counts_by_cutoff = dict(
        spark.read.parquet(f"{output}/daily_series").groupBy("cutoff").count().collect()
    )
    assert counts_by_cutoff[TODAY] < counts_by_cutoff[JUNE[-3]] / 10
    forecasting.forecast_today_median(spark, awkward, day=JUNE[-3], output=output)
    forecasting.daily_forecast_catch_up(
        spark, awkward, first=TODAY, output=output, training=Training(epochs=1)
    )
    today_df = forecasting.daily_forecast_catch_up(
        spark, awkward, first=TODAY, output=output
    )
    assert_same_rows(
        today_df, [row for row in expected if row.day == TODAY], tolerance=0
    )
    assert_same_rows(
        forecasting.daily_forecast_catch_up(spark, awkward, output=output),
        expected,
        tolerance=0,
    )


def test_generated_forecast_feeds_buyer_guide_alerts_and_accuracy_reports(
    spark, awkward, output
):
    day = date(2024, 6, 25)
    log_path = f"{output}/forecast_log"
    guide_df = buyers.forecast_to_buyer_guide(spark, awkward, day=day, output=output)
    forecast_df = forecasting.forecast_today_median(spark, awkward, day=day).drop(
        "day", "n_train"
    )
    guide_forecast_df = guide_df.select(
        "contract_id", "basis", "last_median", "expected_median"
    )
    assert (
        set()
        < set(to_sorted_rows(guide_forecast_df))
        < set(to_sorted_rows(forecast_df))
    )
    external_guide_df = buyers.buyer_price_guide(spark, awkward, today=day)
    assert_same_rows(
        *[
            df.drop("basis", "last_median", "expected_median")
            for df in (guide_df, external_guide_df)
        ]
    )

    intervals_df = evaluation.forecast_intervals(spark, awkward, log=log_path)
    assert_same_rows(
        intervals_df.select("contract_id", "model_name", "predicted"),
        forecast_df.drop("last_median"),
    )
    assert (
        evaluation.forecast_error_drift(spark, awkward, log=log_path).count()
        == intervals_df.filter("actual >= 0").count()
    )
    predictions = {
        row.contract_id: row.predicted
        for row in forecast_df.filter("predicted > 0").collect()
    }
    target_day_trades = [
        trade
        for trade in by_hand.trades(awkward)
        if trade["day"] == day and trade["contract_id"] in predictions
    ]
    expected_alerts = [
        (trade["tx_id"],)
        for trade in target_day_trades
        if not 0.5 <= trade["price"] / predictions[trade["contract_id"]] <= 2
    ]
    assert_same_rows(
        streams.stream_price_alerts(spark, awkward, loads=1, log=log_path).select(
            "tx_id"
        ),
        expected_alerts,
    )


def test_fine_tuning_compares_tuned_pooled_and_per_contract_models(
    spark, sample, output
):
    result_df = forecasting.fine_tuned_lstm_forecast(spark, sample, output=output)
    from_scratch_df = forecasting.lstm_holdout_forecast(spark, sample)
    assert_same_rows(
        result_df.drop("pooled_predicted", "tuned_predicted"), from_scratch_df
    )
    rows = result_df.collect()
    for forecast_col in ("pooled_predicted", "tuned_predicted"):
        assert median_relative_error(rows, forecast_col) < 0.95 * median_relative_error(
            rows, "last_median"
        )
    pooled_weights = np.array(
        spark.read.parquet(f"{output}/pooled/models").first().weights
    )
    tuned_weights = np.array(
        [row.weights for row in spark.read.parquet(f"{output}/tuned/models").collect()]
    )
    assert (
        0
        < np.abs(tuned_weights - pooled_weights).mean()
        < np.abs(tuned_weights - Training().initial_weights()).mean() / 2
    )
    error_buckets = (
        spark.read.parquet(f"{output}/fine_tuning_errors")
        .filter("forecast = 'tuned_predicted'")
        .collect()
    )
    assert sum(bucket.n_days for bucket in error_buckets) == sum(
        row.actual > 0 for row in rows
    )
    for bucket in error_buckets:
        bucket_rows = [
            row
            for row in rows
            if bucket.min_examples <= row.n_train < 4 * bucket.min_examples
        ]
        assert bucket.median_miss == pytest.approx(
            median_relative_error(bucket_rows, "tuned_predicted")
        )


def test_hyperparameter_search_selects_and_stores_best_model_per_contract(
    spark, awkward, tmp_path, output
):
    rows = forecasting.lstm_parameter_search(spark, awkward, output=output).collect()
    histories = by_hand.build_price_histories(by_hand.trades(awkward))
    validation_start = date(2024, 5, 1)
    expected = []
    for contract, history in histories.items():
        if history.example_days(validation_start, 14) and (
            validation_days := [day for day in history.medians if day.month == 5]
        ):
            naive_mae = statistics.mean(
                abs(history.medians[day] - history.last_median(day))
                for day in validation_days
            )
            for lookback in (7, 14):
                n_train = len(history.example_days(validation_start, lookback))
                expected += [
                    (
                        contract,
                        lookback,
                        units,
                        n_train,
                        len(validation_days),
                        naive_mae,
                    )
                    for units in (4, 16)
                ]
    assert expected
    assert_same_rows([row[:6] for row in rows], expected)

    chosen_models = spark.read.parquet(f"{output}/chosen_models").collect()
    assert len(chosen_models) == len(rows) / 4
    for model in chosen_models:
        candidates = [row for row in rows if row.contract_id == model.contract_id]
        candidates.sort(key=lambda row: (row.valid_mae, row.lookback, row.hidden_units))
        assert [row.chosen for row in candidates] == [True, False, False, False]
        history = histories[model.contract_id]
        validation_days = [day for day in history.medians if day.month == 5]
        assert model.scalers[0][2:] == pytest.approx(
            history.relative_scaler(validation_start)
        )
        predicted = np.maximum(
            0,
            [history.relative_forecast(model.asDict(), day) for day in validation_days],
        )
        assert candidates[0].valid_mae == pytest.approx(
            np.mean(
                np.abs(predicted - [history.medians[day] for day in validation_days])
            )
        )
    perturbed_df = forecasting.lstm_parameter_search(
        spark, perturb_future_prices(awkward, tmp_path / "altered", JUNE[0])
    )
    assert_same_rows(perturbed_df, rows)


def test_streaming_retraining_updates_only_contracts_with_new_data(
    spark, awkward, output
):
    rows = streams.stream_retrain_forecast(
        spark, awkward, loads=5, output=output
    ).collect()
    closed_trades, open_day = by_hand.load_closed_trades(awkward)
    histories = by_hand.build_price_histories(closed_trades)
    expected = [
        (contract, open_day, *expected_forecast_metadata(histories[contract], open_day))
        for contract in histories
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert_plausible(rows, awkward)

    weights = {
        (row.contract_id, row.cutoff): row.weights
        for row in spark.read.parquet(f"{output}/models").collect()
    }
    previous_cutoff = max(cutoff for _, cutoff in weights if cutoff < open_day)
    assert weights["steady", open_day] != weights["steady", previous_cutoff]
    assert weights["unlinked", open_day] == weights["unlinked", previous_cutoff]


def test_holdout_forecast_handles_extreme_placeholder_dates(spark, tmp_path):
    timestamps = [
        at("1970-01-01"),
        *(at("2024-05-20") + n * DAY for n in range(14)),
        at("2099-12-31"),
    ]
    trades = [
        (str(ts), "odd", "1", ts, 2.0 + ts.day % 3, "ann", at("2024-06-05"))
        for ts in timestamps
    ]
    rows = forecasting.lstm_holdout_forecast(
        spark, write_tables(tmp_path, token_trades=trades)
    ).collect()
    assert sorted((row.day, row.n_train) for row in rows) == [
        (day, 12) for day in (*JUNE[:2], date(2099, 12, 31))
    ]
    assert all(0 < row.predicted < 8 for row in rows)


@pytest.mark.parametrize(
    "query", [forecasting.forecast_today_median, forecasting.activity_lstm_forecast]
)
def test_forecasts_stay_finite_for_extreme_prices(spark, tmp_path, query):
    prices = {
        "tiny": [5e-324, 1e-300, 1e-300, 1e300],
        "huge": [1e307, 1.7e308, 1.7e308, 0.0],
    }
    trades = [
        (
            f"{contract}{n}",
            contract,
            "1",
            at("2024-05-01") + n * DAY,
            cycle[n % 4],
            "ann",
            at("2024-05-01"),
        )
        for contract, cycle in prices.items()
        for n in range(50)
    ]
    rows = query(spark, write_tables(tmp_path, token_trades=trades)).collect()
    assert rows
    assert all(0 <= row.predicted < math.inf for row in rows)
