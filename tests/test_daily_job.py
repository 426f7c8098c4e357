"""Tests for the daily job: pooled model training, multi-day catch-up and trade source consolidation."""

import json
import statistics
from pathlib import Path

import numpy as np
import pytest

from tests import by_hand
from tests.by_hand import DAY, JUNE, TODAY
from tests.support import (
    assert_same_rows,
    at,
    copy_with_overrides,
    list_parquet_files,
    to_sorted_rows,
    write_tables,
)
from tokentide.functions.damped_newton import DampedNewton
from tokentide.functions.lstm import Adam
from tokentide.operators.pooled import fit_pooled, train_pooled_adam
from tokentide.operators.scoring import Network, forecast_held_out_days
from tokentide.operators.series import (
    PRICE_ONLY,
    RELATIVE,
    scale_series,
    holdout_series,
)
from tokentide.operators.training import Training
from tokentide.queries import forecasting, ingestion
from tokentide.queries.common import load_trades
from tokentide.session import cached
from tokentide.sources.readers import read_table


def test_pooled_forecast_covers_all_contracts_and_preserves_other_outputs(
    spark, awkward, output
):
    forecasting.forecast_today_median(
        spark, awkward, output=output, training=Training(epochs=1)
    )
    for day in (TODAY - DAY, TODAY):
        existing_files = list_parquet_files(output)
        forecasting.pooled_forecast_today(
            spark, awkward, day=day, output=output, training=Training(epochs=1)
        )
    rows = forecasting.pooled_forecast_today(spark, awkward, output=output).collect()
    assert existing_files < list_parquet_files(output)

    histories = by_hand.build_price_histories(by_hand.trades(awkward), TODAY)
    n_train = {
        contract: len(history.example_days(TODAY))
        for contract, history in histories.items()
    }
    assert 0 in n_train.values()
    expected = [
        (
            contract,
            TODAY,
            "pooled",
            n_train[contract],
            sum(n_train.values()),
            history.last_median(TODAY),
        )
        for contract, history in histories.items()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    (model,) = (
        spark.read.parquet(f"{output}/pooled/models")
        .filter(f"cutoff = '{TODAY}'")
        .collect()
    )
    for row in rows:
        history = histories[row.contract_id]
        expected_prediction = history.relative_forecast(
            model.asDict() | {"lookback": min(7, (TODAY - history.first).days)}, TODAY
        )
        assert row.predicted == pytest.approx(max(expected_prediction, 0))
    log_df = spark.read.parquet(f"{output}/pooled/forecast_log").filter(
        f"target_day = '{TODAY}'"
    )
    assert set(log_df.dtypes) == set(read_table(spark, awkward, "forecast_log").dtypes)
    assert_same_rows(
        log_df.select("contract_id", "predicted"),
        [(row.contract_id, row.predicted) for row in rows],
    )


def test_pooled_forecast_falls_back_to_last_median_without_training_examples(
    spark, awkward, tmp_path
):
    short_history_dir = copy_with_overrides(
        awkward, tmp_path, token_trades="FROM token_trades WHERE ts >= '2024-06-25'"
    )
    rows = forecasting.pooled_forecast_today(spark, short_history_dir).collect()
    assert {
        (row.model, row.n_pooled, row.predicted - row.last_median) for row in rows
    } == {("naive", 0, 0)}


def test_damped_newton_converges_monotonically_on_rosenbrock():
    optimizer = DampedNewton(np.array([-1.2, 1.0]))
    accepted_losses = []
    for _ in range(60):
        x, y = optimizer.trial
        residuals = np.array([1 - x, 10 * (y - x * x)])
        jacobian = np.array([[-1, 0], [-20 * x, 10]])
        if optimizer.tell(
            residuals @ residuals, 2 * residuals @ jacobian, 2 * jacobian.T @ jacobian
        ):
            accepted_losses.append(residuals @ residuals)
    assert accepted_losses == sorted(accepted_losses, reverse=True)
    assert optimizer.best == pytest.approx([1, 1], abs=1e-4)


def test_damped_newton_matches_adam_accuracy_in_half_the_epochs(spark, sample):
    with cached(
        scale_series(
            holdout_series(load_trades(spark, sample), JUNE[0]), method=RELATIVE
        )
    ) as scaled_df:

        def compute_holdout_error(epochs: list) -> float:
            network = Network(JUNE[0], 7, 8, PRICE_ONLY, RELATIVE, epochs[-1].weights)
            rows = (
                forecast_held_out_days(scaled_df, network)
                .filter("actual > 0")
                .select("predicted", "actual")
                .collect()
            )
            return statistics.median(
                abs(predicted / actual - 1) for predicted, actual in rows
            )

        adam_epochs, newton_epochs = [], []
        train_pooled_adam(
            scaled_df,
            Training(epochs=20),
            Adam.start(Training().initial_weights()),
            adam_epochs.append,
        )
        fit_pooled(scaled_df, forecasting.POOLED_TRAINING, newton_epochs.append)
        assert 2 * len(newton_epochs) <= len(adam_epochs)
        assert compute_holdout_error(newton_epochs) < 1.03 * compute_holdout_error(
            adam_epochs
        )


def test_catch_up_compacts_incremental_changes_into_snapshot(
    spark, awkward, output, monkeypatch
):
    monkeypatch.setattr("tokentide.plans.daily_forecast.MAX_CUTOFFS", 2)
    config = Training(epochs=1)
    incremental_df = forecasting.daily_forecast_catch_up(
        spark, awkward, first=JUNE[-4], output=output, training=config
    )
    series_cutoffs = [
        json.loads(Path(output, f"finished/{day}.json").read_text())["series"]
        for day in JUNE[-4:]
    ]
    assert [[cutoff[-2:] for cutoff in cutoffs] for cutoffs in series_cutoffs] == [
        ["27"],
        ["27", "28"],
        ["29"],
        ["29", "30"],
    ]
    full_refresh_df = forecasting.daily_forecast_catch_up(
        spark, awkward, first=TODAY, training=config
    )
    assert_same_rows(
        incremental_df.filter(f"day = '{TODAY}'"), full_refresh_df, tolerance=0
    )


def test_consolidation_deduplicates_by_source_priority_and_feeds_daily_job(
    spark, tmp_path, output
):
    noon = "2024-06-01 12:00:00"

    def make_message(message_id: int, minute: int, tx_id: str, price: float) -> tuple:
        payload = json.dumps(
            {"tx_id": tx_id, "contract_id": "A", "ts": noon, "price": price}
        )
        return message_id, at(f"2024-06-01 13:0{minute}"), payload

    raw_rows = [(2, "r", "1"), (1, "r", "50"), (3, "r", "abc")]
    csv_rows = [(1, "r", 60), (3, "c", 2), (2, "c", 70)]
    history_rows = [("c", "B", 2.0), ("h", "A", 3.0), ("h", "A", 3.0), ("f", "A", -1.0)]
    source_dir = write_tables(
        tmp_path / "sources",
        raw_trades=[
            (row_id, tx_id, "A", "1", noon, price, "ann")
            for row_id, tx_id, price in raw_rows
        ],
        export_lines=[
            (line_id, "a.csv", f"{tx_id},A,1,{noon},{price},ann")
            for line_id, tx_id, price in csv_rows
        ],
        token_trades=[
            (tx_id, contract, "1", at(noon), price, "ann", at(noon))
            for tx_id, contract, price in history_rows
        ],
        trade_messages=[
            make_message(1, 5, "f", 80),
            make_message(2, 4, "f", 4),
            make_message(3, 0, "h", 3),
            (4, at(noon), "{"),
        ],
    )
    for _ in range(2):
        medians_df = ingestion.consolidate_trade_sources(
            spark, source_dir, output=output
        )
        assert to_sorted_rows(medians_df) == [("A", JUNE[0], 4, 1, 1, 1, 1, 3, 2.5)]
    history_df = spark.read.parquet(f"{output}/token_trades.parquet").select(
        "tx_id", "source", "price"
    )
    assert to_sorted_rows(history_df) == [
        ("c", "csv", 2),
        ("f", "feed", 4),
        ("h", "history", 3),
        ("r", "raw", 1),
    ]
    rejected_rows = to_sorted_rows(
        spark.read.parquet(f"{output}/rejected_source_rows").select(
            "source", "reason", "original"
        )
    )
    assert [row[:2] for row in rejected_rows] == [
        ("feed", "corrupt"),
        ("history", "bad_price"),
        ("raw", "bad_price"),
    ]
    assert json.loads(rejected_rows[2][2])["amount"] == "abc"
    assert to_sorted_rows(forecasting.forecast_today_median(spark, output)) == [
        ("A", TODAY, "naive", 0, 2.5, 2.5)
    ]
