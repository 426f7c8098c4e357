"""Compare least-squares fits with NumPy, and sketch estimates with exact results."""

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests import by_hand
from tests.by_hand import DAY, JUNE
from tests.support import assert_same_rows, copy_with_overrides, force_large_group_path
from tokentide.queries import evaluation, prices, tokens

# Synthetic trades for one high-volume contract, enough that the sketches are no longer exact.
HIGH_VOLUME_TRADES_SQL = """
SELECT 'tx' || n AS tx_id, 'busy' AS contract_id, (hash(n) % 9000)::VARCHAR AS token_id,
    TIMESTAMPTZ '2024-05-29' + INTERVAL (n % 4) DAY AS ts, exp((hash(n, 1) % 100000) / 20000) AS price,
    (hash(n, 2) % 40000)::VARCHAR AS buyer, ts AS indexed_at
FROM range(60000) numbers(n) UNION ALL FROM token_trades"""


@pytest.fixture(params=["awkward", "small_sample"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def busy(awkward, tmp_path_factory):
    return copy_with_overrides(
        awkward, tmp_path_factory.mktemp("busy"), token_trades=HIGH_VOLUME_TRADES_SQL
    )


@pytest.fixture(scope="module")
def busy_trades(busy):
    return by_hand.trades(busy)


def linear_forecasts(data_dir: str) -> list[tuple]:
    histories = {
        c: h
        for c, h in by_hand.build_price_histories(by_hand.trades(data_dir)).items()
        if h.first < JUNE[0]
    }
    windows, labels = (
        sum(part, [])
        for part in zip(*(history.examples(JUNE[0]) for history in histories.values()))
    )
    coefficients = np.linalg.lstsq(
        np.array([[1, *window[:, 0]] for window in windows]), labels
    )[0]
    expected = []
    for contract, history in histories.items():
        center, scale = scaler = history.scaler(JUNE[0])
        for day in set(history.example_days()) - set(history.example_days(JUNE[0])):
            scaled_forecast = coefficients @ [1, *history.window(day, 7, scaler)[:, 0]]
            expected.append(
                (
                    contract,
                    day,
                    len(labels),
                    scaled_forecast * scale[0] + center[0],
                    history.medians[day],
                )
            )
    return expected


def test_autoregression_matches_least_squares_fit(spark, data_dir, output):
    assert_same_rows(
        evaluation.linear_forecast(spark, data_dir, output=output),
        linear_forecasts(data_dir),
    )
    assert len(spark.read.parquet(f"{output}/linear_model").first().coefficients) == 7


def test_underdetermined_autoregression_uses_minimum_norm_solution(
    spark, awkward, tmp_path
):
    ten_days_sql = (
        "FROM token_trades WHERE contract_id = 'steady' AND ts > '2024-05-22'"
    )
    short_history_dir = copy_with_overrides(
        awkward, tmp_path, token_trades=ten_days_sql
    )
    expected = linear_forecasts(short_history_dir)
    assert expected[0][2] == 3
    assert_same_rows(evaluation.linear_forecast(spark, short_history_dir), expected)


def expected_repeat_sales_levels(data_dir: str) -> list[tuple]:
    sales = defaultdict(list)
    pairs = defaultdict(list)
    expected = []
    for trade in sorted(
        by_hand.trades(data_dir), key=lambda trade: (trade["ts"], trade["tx_id"])
    ):
        if trade["token_id"] is not None and trade["price"] > 0:
            week = trade["day"] - trade["day"].weekday() * DAY
            sales[trade["contract_id"], trade["token_id"]].append(
                (week, trade["price"])
            )
    for (contract, _), history in sales.items():
        pairs[contract] += [
            (a, b, math.log(sell / buy))
            for (a, buy), (b, sell) in pairwise(history)
            if a != b
        ]
    for contract, resales in pairs.items():
        weeks = sorted({week for *pair_weeks, _ in resales for week in pair_weeks})
        connected = set(weeks[:1])
        for _ in weeks:
            connected |= {
                week
                for *pair_weeks, _ in resales
                if connected & set(pair_weeks)
                for week in pair_weeks
            }
        design_matrix = np.array(
            [[(week == b) - (week == a) for week in weeks[1:]] for a, b, _ in resales]
        )
        levels = (
            [
                0,
                *np.linalg.lstsq(
                    design_matrix, [log_return for *_, log_return in resales]
                )[0],
            ]
            if resales
            else []
        )
        for week, level in zip(weeks, levels):
            n_pairs = sum(week in pair for pair in resales)
            expected.append(
                (
                    contract,
                    week,
                    n_pairs,
                    math.exp(level) if week in connected else None,
                )
            )
    return expected


def test_repeat_sales_index_matches_least_squares_fit(spark, data_dir):
    assert_same_rows(
        tokens.repeat_sales_index(spark, data_dir),
        expected_repeat_sales_levels(data_dir),
    )


def test_repeat_sales_index_matches_least_squares_fit_on_large_group_path(
    spark, awkward
):
    with force_large_group_path(spark):
        assert_same_rows(
            tokens.repeat_sales_index(spark, awkward),
            expected_repeat_sales_levels(awkward),
        )


def test_approx_quartiles_are_within_rank_error_bound(spark, busy, busy_trades):
    histories = by_hand.build_price_histories(busy_trades)
    with force_large_group_path(spark, rows=1000):
        rows = prices.approx_daily_quartiles(spark, busy).collect()
    assert len(rows) == sum(len(history.prices) for history in histories.values())
    for contract, day, n_tx, *estimates in rows:
        sorted_prices = sorted(histories[contract].prices[day])
        assert n_tx == len(sorted_prices)
        for quantile, estimate in zip((0.25, 0.5, 0.75), estimates):
            min_rank = max(0, int((quantile - 0.001) * n_tx) - 1)
            max_rank = int((quantile + 0.001) * n_tx)
            assert sorted_prices[min_rank] <= estimate <= sorted_prices[max_rank]


def test_quantiles_from_summaries_are_within_one_percent(
    spark, busy, busy_trades, output
):
    prior_prices = defaultdict(list)
    for cutoff in [row["cutoff"] for row in by_hand.table(busy, "backtest_cutoffs")]:
        for trade in busy_trades:
            if trade["day"] < cutoff:
                prior_prices[trade["contract_id"], cutoff].append(trade["price"])
    rows = prices.approx_history_median(spark, busy, output=output).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in prior_prices.items()
    )
    for contract, cutoff, _, *estimates in rows:
        exact = np.quantile(
            prior_prices[contract, cutoff], [0.1, 0.5, 0.9], method="inverted_cdf"
        )
        assert all(
            0.99 * price <= estimate <= price
            for price, estimate in zip(exact, estimates)
        )
    assert (
        spark.read.parquet(f"{output}/price_summaries")
        .selectExpr("max(size(bands))")
        .first()[0]
        < 510
    )


def test_approx_distinct_counts_are_within_three_percent(spark, busy, busy_trades):
    trades_by_contract = defaultdict(list)
    for trade in busy_trades:
        trades_by_contract[trade["contract_id"]].append(trade)
    rows = prices.approx_active_buyers(spark, busy).collect()
    assert len(rows) == len(
        {(trade["contract_id"], trade["day"]) for trade in busy_trades}
    )
    for contract, day, n_tx, *estimates in rows:
        window = [
            trade
            for trade in trades_by_contract[contract]
            if 0 <= (day - trade["day"]).days < 30
        ]
        assert n_tx == len(window)
        exact = [
            len({trade[column] for trade in window} - {None})
            for column in ("buyer", "token_id")
        ]
        assert estimates == pytest.approx(exact, rel=0.03)
