"""Boundary tests for reports, using small synthetic datasets and hand-calculated expected results."""

import math
from datetime import date, timedelta
from itertools import count

import pytest

from tests.support import assert_same_rows, at, write_tables
from tokentide.queries import evaluation, features, prices, tokens

START = at("2024-05-01")


def day(offset: int) -> date:
    return START.date() + timedelta(days=offset)


def make_trade(
    day_offset: int,
    price: float,
    contract: str = "A",
    token: str | None = None,
    buyer: str | None = None,
) -> tuple:
    """Build a trade row that is both executed and published at noon on the given day."""
    noon = START + timedelta(days=day_offset, hours=12)
    return contract, token, noon, float(price), buyer, noon


def make_forecast(
    day_offset: int,
    predicted: float,
    model: str = "desk",
    contract: str = "A",
    hour: float = 0,
) -> tuple:
    return (
        contract,
        day(day_offset),
        model,
        day(day_offset),
        float(predicted),
        START + timedelta(days=day_offset, hours=hour),
    )


def make_contract(
    contract: str, category: str | None = "image", currency: str | None = "gold"
) -> tuple:
    return contract, None, category, currency, None, None


@pytest.fixture
def tables(tmp_path):
    def write_input_tables(
        trades: list[tuple], forecasts: list[tuple] = (), **extra_tables: list[tuple]
    ) -> str:
        trade_rows = [(f"{index:04}", *row) for index, row in enumerate(trades)]
        log_rows = [
            (forecast_id, *row) for forecast_id, row in zip(count(1), forecasts)
        ]
        return write_tables(
            tmp_path,
            token_trades=trade_rows + trade_rows[:1],
            forecast_log=log_rows + log_rows[:1],
            **extra_tables,
        )

    return write_input_tables


def test_best_model_uses_28_day_window_and_breaks_ties_by_name(spark, tables):
    forecasts = [
        make_forecast(0, 19, "a"),
        make_forecast(0, 10, "b"),
        make_forecast(1, 11, "a"),
        make_forecast(1, 12, "b"),
    ]
    forecasts += [
        make_forecast(offset, 5, model) for offset in (28, 29, 30) for model in "ab"
    ] + [make_forecast(29, 5, "Untested")]
    best_model_df = evaluation.best_model_forecast(
        spark, tables([make_trade(0, 10), make_trade(1, 10)], forecasts)
    )
    expected = [
        (0, "a", 0, None),
        (1, "b", 1, 0.0),
        (28, "b", 2, 1.0),
        (29, "a", 1, 1.0),
        (30, "a", 0, None),
    ]
    assert_same_rows(
        best_model_df.drop("contract_id", "predicted"),
        [(day(offset), *rest) for offset, *rest in expected],
    )


def test_forecast_interval_requires_ten_residuals_and_has_inclusive_bounds(
    spark, tables
):
    trades = [make_trade(offset, 100 + offset) for offset in range(10)] + [
        make_trade(10, 108.1),
        make_trade(11, 100.9),
    ]
    intervals_df = evaluation.forecast_intervals(
        spark, tables(trades, [make_forecast(offset, 100) for offset in range(13)])
    )
    expected = [
        (9, None, None, None),
        (10, 100.9, 108.1, True),
        (11, 101.0, 108.1, False),
        (12, 100.91, 108.09, None),
    ]
    assert_same_rows(
        intervals_df.filter("n_residuals >= 9").select(
            "n_residuals", "low", "high", "covered"
        ),
        expected,
    )


def test_drift_requires_more_than_twice_baseline_error_and_three_days_per_window(
    spark, tables
):
    baseline_errors = [(0, 99), (1, 1), (2, 1), (28, 1)]
    recent_offsets = [29, 30, 35]
    errors_by_model = {
        "double": baseline_errors
        + [(offset, 2) for offset in recent_offsets]
        + [(36, 99)],
        "worse": baseline_errors + [(offset, 2.5) for offset in recent_offsets],
        "brief": baseline_errors + [(offset, 9) for offset in recent_offsets[1:]],
    }
    forecasts = [
        make_forecast(offset, 10 + error, model)
        for model, daily_errors in errors_by_model.items()
        for offset, error in daily_errors
    ]
    drift_df = evaluation.forecast_error_drift(
        spark, tables([make_trade(n, 10) for n in range(37)], forecasts), today=day(36)
    )
    expected = [
        ("double", 3, 3, 2.0, 1.0, False),
        ("worse", 3, 3, 2.5, 1.0, True),
        ("brief", 2, 3, 9.0, 1.0, False),
    ]
    assert_same_rows(drift_df.drop("contract_id"), expected)


def test_skill_score_skips_first_day_and_does_not_count_ties_as_wins(spark, tables):
    trades = [
        make_trade(0, 10),
        make_trade(1, 14),
        make_trade(5, 10),
        make_trade(0, 3, "flat"),
        make_trade(1, 3, "flat"),
    ]
    forecasts = [
        make_forecast(0, 99),
        make_forecast(1, 13),
        make_forecast(3, 99),
        make_forecast(5, 6),
        make_forecast(1, 4, contract="flat"),
    ]
    skill_df = evaluation.model_skill_against_naive(spark, tables(trades, forecasts))
    assert_same_rows(
        skill_df,
        [("A", "desk", 2, 2.5, 4.0, 0.375, 1), ("flat", "desk", 1, 1.0, 0.0, None, 0)],
    )


def test_lookahead_audit_excludes_trades_published_exactly_at_issue_time(spark, tables):
    forecasts = [make_forecast(0, 1, hour=hour) for hour in (12, 12.001, 24)]
    forecasts += [
        (*make_forecast(0, 1)[:3], cutoff, 1.0, START) for cutoff in (None, day(1))
    ]
    audit_df = evaluation.forecast_lookahead_audit(
        spark, tables([make_trade(0, 1), make_trade(0, 2), make_trade(1, 3)], forecasts)
    )
    findings = [
        "clean",
        "trades_visible",
        "issued_after_day",
        "no_cutoff",
        "future_cutoff",
    ]
    assert_same_rows(audit_df, list(zip(count(1), [0, 2, 2, 0, 0], findings)))


def test_exponential_smoothing_breaks_ties_by_smallest_alpha(spark, tables):
    series = {"tie": [1, 3], "half": [0, 10, 5], "step": [1, 3, 3]}
    trades = [
        make_trade(2 * n, price, contract)
        for contract, medians in series.items()
        for n, price in enumerate(medians)
    ]
    expected = [
        ("tie", 2, 0.1, 4.0, 1.2),
        ("half", 3, 0.5, 100.0, 5.0),
        ("step", 3, 1.0, 4.0, 3.0),
    ]
    assert_same_rows(
        evaluation.exponential_smoothing_forecast(spark, tables(trades)), expected
    )


def test_top_movers_require_consecutive_days_and_break_ties_by_contract(spark, tables):
    price_pairs = {
        "up": (4, 6),
        "down": (4, 2),
        "small": (4, 5),
        "unlisted": (1, 9),
        "from_zero": (0, 9),
    }
    trades = [
        make_trade(n, price, contract)
        for contract, pair in price_pairs.items()
        for n, price in enumerate(pair)
    ]
    trades += [make_trade(n, price, "gap") for n, price in ((-1, 1), (1, 9))]
    contracts = [
        make_contract(contract)
        for contract in (*price_pairs, "gap")
        if contract != "unlisted"
    ]
    movers_df = prices.top_median_movers(
        spark, tables(trades, token_contracts=contracts), places=2
    )
    expected = [
        ("image", 1, "down", -0.5),
        ("image", 2, "up", 0.5),
        ("unknown", 1, "unlisted", 8.0),
    ]
    assert_same_rows(
        movers_df.select("category", "place", "contract_id", "change"), expected
    )


def test_weeks_start_on_monday_and_ratio_requires_consecutive_periods(spark, tables):
    medians_df = prices.period_medians(
        spark,
        tables(
            [make_trade(-1, 0), make_trade(4, 4), make_trade(5, 3), make_trade(19, 8)]
        ),
    )
    expected = [
        ("week", day(-2), 2, 2.0, None),
        ("week", day(5), 1, 3.0, 1.5),
        ("week", day(19), 1, 8.0, None),
        ("month", date(2024, 4, 1), 1, 0.0, None),
        ("month", day(0), 3, 4.0, None),
        ("quarter", date(2024, 4, 1), 4, 3.5, None),
    ]
    assert_same_rows(medians_df.drop("contract_id"), expected)


def test_histogram_bins_include_lower_bound_and_exclude_upper_bound(spark, tables):
    trades = [
        make_trade(0, price)
        for price in (
            math.nextafter(0.125, 0),
            0.125,
            0.25,
            math.nextafter(8.125, 0),
            8.125,
        )
    ]
    expected = [
        (0, None, 0.125),
        (1, 0.125, 0.25),
        (2, 0.25, 0.375),
        (64, 8.0, 8.125),
        (65, 8.125, None),
    ]
    assert_same_rows(
        prices.price_histogram(spark, tables(trades)),
        [("A", *row, 1, 0.2) for row in expected],
    )


def test_outlier_detection_requires_five_trades_and_nonzero_mad(spark, tables):
    prices_by_day = [
        [9, 10, 10, 11, 15.2],
        [9, 10, 10, 11, 15.1],
        [10, 10, 10, 11, 900],
        [9, 10, 11, 900],
    ]
    trades = [
        make_trade(offset, price)
        for offset, day_prices in enumerate(prices_by_day)
        for price in day_prices
    ]
    assert_same_rows(
        prices.outlier_trades(spark, tables(trades)),
        [("0004", "A", day(0), 15.2, 10, 1, 0.6745 * 5.2)],
    )


def test_rolling_window_covers_exact_number_of_preceding_days(spark, tables):
    rolling_df = prices.rolling_variability(
        spark,
        tables(
            [make_trade(0, 100), make_trade(1, 1), make_trade(2, 3), make_trade(8, 50)]
        ),
    )
    seven_day_df = rolling_df.filter(
        f"window_days = 7 AND day IN ('{day(1)}', '{day(8)}')"
    ).drop("contract_id", "window_days")
    assert_same_rows(
        seven_day_df, [(day(1), 1, 100.0, None), (day(8), 2, 2.0, math.sqrt(2))]
    )


def test_correlation_is_null_for_a_constant_feature(spark, tables):
    correlation_df = features.feature_correlation(
        spark, tables([make_trade(n, price) for n, price in enumerate([1, 3, 1, 3])])
    )
    stats_by_pair = {
        frozenset((row.feature_a, row.feature_b)): (row.n_days, row.correlation)
        for row in correlation_df.collect()
    }
    assert stats_by_pair[frozenset(("median_price", "volume"))] == pytest.approx(
        (4, 1.0)
    )
    assert stats_by_pair[frozenset(("median_price", "next_median"))] == pytest.approx(
        (3, -1.0)
    )
    assert stats_by_pair[frozenset(("median_price", "n_tx"))] == (4, None)


def test_autocorrelation_lags_by_calendar_days(spark, tables):
    trades = [
        make_trade(offset, 1 + 2 * (offset % 2)) for offset in range(12) if offset != 5
    ]
    autocorrelation_df = (
        features.median_autocorrelation(spark, tables(trades))
        .filter("lag_days <= 2")
        .drop("contract_id")
    )
    assert_same_rows(autocorrelation_df, [(1, 9, -1.0), (2, 8, 1.0)])


def test_training_examples_start_on_eighth_day_of_history(spark, tables):
    trades = [
        make_trade(0, 1),
        make_trade(6, 1),
        make_trade(0, 1, "B"),
        make_trade(7, 1, "B"),
        make_trade(8, 1, "B"),
        make_trade(60, 1, "B"),
    ]
    coverage_df = features.history_coverage(spark, tables(trades))
    expected = [("A", 2, 5, 0), ("B", 3, 6, 2)]
    assert_same_rows(
        coverage_df.select("contract_id", "n_days", "longest_gap", "n_examples"),
        expected,
    )


def test_token_estimates_skip_zero_medians_and_apply_no_premium_to_unsold_tokens(
    spark, tables
):
    trades = [
        make_trade(0, 6, token="1"),
        make_trade(0, 2),
        make_trade(1, 0, token="1"),
        make_trade(2, 5, token="1"),
        make_trade(2, 15, token="9"),
    ]
    minted = [("A", "1", None), ("A", "1", None), ("A", "2", None), ("idle", "1", None)]
    expected = [
        ("A", "1", 2, 1.0, 10.0, 10.0),
        ("A", "2", 0, 1.0, 10.0, 10.0),
        ("idle", "1", 0, 1.0, None, None),
    ]
    assert_same_rows(
        tokens.token_price_estimates(spark, tables(trades, minted_tokens=minted)),
        expected,
    )


def test_token_without_owner_counts_toward_median_but_not_holdings(spark, tables):
    trades = [
        make_trade(0, 9, "A", "1", "bo"),
        make_trade(0, 1, "A", "1", "ann"),
        make_trade(0, 5, "A", "2"),
        make_trade(0, 7, "B", "1", "ann"),
    ]
    trades.append(make_trade(0, 50, "no_currency", "1", "ann"))
    contracts = [
        make_contract("A"),
        make_contract("B"),
        make_contract("no_currency", currency=None),
    ]
    holdings_df = tokens.owner_holdings_value(
        spark, tables(trades, token_contracts=contracts)
    )
    assert_same_rows(holdings_df, [("ann", "gold", 2, 2, 8.0, 10.0)])
