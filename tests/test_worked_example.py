"""Tests on thirteen synthetic trades with manually calculated expected values."""

from datetime import date

import pytest

from tests.support import assert_same_rows, at
from tokentide.operators import baselines, evaluation, prices, series, tokens
from tokentide.operators.normalize import normalize_trades
from tokentide.operators.trades import (
    most_traded_contract,
    clean_trades,
    history_before,
    select_contracts,
    valid_trades,
)
from tokentide.sources.readers import read_transactions
from tokentide.sources.schemas import TRADE_FIELDS, TRADE_SCHEMA

ROWS = [
    ("t01", "A", "a1", "2024-01-01 00:00:00", "1", "u1"),
    ("t02", "A", "a2", "2024-01-01 08:00:00", "2", "u2"),
    ("t03", "A", "a3", "2024-01-01 12:00:00", "3", "u1"),
    ("t04", "A", "a1", "2024-01-01 23:59:59.999999", "10", "u3"),
    ("t05", "A", "a2", "2024-01-02 00:00:00", "4", "u3"),
    ("t06", "A", "a1", "2024-01-04 09:00:00", "5", "u1"),
    ("t07", "A", "a1", "2024-01-04 09:00:00", "6", "u2"),
    ("t08", "A", "a3", "2024-01-04 18:00:00", "1000", "u2"),
    ("t09", "A", "a2", "2024-01-05 10:00:00", "8", "u1"),
    ("t10", "B", "b1", "2024-01-01 10:00:00", "7", "u1"),
    ("t11", "B", "b1", "2024-01-02 10:00:00", "7", "u2"),
    ("t12", "B", "b2", "2024-01-03 10:00:00", "7", "u3"),
    ("t13", "C", "c1", "2024-01-05 10:00:00", "0", "u1"),
]
TYPED_ROWS = [(*row[:3], at(row[3]), float(row[4]), row[5]) for row in ROWS]
IDENTITY_FIELD_MAPPING = {field: field for field in TRADE_FIELDS}


def january(day: int) -> date:
    return date(2024, 1, day)


@pytest.fixture(scope="module")
def trades(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("example") / "trades")
    spark.createDataFrame(TYPED_ROWS, TRADE_SCHEMA).write.parquet(path)
    return valid_trades(read_transactions(spark, path))


@pytest.fixture(scope="module")
def daily(trades):
    return prices.daily_median(trades)


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_supported_formats_round_trip(spark, output, fmt):
    options = {
        "header": "true",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timeZone": "UTC",
    }
    spark.createDataFrame(TYPED_ROWS, TRADE_SCHEMA).write.options(**options).format(
        fmt
    ).save(output)
    assert_same_rows(read_transactions(spark, output, fmt), TYPED_ROWS)


def test_rejects_unknown_format(spark, output):
    with pytest.raises(ValueError, match="xml"):
        read_transactions(spark, output, "xml")


def test_cleaning_removes_invalid_and_duplicate_rows(spark):
    invalid_rows = [
        (f"bad{price}", *ROWS[0][1:4], price, "u1")
        for price in (None, "NaN", "Infinity", "-1", "abc")
    ]
    invalid_rows += [
        ("x", "A", "a1", "not-a-date", "1", "u1"),
        ("y", None, *ROWS[0][2:]),
        (None, *ROWS[0][1:]),
    ]
    normalized_df = normalize_trades(
        spark.createDataFrame([*ROWS, ROWS[4], *invalid_rows], TRADE_FIELDS),
        IDENTITY_FIELD_MAPPING,
    )
    assert_same_rows(clean_trades(normalized_df).drop("day"), TYPED_ROWS)
    assert_same_rows(
        clean_trades(normalized_df, allow_zero=False).drop("day"), TYPED_ROWS[:12]
    )


def test_normalizes_typed_sources(trades):
    source_df = trades.selectExpr(
        *TRADE_FIELDS[:4], "CAST(price AS decimal(38, 18)) AS `paid.amount`", "buyer"
    )
    assert_same_rows(
        normalize_trades(
            source_df, {**IDENTITY_FIELD_MAPPING, "price": "paid.amount"}
        ).select(*TRADE_FIELDS),
        TYPED_ROWS,
    )


def test_rejects_source_missing_mapped_column(trades):
    with pytest.raises(ValueError, match="'amount' for price"):
        normalize_trades(trades, {**IDENTITY_FIELD_MAPPING, "price": "amount"})


def test_filters_by_contract_and_cutoff(trades):
    filtered_trades = history_before(
        select_contracts(trades, ["A", "C", "unknown"]), january(2)
    )
    assert_same_rows(
        filtered_trades.select("tx_id"), [("t01",), ("t02",), ("t03",), ("t04",)]
    )


def test_most_traded_contract_ignores_duplicates(trades):
    duplicates = (
        trades.filter("contract_id = 'C'")
        .selectExpr("*", "explode(sequence(1, 20))")
        .drop("col")
    )
    assert (
        most_traded_contract(trades)
        == most_traded_contract(trades.union(duplicates))
        == "A"
    )
    assert (
        most_traded_contract(trades.filter("tx_id IN ('t10', 't13')").union(duplicates))
        == "B"
    )


def test_daily_median(daily):
    expected = [
        ("A", 1, 4, 2.5),
        ("A", 2, 1, 4),
        ("A", 4, 3, 6),
        ("A", 5, 1, 8),
        ("C", 5, 1, 0),
    ]
    expected += [("B", day, 1, 7) for day in (1, 2, 3)]
    assert_same_rows(
        daily,
        [(contract, january(day), *metrics) for contract, day, *metrics in expected],
    )


def test_token_snapshot_and_token_median(trades):
    assert_same_rows(
        tokens.token_snapshot(trades).select("token_id", "last_price", "owner"),
        [
            ("a1", 6, "u2"),
            ("a2", 8, "u1"),
            ("a3", 1000, "u2"),
            ("b1", 7, "u2"),
            ("b2", 7, "u3"),
            ("c1", 0, "u1"),
        ],
    )
    assert_same_rows(
        tokens.token_median(tokens.last_sales(trades)),
        [("A", 3, 8), ("B", 2, 7), ("C", 1, 0)],
    )


def test_single_day_price_variability_and_activity(trades):
    first_day_trades = history_before(select_contracts(trades, ["A"]), january(2))
    expected_variability = ("A", 4, 1, 1.75, 2.5, 4.75, 10, 3, 4.082483, 1.020621, 1)
    assert_same_rows(
        prices.price_variability(first_day_trades, ["contract_id"]),
        [expected_variability],
        tolerance=1e-6,
    )
    assert_same_rows(
        prices.daily_activity(first_day_trades), [("A", january(1), 4, 16, 4, 3, 3)]
    )


def test_missing_day_is_forward_filled_with_null_median(daily):
    filled = series.fill_calendar(daily)
    assert filled.count() == 9
    assert_same_rows(
        filled.filter("NOT observed"), [("A", january(3), False, 0, None, 4)]
    )


def test_scaled_windows_and_inverse_scaling(daily):
    scaled = series.scale_series(
        series.at_cutoffs(series.pack_series(daily), [january(5)])
    )
    assert_same_rows(
        series.scaler_rows(scaled).drop("cutoff", "feature"),
        [("A", 2.5, 3.5, None), ("B", 7, 1, None)],
    )
    windows = series.time_split(series.build_sequences(scaled, lookback=2))
    assert_same_rows(
        windows.select(
            "contract_id", "day", "split", "x", "y", series.to_price_units(windows["y"])
        ),
        [
            ("A", january(3), "train", [[0], [3 / 7]], None, None),
            ("A", january(4), "train", [[3 / 7], [3 / 7]], 1, 6),
            ("A", january(5), "test", [[3 / 7], [1]], 11 / 7, 8),
            ("B", january(3), "train", [[0], [0]], 0, 7),
        ],
    )


def test_naive_forecast_error_metrics(daily):
    assert_same_rows(
        evaluation.compute_error_metrics(
            baselines.naive_forecast(daily), ["contract_id"]
        ),
        [
            ("A", 3, 11 / 6, (41 / 12) ** 0.5, 23 / 72, -0.28125),
            ("B", 2, 0, 0, 0, None),
        ],
    )
