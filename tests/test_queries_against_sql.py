"""Check that every query with a reference SQL statement matches DuckDB's result for that statement."""

import importlib
import pkgutil
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import pytest

import tokentide.queries
from tests.support import assert_same_rows, run_sql, force_large_group_path
from tokentide.cli import discover_queries

QUERIES = discover_queries()

REFERENCE_SQL = {
    name.lower(): statement
    for module in pkgutil.iter_modules(tokentide.queries.__path__)
    if module.name.endswith("_sql")
    for name, statement in vars(
        importlib.import_module(f"tokentide.queries.{module.name}")
    ).items()
    if name.lower() in QUERIES
}

# One query per code path with special handling for large groups.
LARGE_GROUP_QUERIES = [
    "buyer_price_guide",
    "contract_price_variability",
    "daily_token_median",
    "feature_correlation",
    "forecast_lookahead_audit",
    "history_to_date_median",
    "listings_against_forecast",
    "outlier_trades",
    "owner_holdings_value",
    "period_medians",
    "self_dealing_medians",
    "token_ownership_history",
    "token_price_estimates",
    "token_snapshot",
    "trade_quality_report",
    "trailing_trade_quartiles",
    "watched_trade_history",
]


def assert_matches_sql(spark, query_name: str, data_dir: str) -> None:
    result = QUERIES[query_name](spark, data_dir)
    expected = run_sql(data_dir, REFERENCE_SQL[query_name])
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.fixture
def check_each(subtests):
    """Check each query as a subtest. Checks run concurrently because one small query leaves most cores idle."""

    def run_checks(query_names: Iterable[str], check: Callable[[str], None]) -> None:
        with ThreadPoolExecutor(4) as pool:
            futures = {name: pool.submit(check, name) for name in query_names}
        for name, future in futures.items():
            with subtests.test(name):
                future.result()

    return run_checks


def test_queries_match_sql_on_sample_data(spark, sample, check_each):
    check_each(REFERENCE_SQL, lambda name: assert_matches_sql(spark, name, sample))


def test_queries_match_sql_on_edge_cases(spark, awkward, check_each):
    check_each(REFERENCE_SQL, lambda name: assert_matches_sql(spark, name, awkward))


def test_queries_match_sql_on_large_group_path(spark, awkward, check_each):
    with force_large_group_path(spark):
        check_each(
            LARGE_GROUP_QUERIES, lambda name: assert_matches_sql(spark, name, awkward)
        )


def test_query_matches_sql_when_large_groups_exceed_broadcast_limit(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("tokentide.operators.skew.MAX_BROADCAST_GROUPS", 1)
    with force_large_group_path(spark, rows=2):
        assert_matches_sql(spark, "calendar_filled_medians", awkward)


def test_queries_return_no_rows_for_empty_tables(spark, empty, check_each):
    def assert_no_rows(query_name: str) -> None:
        assert QUERIES[query_name](spark, empty).collect() == []

    check_each(QUERIES, assert_no_rows)
