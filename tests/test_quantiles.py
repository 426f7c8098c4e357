"""Tests for exact quantiles: against NumPy on the default and large-group paths, and against SQL under spill."""

import random

import numpy as np
import pytest

from tests.support import assert_same_rows, run_sql, settings, force_large_group_path
from tokentide.operators.quantiles import WEIGHT, exact_quantiles, quantiles_from_counts
from tokentide.queries import prices, prices_sql
from tokentide.session import create_small_dataframe

QUANTILES = {"least": 0.0, "tenth": 0.1, "median": 0.5, "most": 1.0}

SPILL_CONFIG = {
    "spark.sql.windowExec.buffer.in.memory.threshold": "8",
    "spark.sql.windowExec.buffer.spill.threshold": "32",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.mark.parametrize("limit", [5, 1000])
def test_exact_quantiles_handles_ties_duplicates_and_null_key(spark, limit):
    rng = random.Random(limit)
    sizes = {"one": 1, "two": 2, "five": 5, "many": 200, None: 41}
    groups = {
        key: [rng.choice([0.0, 1.5, rng.random()]) for _ in range(size)]
        for key, size in sizes.items()
    }
    rows = [
        (key, value, row_id)
        for key, values in groups.items()
        for row_id, value in enumerate(values)
    ]
    with force_large_group_path(spark, limit):
        df = create_small_dataframe(
            spark, rows + rows[::3], "key string, value double, id int"
        )
        result = exact_quantiles(df, ["key"], "value", QUANTILES)
    expected = [
        (key, len(values), *np.quantile(values, list(QUANTILES.values())))
        for key, values in groups.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("limit", [1, 1000])
def test_quantiles_from_counts_handles_very_large_counts(spark, limit):
    rows = [("A", 1.0, 10**12), ("A", 2.0, 1), ("A", 4.0, 10**12), ("A", 9.0, 1)]
    with force_large_group_path(spark, limit):
        counts_df = create_small_dataframe(
            spark, rows, f"key string, value double, {WEIGHT} bigint"
        )
        result = quantiles_from_counts(counts_df, ["key"], "value", QUANTILES)
    assert_same_rows(result, [("A", 2 * 10**12 + 2, 1.0, 1.0, 3.0, 9.0)])


@pytest.mark.parametrize(
    "name", ["contract_price_variability", "outlier_trades", "trailing_trade_quartiles"]
)
def test_results_match_sql_when_groups_spill_or_span_arrow_batches(
    spark, awkward, name
):
    with settings(spark, SPILL_CONFIG):
        assert_same_rows(
            getattr(prices, name)(spark, awkward),
            run_sql(awkward, getattr(prices_sql, name.upper())),
        )
