"""Tests for query plan and scratch directory properties that matter on a large cluster."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, spark_partition_id

from tests.support import (
    assert_same_rows,
    noted_actions,
    to_sorted_rows,
    settings,
    force_large_group_path,
)
from tokentide.cli import discover_queries
from tokentide.operators.prices import daily_median
from tokentide.operators.quantiles import slice_by_value
from tokentide.operators.skew import SLICE, find_large_groups, lookup_join
from tokentide.operators.tokens import token_median
from tokentide.operators.trades import filter_to_affected_contracts
from tokentide.queries.common import TODAY, load_daily, load_trades
from tokentide.session import scratch_folder, scratch_scope, run_concurrently
from tokentide.sources.files import Folder
from tokentide.sources.tables import Table

# Maximum number of shuffles per query when every group fits in a single task.
EXPECTED_SHUFFLES = {
    "daily_price_variability": 1,
    "outlier_trades": 1,
    "history_to_date_median": 1,
    "trailing_trade_quartiles": 1,
    "daily_token_median": 1,
    "token_snapshot": 1,
    "token_ownership_history": 1,
    "approx_daily_quartiles": 1,
    "listings_against_forecast": 1,
    "forecast_lookahead_audit": 1,
    "normalize_raw_trades": 0,
    "scaled_sequences": 2,
    "score_pooled_model": 2,
    "backtest_baselines": 2,
    "period_medians": 2,
}

RANKING_QUERIES = [
    "daily_median_table",
    "contract_price_variability",
    "contract_token_median",
    "outlier_trades",
    "period_medians",
    "history_to_date_median",
]


def capture_plan(df, capsys) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.explain()
    return capsys.readouterr().out


def test_daily_median_prunes_columns_and_pushes_down_filters(spark, awkward, capsys):
    plan = capture_plan(load_daily(spark, awkward, TODAY), capsys)
    assert (
        "ReadSchema: struct<tx_id:string,contract_id:string,ts:timestamp,price:double>"
        in plan
    )
    assert "LessThan(ts," in plan
    assert "GreaterThanOrEqual(price,0.0)" in plan
    assert plan.count("Exchange") == plan.count("Sort ") == 1


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLES.items())
def test_plans_limit_shuffles_and_avoid_expensive_operators(
    spark, awkward, capsys, name, shuffles
):
    plan = capture_plan(discover_queries()[name](spark, awkward), capsys)
    assert plan.count("Exchange") <= shuffles
    assert not any(
        node in plan
        for node in (
            "CartesianProduct",
            "NestedLoop",
            "SinglePartition",
            "BatchEvalPython",
        )
    )


def test_daily_activity_uses_one_scan_and_one_action_under_skew(spark, awkward):
    with force_large_group_path(spark), noted_actions(spark) as plans:
        discover_queries()["daily_activity"](spark, awkward).collect()
    (plan,) = plans
    assert (
        plan.count("token_trades.parquet"),
        plan.count("Exchange"),
        plan.count("collect_"),
    ) == (1, 2, 0)


@pytest.mark.parametrize("name", RANKING_QUERIES)
def test_price_statistics_do_not_collect_groups_in_memory(spark, awkward, name):
    with noted_actions(spark) as plans:
        discover_queries()[name](spark, awkward).collect()
    assert not any(
        node in "".join(plans)
        for node in ("collect_", "percentile", "ObjectHashAggregate")
    )


def test_token_median_aggregates_equal_prices_before_ranking(spark):
    tokens = spark.range(300_000).selectExpr(
        "'A' AS contract_id", "string(id) AS token_id", "double(id % 2) AS price"
    )
    with force_large_group_path(spark), noted_actions(spark) as plans:
        assert to_sorted_rows(token_median(tokens)) == [("A", 300_000, 0.5)]
    assert "/slices-" not in "".join(plans)


def test_large_group_in_small_file_is_sliced_by_default(spark, tmp_path, capsys):
    n_rows = 260_001
    path = tmp_path / "token_trades.parquet"
    columns = [
        "string(id) AS tx_id",
        "'A' AS contract_id",
        "timestamp_seconds(0) AS ts",
        "double(id % 3) AS price",
    ]
    spark.range(n_rows).selectExpr(*columns).write.parquet(
        str(path), compression="zstd"
    )
    assert sum(file.stat().st_size for file in path.iterdir()) < 2**20
    daily = load_daily(spark, str(tmp_path))
    assert "/slices-" in capture_plan(daily, capsys)
    assert to_sorted_rows(daily) == [("A", date(1970, 1, 1), n_rows, 1.0)]


@pytest.mark.parametrize(
    "name", ["token_price_estimates", "buyer_price_guide", "outlier_trades"]
)
def test_large_group_path_scans_trades_at_most_three_times(spark, awkward, name):
    with force_large_group_path(spark), noted_actions(spark) as plans:
        discover_queries()[name](spark, awkward).collect()
    assert 0 < "".join(plans).count("token_trades.parquet") <= 3


def test_large_group_scan_pushes_down_contract_filter(spark, awkward, capsys):
    trades = load_trades(spark, awkward)
    skewed_df = find_large_groups(trades, ["contract_id", "day"], limit=100).inside(
        trades
    )
    assert "EqualTo(contract_id,crowded)" in capture_plan(skewed_df, capsys)


def test_slice_size_is_bounded_when_values_are_tied(spark):
    df = spark.range(5000).selectExpr(
        "'crowded' AS key", "if(id < 4000, 1D, id) AS value", "id"
    )
    with force_large_group_path(spark, rows=100):
        sliced_df = slice_by_value(df, ["key"], "value")
    slices = (
        sliced_df.groupBy(SLICE)
        .agg(count("*"), F.min("value"), F.max("value"))
        .orderBy(SLICE)
        .collect()
    )
    assert sum(size for _, size, *_ in slices) == 5000
    assert max(size for _, size, *_ in slices) <= 100
    boundaries = [value for *_, low, high in slices for value in (low, high)]
    assert boundaries == sorted(boundaries)
    assert (
        sliced_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < 1250
    )


def test_lookup_join_spreads_skewed_key_across_tasks(spark):
    facts = spark.range(0, 6400, 1, 32).selectExpr("7L AS id")
    lookup = spark.range(10).selectExpr("id", "id * 2 AS twice")
    with force_large_group_path(spark, rows=100), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        task_totals = (
            lookup_join(facts, lookup, ["id"])
            .groupBy(spark_partition_id())
            .agg(F.sum("twice"))
            .collect()
        )
    assert sum(total for _, total in task_totals) == 6400 * 14
    assert max(total for _, total in task_totals) < 6400 * 14 / 3


def test_affected_contracts_filter_uses_broadcast_join_for_large_batch(spark, capsys):
    batch_df = spark.range(2_000_000).selectExpr("string(id % 300) AS contract_id")
    stored_df = spark.range(4000).selectExpr("string(id % 400) AS contract_id", "id")
    result = filter_to_affected_contracts(stored_df, batch_df)
    plan = capture_plan(result, capsys)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert to_sorted_rows(result) == to_sorted_rows(stored_df.filter("id % 400 < 300"))


def test_task_retries_do_not_change_output(spark, awkward, output):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost, says the test")

    trades = load_trades(spark, awkward)
    table = Table(spark, output, "daily")
    with force_large_group_path(spark):
        table.put(daily_median(trades.mapInArrow(fail_on_first_attempt, trades.schema)))
    assert_same_rows(table.read().drop("version"), daily_median(trades))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert Path(first).parent == Path(checkpoint_dir)


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    paths = [scratch_folder(spark, "before")]
    with scratch_scope():
        paths.append(scratch_folder(spark, "within"))
        run_concurrently(spark, lambda: paths.append(scratch_folder(spark, "beside")))
    paths.append(scratch_folder(spark, "after"))
    assert [Folder(spark, path).has("") for path in paths] == [True, False, False, True]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(fake_spark, "test")
