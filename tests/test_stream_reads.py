"""Tests for how often streaming queries scan micro-batches and tables, and how they handle edge-case rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col

from tests.support import (
    at,
    list_parquet_files,
    noted_actions,
    to_sorted_rows,
    stop_at,
    force_large_group_path,
)
from tests.test_streaming import FileStreamHarness, forecast, trade
from tokentide.operators import skew
from tokentide.operators.trades import valid_trades
from tokentide.sources.tables import Table
from tokentide.streaming import batches, forecasts, medians
from tokentide.streaming.closing import closed_medians, late_trades
from tokentide.streaming.correction import backfill_late_trades
from tokentide.streaming.replay import run_available_now


@contextmanager
def rows_scanned(spark, folder: str) -> Iterator[list[int]]:
    """Record the row count of each non-empty Parquet scan under `folder` in the block. Cache reads are excluded."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    counts = []
    scan_metrics = {}
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_java(status_store.executionsList())
        }

    previous_ids = get_execution_ids()
    yield counts
    for execution_id in get_execution_ids() - previous_ids:
        values = as_java(status_store.executionMetrics(execution_id))
        values = {entry.getKey(): entry.getValue() for entry in values.entrySet()}
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet") and folder in node.desc():
                for metric in as_java(node.metrics()):
                    if (
                        metric.name() == "number of output rows"
                        and metric.accumulatorId() in values
                    ):
                        scan_metrics[execution_id, metric.accumulatorId()] = values[
                            metric.accumulatorId()
                        ]
    counts += [
        count
        for value in scan_metrics.values()
        if (count := int(value.replace(",", "")))
    ]


def untruncated_plan_feed(feed: FileStreamHarness) -> FileStreamHarness:
    feed.stream.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return feed


def make_trade(
    tx_id: str,
    contract: str | None,
    token: str | None,
    day: int,
    price: float | None,
    buyer=None,
) -> tuple:
    return (
        tx_id,
        contract,
        token,
        at(f"2024-01-{day:02}"),
        price,
        buyer,
        at("2024-02-01"),
    )


def test_batch_scans_each_stored_token_once_with_or_without_compaction(
    spark, tmp_path, output
):
    feed = untruncated_plan_feed(FileStreamHarness(spark, tmp_path / "feed"))

    def run_batch(day: int, n_tokens: int) -> list[int]:
        feed.send(
            *[
                make_trade(f"{day}-{token}", "A", str(token), day, float(day), "ann")
                for token in range(n_tokens)
            ]
        )
        with rows_scanned(spark, "/tokens/part=") as row_counts:
            run_available_now(medians.token_medians(feed.stream, output))
        return sorted(row_counts)

    assert run_batch(1, 100) == []
    assert run_batch(2, 4) == [100]
    assert run_batch(3, 5) == [4, 100]
    assert run_batch(4, 60) == [105]
    latest_df = medians.get_latest_token_medians(
        spark.read.parquet(f"{output}/token_medians")
    )
    assert to_sorted_rows(latest_df) == [("A", 100, 4.0, 1, at("2024-01-04"))]


def test_token_medians_handle_nulls_duplicates_out_of_order_sales_and_invalid_batches(
    spark, tmp_path, output
):
    feed = FileStreamHarness(spark, tmp_path / "feed")

    def run_batch(*rows: tuple) -> list[tuple]:
        feed.send(*rows)
        run_available_now(medians.token_medians(feed.stream, output))
        return to_sorted_rows(
            medians.get_latest_token_medians(
                Table(spark, output, "token_medians").read()
            )
        )

    invalid = [
        make_trade("x", None, "1", 9, 1.0),
        make_trade("y", "A", None, 9, 1.0),
        make_trade("z", "A", "1", 9, None),
    ]
    trades_a = [
        make_trade(f"a{token}", "A", str(token), 5, float(token)) for token in range(9)
    ]
    trade_b = make_trade("b", "B", "1", 5, 7.0, "bob")
    expected_a = ("A", 9, 4.0, 0, at("2024-01-05"))
    assert run_batch(*invalid) == []
    assert run_batch(*trades_a, *trades_a, *invalid) == [expected_a]
    assert (
        run_batch(trade_b, trade_b)
        == run_batch(*invalid)
        == [expected_a, ("B", 1, 7.0, 1, at("2024-01-05"))]
    )
    # The partition containing B is compacted, and the older sale is superseded by one in the untouched partition.
    assert run_batch(
        make_trade("older", "A", "0", 1, 99.0, "cy"),
        make_trade("newer", "A", "1", 6, 50.0, "ann"),
    ) == [
        ("A", 9, 5.0, 1, at("2024-01-06")),
        ("B", 1, 7.0, 1, at("2024-01-05")),
    ]
    assert (
        medians.get_latest_token_sales(spark.read.parquet(f"{output}/tokens")).count()
        == 10
    )


def test_scoring_scans_each_batch_once_and_handles_nulls_and_duplicates(
    spark, tmp_path, output
):
    trade_feed = FileStreamHarness(spark, tmp_path / "trades")
    forecast_feed = FileStreamHarness(spark, tmp_path / "log", "forecast_log")
    on_time = trade("a", "01 10:00", 2.0, "01 10:01")
    late = trade("late", "01 11:00", 9.0, "03 10:00")
    trade_feed.send(
        on_time, on_time, late, (None, *on_time[1:]), ("b", None, *on_time[2:])
    )
    earlier = forecast(1, 3.0, "01 08:00")
    later = forecast(2, 7.0, "01 09:00")
    null_model = 3, *later[1:3], None, *later[4:]
    forecast_feed.send(
        earlier,
        earlier,
        (None, *later[1:]),
        (4, None, *later[2:]),
        forecast(5, None, "01 09:00"),
        null_model,
    )
    with noted_actions(trade_feed.stream.sparkSession) as plans:
        run_available_now(
            forecasts.forecast_errors(trade_feed.stream, forecast_feed.stream, output)
        )

    errors = Table(spark, output, "forecast_errors").read()
    assert to_sorted_rows(errors.select("model_name", "forecast_id", "error")) == [
        (None, 3, 5.0),
        ("desk", 1, 1.0),
    ]
    assert to_sorted_rows(
        Table(spark, output, "issued_forecasts").read().select("forecast_id")
    ) == [(1,), (1,), (3,), (4,)]
    assert to_sorted_rows(late_trades(spark, output).read().drop("day", "batch")) == [
        late
    ]
    assert (
        sum("ExistingRDD" in plan for plan in plans)
        == batches.read_last_finished_batch(spark, output) + 1
    )
    assert "InMemoryTableScan" not in "".join(plans)


@pytest.mark.parametrize(("contracts", "is_crowded"), [(20, False), (1, True)])
def test_closed_day_group_sizes_are_counted_only_when_skew_is_possible(
    spark, tmp_path, output, contracts, is_crowded
):
    feed = FileStreamHarness(spark, tmp_path / "feed")
    ts = at("2024-01-01")
    day_trades = [
        (str(i), f"c{i % contracts}", "1", ts, float(i), "ann", ts) for i in range(60)
    ]
    feed.send(*day_trades, trade("closing", "03 10:00", 1.0, "03 10:01"))
    with force_large_group_path(feed.stream.sparkSession, rows=10), noted_actions(
        feed.stream.sparkSession
    ) as plans:
        run_available_now(medians.daily_medians(feed.stream, output))
    result = closed_medians(spark, output).read().select("contract_id", "median_price")
    assert dict(to_sorted_rows(result)) == {
        f"c{i}": i + (60 - contracts) / 2 for i in range(contracts)
    }
    assert ("_pieces" in "".join(plans)) == ("/slices-" in "".join(plans)) == is_crowded


@pytest.mark.parametrize(
    ("n_rows", "crowd"), [(0, 0), (200_000, 1), (200_000, 300), (200_000, 40_000)]
)
def test_group_size_bound_holds_when_cardinality_exceeds_sketch_capacity(
    spark, n_rows, crowd
):
    # The skewed group has a null key and comes first, so that all later groups can evict it from the sketch.
    df = spark.range(-n_rows, n_rows, 1, 4).selectExpr(
        "id", f"if(id < {crowd}, NULL, id) AS key"
    )
    observation = Observation()
    bound = skew.group_size_bound(["key"], col("id") >= 0)
    df.observe(observation, bound.alias("bound")).write.format("noop").mode(
        "append"
    ).save()
    assert crowd <= observation.get["bound"] <= crowd + n_rows / 100


def test_backfill_scans_stored_medians_once_and_handles_nulls_duplicates_and_replays(
    spark, tmp_path, output
):
    feed = FileStreamHarness(spark, tmp_path / "feed")
    table = closed_medians(spark, output)

    def run_batch(*rows: tuple) -> None:
        feed.send(*rows)
        run_available_now(medians.daily_medians(feed.stream, output))

    def run_backfill() -> tuple[int, set[str]]:
        """Backfill late trades and return the scan count of the medians table and the rewritten day partitions."""
        files_before = list_parquet_files(table.folder.path)
        with noted_actions(spark) as plans:
            backfill_late_trades(
                valid_trades(spark.read.parquet(f"{tmp_path}/feed")), output
            )
        scans = [
            line
            for line in "".join(plans).splitlines()
            if "/closed_medians/day=" in line
        ]
        return len(scans), {
            Path(file).parent.name
            for file in list_parquet_files(table.folder.path) - files_before
        }

    first = trade("a", "01 10:00", 1.0, "01 10:01")
    second = trade("b", "02 10:00", 4.0, "02 10:01")
    run_batch(
        first,
        second,
        ("other", "B", *first[2:]),
        trade("closing", "04 10:00", 1.0, "04 10:01"),
    )
    assert run_backfill() == (0, set())
    late = trade("late", "01 11:00", 3.0, "04 11:00")
    run_batch(
        late,
        late,
        second,
        ("alone", "C", *late[2:]),
        (None, *late[1:]),
        ("nowhere", None, *late[2:]),
    )
    assert run_backfill() == (1, {"day=2024-01-01"})
    run_batch(late, second)
    assert run_backfill() == (1, set())

    run_batch(late, trade("later", "02 11:00", 6.0, "04 12:00"))
    with stop_at(Table, "replace", lambda *_: True):
        run_backfill()
    assert run_backfill() == (1, {"day=2024-01-02"})
    result = table.read().selectExpr(
        "contract_id", "day(day)", "n_tx", "n_late", "emitted_median", "median_price"
    )
    assert to_sorted_rows(result) == [
        ("A", 1, 2, 1, 1.0, 2.0),
        ("A", 2, 2, 1, 4.0, 5.0),
        ("B", 1, 1, 0, 1.0, 1.0),
        ("C", 1, 1, 1, None, 3.0),
    ]
