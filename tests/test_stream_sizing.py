"""Tests for how streaming task counts and state store metrics scale with input size."""

from datetime import date

import pytest

from tests.support import noted_actions, to_sorted_rows, settings, stop_at
from tests.test_streaming import FileStreamHarness, forecast, trade
from tokentide.operators.scoring import Network
from tokentide.operators.trades import valid_trades
from tokentide.operators.training import Training
from tokentide.queries import streams
from tokentide.session import shuffle_partitions
from tokentide.streaming import activity, batches, forecasts, medians
from tokentide.streaming.closing import closed_medians
from tokentide.streaming.correction import backfill_late_trades
from tokentide.streaming.replay import FileStreamReplay, run_available_now

STATEFUL_JOBS = [
    streams.stream_forecast_errors,
    streams.stream_daily_median,
    streams.stream_daily_price_range,
    streams.late_trade_correction,
    streams.stream_next_day_forecast,
    streams.stream_retrain_forecast,
]


@pytest.mark.parametrize("query", STATEFUL_JOBS)
def test_state_metrics_scale_at_most_linearly_with_input_size(
    spark, awkward, monkeypatch, query
):
    def get_partition_count(input_gib: int) -> int:
        partition_counts = []

        def record_partition_count(_, source, *args, **kwargs) -> bool:
            partition_counts.append(shuffle_partitions(source[0].sparkSession))
            return True

        monkeypatch.setattr(streams, "input_bytes", lambda _: input_gib * 2**30)
        with settings(spark, {"spark.sql.shuffle.partitions": "20000"}), stop_at(
            FileStreamReplay, "__init__", record_partition_count
        ):
            query(spark, awkward)
        return partition_counts[0]

    # Each task reports metrics for every partition, so the total is quadratic in the partition count.
    small_metric_count = get_partition_count(1) ** 2
    large_metric_count = get_partition_count(1000) ** 2
    assert small_metric_count < large_metric_count <= 1.1 * 1000 * small_metric_count
    assert large_metric_count < 1_000_000


def test_forecast_scoring_does_not_broadcast_medians(spark, tmp_path, output):
    trade_source = FileStreamHarness(spark, tmp_path / "trades")
    forecast_source = FileStreamHarness(spark, tmp_path / "log", "forecast_log")
    trade_source.send(
        trade("a", "01 10:00", 2.0, "01 10:01"), trade("b", "03 10:00", 1.0, "03 10:01")
    )
    forecast_source.send(forecast(1, 3.0, "01 08:00"))
    with noted_actions(trade_source.stream.sparkSession) as plans:
        run_available_now(
            forecasts.forecast_errors(
                trade_source.stream, forecast_source.stream, output
            )
        )
    assert "BroadcastExchange" not in "".join(plans)
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/forecast_errors").select("forecast_id", "error")
    ) == [(1, 1.0)]


def count_tasks_and_passes(
    spark, tmp_path, output, monkeypatch, module, job
) -> tuple[list[int], int]:
    """Run `job` on many small files and return the task count per batch and the total passes over all batches."""
    source = FileStreamHarness(spark, tmp_path / "feed")
    task_counts = []
    source.stream.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        on_time_trades = [
            trade(str(price), "01 10:00", float(price), "01 10:01")
            for price in range(9)
        ]
        source.send(
            *on_time_trades,
            trade("late", "01 11:00", 50.0, "03 10:00"),
            trade("closing", "03 10:00", 1.0, "03 10:01"),
        )

    def each_batch_with_task_counts(stream, output, process, **options):
        def count_and_process(batch_df, batch_id):
            task_counts.append(batch_df.rdd.getNumPartitions())
            process(batch_df, batch_id)

        return batches.each_batch(stream, output, count_and_process, **options)

    monkeypatch.setattr(module, "each_batch", each_batch_with_task_counts)
    with noted_actions(source.stream.sparkSession) as plans:
        run_available_now(job(source.stream, output))
    return task_counts, sum("ExistingRDD" in plan for plan in plans)


def test_daily_medians_use_one_pass_and_few_tasks_per_batch(
    spark, tmp_path, output, monkeypatch
):
    task_counts, num_passes = count_tasks_and_passes(
        spark, tmp_path, output, monkeypatch, medians, medians.daily_medians
    )
    assert (max(task_counts), num_passes) == (4, len(task_counts))
    assert to_sorted_rows(
        closed_medians(spark, output).read().select("n_tx", "median_price")
    ) == [(9, 4.0)]


def test_backfill_does_not_broadcast_medians(spark, tmp_path, output):
    source = FileStreamHarness(spark, tmp_path / "feed")
    source.send(
        trade("a", "01 10:00", 1.0, "01 10:01"),
        trade("late", "01 11:00", 3.0, "04 00:00"),
    )
    run_available_now(medians.daily_medians(source.stream, output))
    with noted_actions(spark) as plans:
        backfill_late_trades(
            valid_trades(spark.read.parquet(f"{tmp_path}/feed")), output
        )
    median_plans = [plan for plan in plans if "closed_medians" in plan]
    assert median_plans
    assert "BroadcastExchange" not in "".join(median_plans)
    assert to_sorted_rows(
        closed_medians(spark, output).read().select("n_tx", "n_late", "median_price")
    ) == [(2, 1, 2.0)]


def make_daily_trades(first_day: int, last_day: int) -> list[tuple]:
    return [
        trade(str(day), f"{day:02} 10:00", float(day), f"{day:02} 10:01")
        for day in range(first_day, last_day + 1)
    ]


def test_next_day_forecasts_do_not_broadcast_closed_days(spark, tmp_path, output):
    source = FileStreamHarness(spark, tmp_path / "feed")
    config = Training()
    weights = config.initial_weights()
    network = Network(
        date(2024, 1, 8),
        config.lookback,
        config.hidden_units,
        config.features,
        config.scaling,
        weights,
    )
    source.send(*make_daily_trades(1, 9), *make_daily_trades(11, 12))
    with noted_actions(source.stream.sparkSession) as plans:
        run_available_now(forecasts.next_day_forecasts(source.stream, network, output))
    assert "BroadcastExchange" not in "".join(plans)
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/next_day_forecasts").selectExpr("day(day)")
    ) == [(9,), (10,), (12,)]


def test_price_ranges_use_one_pass_and_few_tasks_per_batch(
    spark, tmp_path, output, monkeypatch
):
    task_counts, num_passes = count_tasks_and_passes(
        spark, tmp_path, output, monkeypatch, activity, activity.daily_price_ranges
    )
    assert (max(task_counts), num_passes) == (4, len(task_counts))
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/price_ranges").select("n_tx", "max_price")
    ) == [(9, 8.0)]
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/uncounted_trades").select("tx_id")
    ) == [("late",)]


def test_retraining_does_not_broadcast_models(spark, tmp_path, output):
    source = FileStreamHarness(spark, tmp_path / "feed")
    with noted_actions(source.stream.sparkSession) as plans:
        for day_range in ((1, 10), (11, 12)):
            source.send(*make_daily_trades(*day_range))
            run_available_now(forecasts.retrained_forecasts(source.stream, output))
    assert "BroadcastExchange" not in "".join(plans)
    current_forecasts = spark.read.parquet(f"{output}/current_forecasts")
    assert to_sorted_rows(
        current_forecasts.selectExpr("day(day)", "model", "n_train")
    ) == [(12, "lstm", 4)]
