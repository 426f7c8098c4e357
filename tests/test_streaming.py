"""Tests for streaming jobs with varying batch boundaries, crashes and out-of-order data."""

import json
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand
from tests.support import (
    assert_same_rows,
    at,
    list_parquet_files,
    noted_actions,
    to_sorted_rows,
    run_sql,
    stop_at,
    force_large_group_path,
)
from tokentide.operators import screening
from tokentide.operators.trades import valid_trades
from tokentide.operators.training import Training
from tokentide.queries import streams, streams_sql
from tokentide.session import create_small_dataframe, scratch_folder
from tokentide.sources.files import Folder
from tokentide.sources.readers import read_table
from tokentide.sources.schemas import TABLE_SCHEMAS
from tokentide.sources.tables import Table
from tokentide.streaming import (
    activity,
    batches,
    closing,
    forecasts,
    ingestion,
    medians,
)
from tokentide.streaming.correction import backfill_late_trades
from tokentide.streaming.replay import (
    NO_DATA_BATCHES_ENABLED_KEY,
    FileStreamReplay,
    run_available_now,
)

# Spark's stateful operator IDs for a stream that closes days: price counts and deduplication.
TALLIES, IDS = 0, 1


class FileStreamHarness:
    """A file stream source that tests append rows to, running in its own Spark session."""

    def __init__(self, spark, folder, table: str = "token_trades"):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = TABLE_SCHEMAS[table]
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 2)
        self.stream = session.readStream.schema(self._schema).parquet(self._folder)

    def send(self, *rows: tuple) -> None:
        create_small_dataframe(self._spark, list(rows), self._schema).coalesce(
            1
        ).write.mode("append").parquet(self._folder)


def state(spark, output: str, operator_id: int):
    return (
        spark.read.format("statestore")
        .option("operatorId", operator_id)
        .load(f"{output}/checkpoint")
    )


def trade(tx_id: str, ts: str, price: float, indexed_at: str) -> tuple:
    return (
        tx_id,
        "A",
        "1",
        at(f"2024-01-{ts}"),
        price,
        tx_id,
        at(f"2024-01-{indexed_at}"),
    )


def forecast(forecast_id: int, predicted: float, issued_at: str) -> tuple:
    return (
        forecast_id,
        "A",
        date(2024, 1, 1),
        "desk",
        date(2024, 1, 1),
        predicted,
        at(f"2024-01-{issued_at}"),
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (streams.stream_daily_median, streams_sql.STREAM_DAILY_MEDIAN),
        (streams.stream_intraday_median, streams_sql.STREAM_INTRADAY_MEDIAN),
        (streams.stream_token_median, streams_sql.STREAM_TOKEN_MEDIAN),
        (streams.stream_ingest_messages, streams_sql.STREAM_INGEST_MESSAGES),
        (streams.stream_forecast_errors, streams_sql.STREAM_FORECAST_ERRORS),
        (streams.stream_price_alerts, streams_sql.STREAM_PRICE_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_retry_after_post_write_crash_is_idempotent(
    spark, awkward, monkeypatch, query, statement
):
    crashed_batch_ids = []

    def each_batch_with_crashes(stream, output, process, **options):
        def process_and_crash(batch_df, batch_id):
            process(batch_df, batch_id)
            if batch_id in (1, 2) and batch_id not in crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise RuntimeError("stopped by the test")

        return batches.each_batch(stream, output, process_and_crash, **options)

    def run_with_restart(replay, job):
        for _ in replay.deliveries():
            previous_crash_count = None
            while previous_crash_count != len(crashed_batch_ids):
                previous_crash_count = len(crashed_batch_ids)
                try:
                    run_available_now(job(*replay.streams))
                except StreamingQueryException as exc:
                    assert "stopped by the test" in str(exc)

    for module in (forecasts, ingestion, medians):
        monkeypatch.setattr(module, "each_batch", each_batch_with_crashes)
    monkeypatch.setattr(FileStreamReplay, "run", run_with_restart)
    assert_same_rows(query(spark, awkward, loads=2), run_sql(awkward, statement))
    assert crashed_batch_ids


def test_day_closes_at_1am_and_its_state_is_evicted(spark, tmp_path, output):
    source = FileStreamHarness(spark, tmp_path / "feed")
    medians_table = closing.closed_medians(spark, output)

    def send_and_run(*rows: tuple) -> list[tuple]:
        source.send(*rows)
        run_available_now(medians.daily_medians(source.stream, output))
        return to_sorted_rows(medians_table.read().drop("n_late", "emitted_median"))

    first_trade = trade("a", "01 10:00", 1.0, "01 10:01")
    first_day_row = ("A", date(2024, 1, 1), 3, 2.0)
    assert send_and_run(first_trade, trade("b", "01 11:00", 2.0, "01 11:01")) == []
    assert (
        send_and_run(first_trade, trade("c", "01 23:00", 9.0, "02 00:59:59.999999"))
        == []
    )
    with stop_at(
        Folder, "write_json", lambda folder, *_: folder.path.endswith("progress")
    ):
        send_and_run(
            trade("late", "01 23:30", 50.0, "02 01:00"),
            trade("d", "02 00:30", 4.0, "02 01:00"),
        )
    assert send_and_run(trade("out of order", "01 12:00", 70.0, "01 12:01")) == [
        first_day_row
    ]
    assert send_and_run(trade("e", "05 00:00", 5.0, "05 00:01")) == [
        first_day_row,
        ("A", date(2024, 1, 2), 1, 4.0),
    ]
    send_and_run(trade("f", "06 02:00", 6.0, "06 02:01"))
    send_and_run(trade("g", "06 03:00", 7.0, "06 03:01"))

    assert to_sorted_rows(
        spark.read.parquet(f"{output}/late_trades").select("tx_id")
    ) == [("late",), ("out of order",)]
    assert to_sorted_rows(state(spark, output, IDS).select("key.tx_id")) == [
        ("f",),
        ("g",),
    ]
    assert to_sorted_rows(state(spark, output, TALLIES).select("key.price")) == [
        (6.0,),
        (7.0,),
    ]


def test_skewed_day_is_stored_as_price_counts_across_state_partitions(
    spark, tmp_path, output
):
    source = FileStreamHarness(spark, tmp_path / "feed")
    skewed_trades = [
        trade(str(i), "01 10:00", float(i % 30), "01 10:01") for i in range(3000)
    ]
    # A trade published before its event time must not close the intervening days.
    for rows in (
        [*skewed_trades[:2000], trade("early", "09 10:00", 1.0, "01 10:01")],
        skewed_trades[1000:],
    ):
        source.send(*rows)
        run_available_now(medians.daily_medians(source.stream, output))
    state_df = state(spark, output, TALLIES).filter("day(key.day) = 1")
    assert to_sorted_rows(state_df.select("key.price", "value.count")) == [
        (price, 100) for price in range(30)
    ]
    assert state_df.select("partition_id").distinct().count() > 1
    assert "RocksDB" in Path(output, "checkpoint/offsets/0").read_text()

    source.send(trade("closing", "02 01:00", 1.0, "02 01:00"))
    with force_large_group_path(source.stream.sparkSession):
        run_available_now(medians.daily_medians(source.stream, output))
    assert to_sorted_rows(
        closing.closed_medians(spark, output).read().select("n_tx", "median_price")
    ) == [(3000, 14.5)]


def test_batch_runs_one_action_plus_one_per_table_with_new_rows(
    spark, tmp_path, output
):
    source = FileStreamHarness(spark, tmp_path / "feed")

    def count_actions(row: tuple) -> int:
        source.send(row)
        with noted_actions(source.stream.sparkSession) as plans:
            run_available_now(medians.daily_medians(source.stream, output))
        return len(plans)

    source.stream.sparkSession.conf.set(NO_DATA_BATCHES_ENABLED_KEY, False)
    count_actions(trade("a", "01 10:00", 1.0, "01 10:01"))
    assert count_actions(trade("closing", "02 10:00", 2.0, "02 10:01")) == 1
    assert count_actions(trade("b", "02 11:00", 3.0, "02 11:01")) == 2
    assert count_actions(trade("late", "01 11:00", 4.0, "02 12:00")) == 2
    assert to_sorted_rows(
        closing.closed_medians(spark, output).read().select("n_tx", "median_price")
    ) == [(1, 1.0)]
    assert to_sorted_rows(
        closing.late_trades(spark, output).read().select("tx_id")
    ) == [("late",)]


def test_crash_between_processing_and_commit_loses_no_trades(spark, tmp_path, output):
    source = FileStreamHarness(spark, tmp_path / "feed")
    source.send(trade("a", "01 10:00", 1.0, "01 10:01"))
    with stop_at(batches.IncrementalStateTable, "empty_freed_parts", lambda *_: True):
        run_available_now(medians.daily_medians(source.stream, output))
    assert batches.read_last_finished_batch(spark, output) == 0

    source.send(
        trade("b", "01 11:00", 2.0, "01 11:01"),
        trade("closing", "02 10:00", 9.0, "02 10:01"),
    )
    run_available_now(medians.daily_medians(source.stream, output))
    assert to_sorted_rows(
        closing.closed_medians(spark, output).read().select("n_tx", "median_price")
    ) == [(2, 1.5)]


def test_small_closed_day_writes_one_file_regardless_of_task_count(
    spark, tmp_path, output
):
    source = FileStreamHarness(spark, tmp_path / "feed")
    timestamps = [at(f"2024-01-0{day} 10:00") for day in (1, 2, 3)]
    source.send(
        *[
            (f"{ts}-{i}", f"c{i}", "1", ts, 1.0, "ann", ts)
            for ts in timestamps
            for i in range(20)
        ]
    )
    run_available_now(medians.daily_medians(source.stream, output))
    partition_dirs = sorted(
        Path(file).parent.name
        for file in list_parquet_files(f"{output}/closed_medians")
    )
    assert partition_dirs == ["day=2024-01-01", "day=2024-01-02"]
    assert closing.closed_medians(spark, output).read().count() == 40


def test_late_trade_backfill_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path, output
):
    source = FileStreamHarness(spark, tmp_path / "feed")
    medians_table = closing.closed_medians(spark, output)

    def send_and_run(*rows: tuple) -> None:
        source.send(*rows)
        run_available_now(medians.daily_medians(source.stream, output))

    def run_backfill() -> list[tuple]:
        backfill_late_trades(
            valid_trades(spark.read.parquet(f"{tmp_path}/feed")), output
        )
        return to_sorted_rows(
            medians_table.read().selectExpr(
                "day(day)", "n_tx", "n_late", "emitted_median", "median_price"
            )
        )

    on_time_trade = trade("b", "02 10:00", 4.0, "02 10:01")
    late_trade = trade("late", "01 11:00", 3.0, "04 00:00")
    send_and_run(trade("a", "01 10:00", 1.0, "01 10:01"), on_time_trade, late_trade)
    with stop_at(Table, "replace", lambda *_: True):
        run_backfill()
    assert (
        run_backfill() == run_backfill() == [(1, 2, 1, 1.0, 2.0), (2, 1, 0, 4.0, 4.0)]
    )
    files_before = list_parquet_files(f"{output}/closed_medians")
    send_and_run(
        on_time_trade,
        late_trade,
        trade("later", "01 12:00", 9.0, "09 00:00"),
        trade("alone", "03 12:00", 7.0, "09 00:00"),
    )
    assert run_backfill() == [
        (1, 3, 2, 1.0, 3.0),
        (2, 1, 0, 4.0, 4.0),
        (3, 1, 1, None, 7.0),
    ]
    rewritten_partitions = {
        Path(file).parent.name
        for file in list_parquet_files(f"{output}/closed_medians") - files_before
    }
    assert rewritten_partitions == {"day=2024-01-01", "day=2024-01-03"}


def test_small_batch_does_not_rewrite_or_rank_stored_tokens(spark, tmp_path, output):
    source = FileStreamHarness(spark, tmp_path / "feed")

    def send_and_run(num_tokens: int, num_contracts: int, price: float) -> None:
        ts = at("2024-01-01").replace(second=int(price))
        tokens = [
            (f"c{i % num_contracts}", str(i // num_contracts))
            for i in range(num_tokens)
        ]
        source.send(
            *[(f"{price}{token}", *token, ts, price, "ann", ts) for token in tokens]
        )
        run_available_now(medians.token_medians(source.stream, output))

    send_and_run(6000, 100, 1.0)
    files_before = list_parquet_files(output)
    with noted_actions(source.stream.sparkSession) as plans:
        send_and_run(50, 1, 2.0)
    assert files_before < list_parquet_files(output)
    assert (
        sum(
            pq.read_metadata(f"{output}/{file}").num_rows
            for file in list_parquet_files(output) - files_before
        )
        == 50 + 1
    )
    scans = [line for line in "".join(plans).splitlines() if "/tokens/part=" in line]
    assert scans
    assert all("EqualTo(contract_id,c0)" in scan for scan in scans)

    send_and_run(40, 1, 3.0)
    stored_tokens = spark.read.parquet(f"{output}/tokens")
    assert stored_tokens.count() == 6000 + 50
    assert to_sorted_rows(
        medians.get_latest_token_sales(stored_tokens).groupBy("price").count()
    ) == [(2.0, 10), (3.0, 40), (1.0, 5950)]


def test_large_batch_updates_only_affected_contracts_despite_prefilter_false_positives(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(screening, "SCREEN_WORDS", 1)
    source = FileStreamHarness(spark, tmp_path / "feed")
    ts = at("2024-01-01")
    for num_contracts, price in ((400, 1.0), (300, 2.0)):
        source.send(
            *[
                (f"{price}-{i}", f"c{i}", str(price), ts, price, "ann", ts)
                for i in range(num_contracts)
            ]
        )
        run_available_now(medians.token_medians(source.stream, output))
    updated_medians = (
        spark.read.parquet(f"{output}/token_medians").filter("batch = 1").drop("batch")
    )
    assert_same_rows(updated_medians, [(f"c{i}", 2, 1.5, 1, ts) for i in range(300)])


def test_replayed_messages_are_deduplicated_without_scanning_stored_trades(
    spark, tmp_path, output
):
    source = FileStreamHarness(spark, tmp_path / "feed", "trade_messages")

    def send_and_run(*messages: tuple[int, str]) -> None:
        fields = {"contract_id": "A", "ts": "2024-01-01 00:00:00", "price": 1}
        source.send(
            *[
                (message_id, at("2024-01-01"), json.dumps({"tx_id": tx_id, **fields}))
                for message_id, tx_id in messages
            ]
        )
        run_available_now(ingestion.ingest_messages(source.stream, output))

    send_and_run((2, "a"), (1, "a"))
    with noted_actions(source.stream.sparkSession) as plans:
        send_and_run((3, "a"), (4, "b"))
    assert "feed_trades" not in "".join(plans)
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/feed_trades").select("tx_id", "message_id")
    ) == [("a", 1), ("b", 4)]


def test_batch_recomputes_only_affected_contracts_and_hours(spark, tmp_path, output):
    source = FileStreamHarness(spark, tmp_path / "feed")
    morning_trades = [
        trade(str(hour), f"01 0{hour}:00", float(hour), f"01 0{hour}:01")
        for hour in (1, 2, 3)
    ]
    for rows in (
        [*morning_trades, ("other", "B", *morning_trades[0][2:])],
        [trade("new", "01 03:30", 9.0, "01 03:31")],
    ):
        source.send(*rows)
        run_available_now(medians.intraday_medians(source.stream, output))
    updated_medians = (
        spark.read.parquet(f"{output}/intraday_medians")
        .filter("batch = 1")
        .drop("day", "batch")
    )
    assert to_sorted_rows(updated_medians) == [("A", 3, 4, 2.5)]


def test_batches_with_skewed_contract_clean_up_scratch_folders(spark, tmp_path, output):
    source = FileStreamHarness(spark, tmp_path / "feed")
    scratch_root = Folder(spark, scratch_folder(spark, "test").rpartition("/")[0])
    for ts in (at("2024-01-01"), at("2024-01-02")):
        source.send(
            *[
                (f"{ts}-{token}", "A", str(token), ts, float(token), "ann", ts)
                for token in range(9)
            ]
        )
        with force_large_group_path(source.stream.sparkSession), noted_actions(
            source.stream.sparkSession
        ) as plans:
            run_available_now(medians.token_medians(source.stream, output))
        used_folders = set(re.findall("[a-z-]+-[0-9a-f]{32}", "".join(plans)))
        assert any(name.startswith("slices-") for name in used_folders)
        assert not used_folders & set(scratch_root.names())


def test_price_range_stream_uses_rocksdb_and_quarantines_early_and_late_trades(
    spark, tmp_path, output
):
    source = FileStreamHarness(spark, tmp_path / "feed")
    indexed_at_by_tx_id = {
        "counted": "02 10:01",
        "early": "02 09:59",
        "late": "03 01:00",
    }
    source.send(
        *[
            trade(tx_id, "02 10:00", 1.0, indexed_at)
            for tx_id, indexed_at in indexed_at_by_tx_id.items()
        ]
    )
    run_available_now(activity.daily_price_ranges(source.stream, output))
    uncounted_trades = spark.read.parquet(f"{output}/uncounted_trades").select(
        "tx_id", "reason"
    )
    assert to_sorted_rows(uncounted_trades) == [("early", "early"), ("late", "late")]
    assert "RocksDB" in Path(output, "checkpoint/offsets/0").read_text()


def test_unsupported_streaming_features_are_rejected_at_startup(
    spark, tmp_path, output
):
    config = Training(features=("filled_price", "volume"))
    with pytest.raises(ValueError, match="volume"):
        forecasts.retrained_forecasts(
            FileStreamHarness(spark, tmp_path / "feed").stream, output, config
        )


def test_forecast_arriving_after_day_closes_is_still_scored(spark, tmp_path, output):
    trade_source = FileStreamHarness(spark, tmp_path / "trades")
    forecast_source = FileStreamHarness(spark, tmp_path / "log", "forecast_log")
    trade_source.send(
        trade("a", "01 10:00", 2.0, "01 10:01"), trade("b", "03 10:00", 1.0, "03 10:01")
    )
    forecast_source.send(forecast(1, 3.0, "01 08:00"))
    run_available_now(
        forecasts.forecast_errors(trade_source.stream, forecast_source.stream, output)
    )
    forecast_source.send(
        forecast(2, 2.5, "01 23:59:59.999999"), forecast(3, 2.0, "02 00:00")
    )
    run_available_now(
        forecasts.forecast_errors(trade_source.stream, forecast_source.stream, output)
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/forecast_errors").select("forecast_id", "error")
    ) == [(2, 0.5)]


def test_trade_replayed_in_later_batch_alerts_once(spark, tmp_path, output):
    source = FileStreamHarness(spark, tmp_path / "feed")
    forecast_log = spark.createDataFrame(
        [forecast(1, 2.0, "01 10:00")], TABLE_SCHEMAS["forecast_log"]
    )
    high_price_trade = trade("dear", "01 10:00", 4.5, "01 10:01")
    for other_trades in (
        [trade("double", "01 11:00", 4.0, "01 11:01")],
        [trade("free", "01 12:00", 0.0, "20 12:00")],
    ):
        source.send(
            high_price_trade,
            trade("unforecast", "01 09:59", 9.0, "01 10:01"),
            *other_trades,
        )
        run_available_now(forecasts.alerts(source.stream, lambda: forecast_log, output))
    alerts = spark.read.parquet(f"{output}/price_alerts")
    assert to_sorted_rows(alerts.select("tx_id", "side")) == [
        ("dear", "high"),
        ("free", "low"),
    ]


def test_price_ranges_are_independent_of_batch_boundaries(spark, awkward):
    expected = run_sql(awkward, streams_sql.STREAM_DAILY_PRICE_RANGE)
    assert_same_rows(
        streams.stream_daily_price_range(spark, awkward, loads=1), expected
    )


def test_intraday_medians_match_sql_on_large_group_path(spark, awkward):
    with force_large_group_path(spark, rows=10):
        result = streams.stream_intraday_median(spark, awkward, loads=1)
    assert_same_rows(result, run_sql(awkward, streams_sql.STREAM_INTRADAY_MEDIAN))


def test_replay_delivers_rows_exactly_once_and_in_order(spark, awkward, output):
    timestamps_by_batch = []

    def record_batch(batch_df, batch_id):
        timestamps_by_batch.append(sorted(batch_df.toArrow()["indexed_at"].to_pylist()))

    replay = FileStreamReplay(
        (read_table(spark, awkward, "token_trades"), "indexed_at"), loads=4
    )
    replay.run(lambda stream: batches.each_batch(stream, output, record_batch))
    assert len(timestamps_by_batch) == 4
    assert sum(timestamps_by_batch, []) == sorted(
        row["indexed_at"] for row in by_hand.table(awkward, "token_trades")
    )
    with pytest.raises(FileExistsError):
        streams.stream_daily_median(spark, awkward, output=output)
