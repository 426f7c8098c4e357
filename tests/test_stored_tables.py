"""Tests for tables written by batch jobs: partitioning, quarantined records, idempotency and failure recovery."""

from datetime import date
from pathlib import Path

import pytest

from tests import by_hand
from tests.support import (
    assert_same_rows,
    copy_with_overrides,
    list_parquet_files,
    to_sorted_rows,
    run_sql,
    settings,
    stop_at,
)
from tokentide.plans.current_forecasts import upsert_forecasts
from tokentide.plans.daily_medians import build_daily_table
from tokentide.queries import buyers, ingestion, ingestion_sql, prices
from tokentide.queries.common import load_trades
from tokentide.session import MIN_TASK_BYTES
from tokentide.sources.readers import read_table
from tokentide.sources.tables import Table


def partitions(files: set[str]) -> set[str]:
    return {Path(file).parent.name for file in files}


def test_put_overwrites_only_target_partition(spark, output):
    table = Table(spark, output, "numbers", "part")
    assert not table.exists()
    table.put(spark.range(0), 1)
    assert table.read().collect() == []
    unrelated_file = Path(output, "numbers", "_notes.txt")
    unrelated_file.write_text("kept")
    table.put(spark.range(2), 1)
    table.put(spark.range(5, 6), 2)
    table.put(spark.range(7, 8), 1)
    assert to_sorted_rows(table.read()) == [(5, 2), (7, 1)]
    table.put(spark.range(0), 2)
    assert to_sorted_rows(table.read()) == [(7, 1)]
    assert to_sorted_rows(spark.read.parquet(f"{output}/numbers")) == [(7, 1)]
    assert table.get(2, 3).collect() == []
    assert unrelated_file.read_text() == "kept"


def get_writer_task_ids(files: set[str]) -> set[str]:
    return {Path(file).name.split("-")[1] for file in files}


def test_small_partitions_are_written_in_parallel_as_one_file_each(spark, output):
    Table(spark, output, "numbers", "part").replace(
        spark.range(4000).selectExpr("id", "id % 40 AS part")
    )
    assert len(list_parquet_files(output)) == 40
    assert len(get_writer_task_ids(list_parquet_files(output))) > 1
    assert spark.conf.get(MIN_TASK_BYTES, None) is None


def test_skewed_partition_is_split_across_writer_tasks(spark, output):
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id % 40) AS part"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        Table(spark, output, "numbers", "part").replace(df)
    assert len(get_writer_task_ids(list_parquet_files(f"{output}/numbers/part=0"))) > 1


def test_put_rejects_directory_with_unrelated_data(spark, output):
    spark.range(3).selectExpr("id", "1 AS part").write.partitionBy("part").parquet(
        f"{output}/numbers"
    )
    files = list_parquet_files(output)
    with pytest.raises(FileExistsError):
        Table(spark, output, "numbers", "part").put(spark.range(1), 1)
    assert list_parquet_files(output) == files


def test_recover_completes_interrupted_rewrite_with_missing_partition(spark, output):
    table = Table(spark, output, "numbers", "part")
    table.replace(spark.range(4).selectExpr("id", "id % 2 AS part"))
    with stop_at(Table, "replace", lambda *_: True):
        table.rewrite(table.read().selectExpr("id + 10 AS id", "part"))
    table.put(spark.range(0), 1)
    assert table.recover()
    assert to_sorted_rows(table.read()) == [(10, 0), (11, 1), (12, 0), (13, 1)]


def test_daily_table_is_partitioned_by_day_and_idempotent(spark, awkward, output):
    rows = prices.daily_median_table(spark, awkward, output=output).collect()
    assert partitions(list_parquet_files(output)) == {f"day={row.day}" for row in rows}
    assert sum(row.n_tx for row in rows) == len(by_hand.trades(awkward))
    assert_same_rows(prices.daily_median_table(spark, awkward, output=output), rows)


@pytest.mark.parametrize(
    "query", [prices.daily_median_table, prices.approx_history_median]
)
def test_rebuild_drops_day_with_no_remaining_trades(
    spark, awkward, tmp_path, output, query
):
    before = to_sorted_rows(query(spark, awkward, output=output))
    subset_dir = copy_with_overrides(
        awkward,
        tmp_path,
        token_trades="FROM token_trades WHERE ts::DATE <> '2024-05-10'",
    )
    assert (
        to_sorted_rows(query(spark, subset_dir, output=output))
        == to_sorted_rows(query(spark, subset_dir))
        != before
    )


def test_refresh_is_idempotent_and_rewrites_only_days_with_new_trades(
    spark, awkward, output
):
    since = date(2024, 6, 24)
    build_daily_table(
        load_trades(spark, awkward).filter(f"indexed_at < '{since}T00:00:00Z'"), output
    )
    files_before = list_parquet_files(output)
    with stop_at(Table, "replace", lambda *_: True):
        ingestion.refresh_daily_medians(spark, awkward, output=output)
    for _ in range(2):
        refreshed = ingestion.refresh_daily_medians(spark, awkward, output=output)
        assert_same_rows(
            refreshed, run_sql(awkward, ingestion_sql.REFRESH_DAILY_MEDIANS)
        )
    affected_days = {
        f"day={trade['day']}"
        for trade in by_hand.trades(awkward)
        if trade["indexed_at"].date() >= since
    }
    assert partitions(list_parquet_files(output) - files_before) == affected_days


def test_raw_trades_are_stored_or_quarantined_exactly_once(spark, awkward, output):
    raw_rows_by_id = {
        row["row_id"]: row for row in by_hand.table(awkward, "raw_trades")
    }
    for _ in range(2):
        ingestion.ingest_raw_trades(spark, awkward, output=output)
    stored, rejected = (
        spark.read.parquet(f"{output}/{name}").collect()
        for name in ("trades", "rejected_rows")
    )
    assert sorted(row.row_id for row in stored + rejected) == sorted(raw_rows_by_id)
    assert all(
        row.original.asDict() == raw_rows_by_id[row.row_id] and row.reason
        for row in rejected
    )
    assert partitions(list_parquet_files(f"{output}/trades")) == {
        f"day={row.day}" for row in stored
    }

    second_load = ingestion.ingest_raw_trades(
        spark, awkward, load="second", output=output
    )
    assert second_load.filter("outcome = 'stored'").count() == 0
    assert spark.read.parquet(f"{output}/trades").count() == len(stored)


def test_corrected_export_overwrites_previous_load(spark, awkward, tmp_path, output):
    ingestion.ingest_raw_trades(spark, awkward, output=output)
    corrected_dir = copy_with_overrides(
        awkward, tmp_path / "corrected", raw_trades="FROM raw_trades WHERE row_id < 5"
    )
    outcomes = ingestion.ingest_raw_trades(spark, corrected_dir, output=output)
    assert_same_rows(outcomes, run_sql(corrected_dir, ingestion_sql.INGEST_RAW_TRADES))
    assert (
        spark.read.parquet(f"{output}/trades").count()
        == outcomes.filter("outcome = 'stored'").count()
    )


def test_load_name_with_path_traversal_is_rejected(spark, awkward):
    with pytest.raises(ValueError, match="load name"):
        ingestion.ingest_raw_trades(spark, awkward, load="../other")


def test_csv_file_ingestion_matches_sql_and_quarantines_invalid_lines(
    spark, awkward, tmp_path, output
):
    csv_dir = tmp_path / "files"
    csv_dir.mkdir()
    for line in by_hand.table(awkward, "export_lines"):
        with (csv_dir / line["file_name"]).open(
            "a", encoding="utf-8", newline=""
        ) as file:
            file.write(line["line_text"] + "\r\n")
    result = ingestion.ingest_csv_exports(
        spark, awkward, files=str(csv_dir), output=output
    )
    assert_same_rows(result, run_sql(awkward, ingestion_sql.INGEST_CSV_EXPORTS))
    rejected = to_sorted_rows(
        spark.read.parquet(f"{output}/rejected_lines").drop("load")
    )
    assert {
        ("b.csv", "export failed", "bad_record"),
        ("b.csv", ",,,,,", "no_id"),
    } <= set(rejected)
    assert all(text.strip() and "tx_id" not in text for _, text, _ in rejected)


def test_json_file_ingestion_matches_sql_and_preserves_rejected_payloads(
    spark, awkward, tmp_path, output
):
    payloads = {
        row["message_id"]: row["payload"] or ""
        for row in by_hand.table(awkward, "trade_messages")
    }
    (tmp_path / "feed.jsonl").write_text(
        "".join(f"{payload}\n" for payload in payloads.values()), encoding="utf-8"
    )
    result = ingestion.ingest_json_lines(
        spark, awkward, files=str(tmp_path / "feed.jsonl"), output=output
    )
    expected = run_sql(awkward, ingestion_sql.INGEST_JSON_LINES)
    assert_same_rows(result.drop("message_id"), expected.drop_columns("message_id"))
    rejected = [
        (payloads[row["message_id"]],)
        for row in expected.to_pylist()
        if row["status"] != "valid"
    ]
    assert_same_rows(
        spark.read.parquet(f"{output}/rejected_payloads").select("payload"), rejected
    )


def test_export_merge_is_idempotent(spark, awkward, output):
    first_run = ingestion.merge_export_into_history(
        spark, awkward, output=output
    ).toArrow()
    assert set(first_run["change"].to_pylist()) == {"inserted", "updated", "kept"}
    files = list_parquet_files(f"{output}/trade_history")
    assert_same_rows(
        ingestion.merge_export_into_history(spark, awkward, output=output), first_run
    )
    assert list_parquet_files(f"{output}/trade_history") == files
    invalid = run_sql(
        awkward,
        f"FROM ({ingestion_sql.INGEST_RAW_TRADES}) WHERE outcome NOT IN ('stored', 'duplicate')",
    )
    rejected = spark.read.parquet(f"{output}/rejected_export_rows")
    assert_same_rows(
        rejected.select("row_id", "reason"), invalid.select(["row_id", "outcome"])
    )


def test_forecast_upsert_is_idempotent_and_order_independent(spark, awkward, output):
    forecast_log = read_table(spark, awkward, "forecast_log")
    for bucket in (2, 0, 2, 1):
        table = upsert_forecasts(
            forecast_log.filter(f"pmod(hash(forecast_id), 3) = {bucket}"),
            output,
            f"part-{bucket}",
        )
    assert_same_rows(
        table.read(), run_sql(awkward, ingestion_sql.UPSERT_CURRENT_FORECASTS)
    )
    invalid_sql = "SELECT forecast_id FROM forecast_log WHERE (isfinite(predicted) AND cutoff <= target_day) IS NOT TRUE"
    rejected = spark.read.parquet(f"{output}/rejected_forecasts")
    assert_same_rows(rejected.select("forecast_id"), run_sql(awkward, invalid_sql))


def test_price_guide_overwrites_only_its_day_partition(spark, awkward, empty, output):
    yesterday_count = buyers.buyer_price_guide(
        spark, awkward, today=date(2024, 6, 29), output=output
    ).count()
    assert buyers.buyer_price_guide(spark, awkward, output=output).count() > 0
    assert buyers.buyer_price_guide(spark, empty, output=output).count() == 0
    assert (
        Table(spark, output, "price_guide", "day").read().count() == yesterday_count > 0
    )
