"""Check that a merge does not shuffle the trades it cannot affect. All trades here are synthetic."""

from datetime import date

import pytest

from tests.support import (
    list_parquet_files,
    noted_actions,
    to_sorted_rows,
    settings,
    stop_at,
)
from tokentide.operators import screening
from tokentide.operators.ordered import keep_first
from tokentide.plans import consolidation, ingestion
from tokentide.session import create_small_dataframe
from tokentide.sources import tables
from tokentide.sources.schemas import RAW_TRADE_COLUMNS, TABLE_SCHEMAS

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def trades(spark, n_rows: int, days: int = 3):
    return spark.range(n_rows).selectExpr(
        "string(id) AS tx_id",
        "'A' AS contract_id",
        "'1' AS token_id",
        f"timestamp_seconds(id % {days} * 86400) AS ts",
        "1D AS price",
        "'ann' AS buyer",
    )


def merge(spark, output: str, *sales: tuple[str, int, int]):
    rows = [
        (0, tx_id, "A", "1", f"1970-01-0{day} 00:00:00", str(price), "ann")
        for tx_id, day, price in sales
    ]
    return ingestion.merge_export(
        create_small_dataframe(spark, rows, TABLE_SCHEMAS["raw_trades"]),
        RAW_TRADE_COLUMNS,
        output,
        "first",
    )


def test_screen_splits_all_rows_without_false_negatives(spark):
    df = spark.range(20_000).selectExpr("id", "nullif(string(id % 10000), '7') AS key")
    candidates_df, unmatched_df = screening.screen(
        df, "key", screening.key_hashes(df.filter("id < 1000"), "key")
    )
    assert (
        candidates_df.filter("id % 10000 < 1000").count()
        == 2000
        <= candidates_df.count()
        < 2020
    )
    assert to_sorted_rows(candidates_df.union(unmatched_df)) == to_sorted_rows(df)


@pytest.mark.parametrize("words", [1, screening.SCREEN_WORDS])
def test_history_is_shuffled_once_on_write_and_not_on_publish(
    spark, output, monkeypatch, words
):
    monkeypatch.setattr(screening, "SCREEN_WORDS", words)
    with noted_actions(spark) as plans:
        ingestion.write_history(trades(spark, 900).union(trades(spark, 10)), output)
    assert "".join(plans).count("Exchange") == 1

    export = [("0", 1, 1), ("1", 2, 5), ("3", 4, 1), ("new", 1, 2)]
    with settings(spark, NO_BROADCAST_CONFIG), noted_actions(spark) as plans:
        with stop_at(tables.Table, "replace", lambda *_, **__: True):
            merge(spark, output, *export)
        merged_df = merge(spark, output, *export)
    (publish_plan,) = [plan for plan in plans if "/_staged/" in plan]
    assert "Exchange" not in publish_plan
    changed_df = merged_df.filter("change != 'kept'").selectExpr(
        "tx_id", "day(day)", "price", "change"
    )
    assert to_sorted_rows(changed_df) == [
        ("1", 2, 5, "updated"),
        ("3", 4, 1, "updated"),
        ("new", 1, 2, "inserted"),
    ]
    unchanged_df = merged_df.filter("change = 'kept'").drop("day", "change")
    assert to_sorted_rows(unchanged_df) == to_sorted_rows(
        trades(spark, 900).filter("tx_id NOT IN ('1', '3')")
    )


def test_merge_compacts_small_files_in_day_partition(spark, output):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ingestion.write_history(trades(spark, 900, days=1), output)
    assert not ingestion.history_table(spark, output).is_compact(date(1970, 1, 1))
    assert merge(spark, output, ("new", 1, 2)).count() == 901
    assert ingestion.history_table(spark, output).is_compact(date(1970, 1, 1))
    assert len(list_parquet_files(f"{output}/trade_history")) == 1


def test_deduplication_ranks_only_trades_with_multiple_candidates(spark, monkeypatch):
    ranked_counts = []

    def keep_first_spy(df, *args):
        ranked_counts.append(df.count())
        return keep_first(df, *args)

    def to_candidates(df, priority: int):
        placeholders = [
            "timestamp(NULL) AS arrival",
            "0 AS place",
            "string(NULL) AS fault",
            "string(NULL) AS original",
        ]
        return df.selectExpr("*", f"{priority} AS trust", *placeholders)

    monkeypatch.setattr(consolidation, "keep_first", keep_first_spy)
    stored_df = trades(spark, 900).union(trades(spark, 20))
    corrected_df = trades(spark, 10).replace(1.0, 2.0, "price")
    deduped_df = consolidation.deduplicate_candidates(
        to_candidates(stored_df, 2).union(to_candidates(corrected_df, 0))
    )
    assert to_sorted_rows(deduped_df.groupBy("disputed", "price").count()) == [
        (False, 1.0, 890),
        (True, 2.0, 10),
    ]
    assert 50 <= sum(ranked_counts) < 55
