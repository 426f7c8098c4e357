"""Streaming daily aggregates that, unlike a median, need only one state entry per contract and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, window
from pyspark.sql.streaming import DataStreamWriter

from tokentide.functions.days import GRACE_SECONDS, is_late, utc_day
from tokentide.operators.skew import materialize
from tokentide.operators.trades import valid_trades
from tokentide.session import run_concurrently
from tokentide.sources.tables import Table
from tokentide.streaming.batches import (
    coalesce_to_state_partitions,
    each_batch,
    enable_rocksdb_state_store,
)


def _classify_timing_violation(grace_seconds: int) -> Column:
    """Label a trade 'late' if published after its day closed, 'early' if before its event time, otherwise null."""
    return when(is_late(grace_seconds), "late").when(
        col("ts") > col("indexed_at"), "early"
    )


def daily_price_range(rows: DataFrame, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Aggregate a stream into trade count, volume and min/max price per contract and day.

    A day is emitted and its state evicted once an accepted trade's event time is `grace_seconds` past
    its end. Trades are accepted if published between their event time and the close of their day.
    This filter is evaluated per row, so the result does not depend on micro-batch boundaries.
    """
    on_time_trades = valid_trades(rows).filter(
        _classify_timing_violation(grace_seconds).isNull()
    )
    return (
        on_time_trades.withWatermark("ts", f"{grace_seconds} seconds")
        .select("contract_id", window("ts", "1 day"), "tx_id", "price")
        .dropDuplicates(["window", "tx_id"])
        .groupBy("contract_id", "window")
        .agg(
            count("*").alias("n_tx"),
            F.sum("price").alias("volume"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .select(
            "contract_id",
            utc_day("window.start").alias("day"),
            "n_tx",
            "volume",
            "min_price",
            "max_price",
        )
    )


def daily_price_ranges(
    rows: DataFrame, output: str, grace_seconds: int = GRACE_SECONDS
) -> DataStreamWriter:
    """Append `daily_price_range` results to `price_ranges`, and early or late trades to `uncounted_trades`.

    Enables the RocksDB state store on the session, because the state holds every trade ID of the open days.
    """
    enable_rocksdb_state_store(rows.sparkSession)
    ranges = daily_price_range(rows, grace_seconds)
    rejected = (
        valid_trades(rows)
        .withColumn("reason", _classify_timing_violation(grace_seconds))
        .filter("reason IS NOT NULL")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        materialized = materialize(batch, "ranges")

        def write_table(name: str, condition: str, template: DataFrame) -> None:
            Table(batch.sparkSession, output, name, "batch").put(
                materialized.filter(condition).select(*template.columns), batch_id
            )

        run_concurrently(
            batch.sparkSession,
            lambda: write_table("price_ranges", "reason IS NULL", ranges),
            lambda: write_table("uncounted_trades", "reason IS NOT NULL", rejected),
        )

    combined = ranges.unionByName(
        coalesce_to_state_partitions(rejected), allowMissingColumns=True
    )
    return each_batch(combined, output, process_batch, cache=False)
