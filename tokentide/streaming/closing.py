"""Exact streaming daily medians backed by Spark's state store.

The state holds the trade IDs of open days and a count per contract, day and price. Each entry is only
a few bytes and is hash-partitioned independently, so a high-volume day is spread across all state partitions.
When the watermark closes a day, its counts are emitted and evicted, and the median is selected by rank.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    timestamp_seconds,
    unix_date,
)

from tokentide.functions.days import (
    GRACE_SECONDS,
    ONE_DAY,
    SECONDS_PER_DAY,
    is_late,
    utc_day,
)
from tokentide.operators.quantiles import (
    MEDIAN,
    WEIGHT,
    quantiles_from_counts,
    count_values,
)
from tokentide.operators.skew import group_size_bound, materialize
from tokentide.operators.trades import CONTRACT_DAY_KEY, valid_trades
from tokentide.session import run_concurrently
from tokentide.sources.tables import Table
from tokentide.streaming.batches import (
    coalesce_to_state_partitions,
    enable_rocksdb_state_store,
    get_progress_folder,
)

EPOCH = date(1970, 1, 1)

WATERMARK_SETTINGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Drop late rows using the same watermark that closes days, rather than the previous batch's watermark.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


def with_closed_days(rows: DataFrame, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Build the input stream for `close_days`: valid trades unioned with each day's price counts as it closes.

    A day closes when a trade is published at least `grace_seconds` after its end. Days are keyed by closing
    time, and the watermark tracks publication times, which are never later. This configures the session to
    use RocksDB and a single watermark for all operators, so run the stream in a dedicated session.
    """
    enable_rocksdb_state_store(rows.sparkSession)
    for name, value in WATERMARK_SETTINGS.items():
        rows.sparkSession.conf.set(name, value)
    trades = valid_trades(rows)
    closing_time = timestamp_seconds(
        (unix_date("day").cast("long") + 1) * SECONDS_PER_DAY + grace_seconds
    )
    on_time_trades = (
        trades.withColumn("closes_at", greatest(closing_time, "indexed_at"))
        .withWatermark("closes_at", "0 seconds")
        .filter("indexed_at < closes_at")
        .select(*CONTRACT_DAY_KEY, "closes_at", "price", "tx_id")
        .dropDuplicatesWithinWatermark(["tx_id"])
    )
    price_counts = count_values(
        on_time_trades, [*CONTRACT_DAY_KEY, "closes_at"], "price"
    ).drop("closes_at")
    watermarked_trades = coalesce_to_state_partitions(
        trades.withWatermark("indexed_at", "0 seconds")
    )
    return watermarked_trades.unionByName(price_counts, allowMissingColumns=True)


def closed_medians(spark: SparkSession, output: str) -> Table:
    """Return the table of closed-day medians. Backfilling `n_late` trades leaves `emitted_median` unchanged."""
    return Table(spark, output, "closed_medians", "day")


def late_trades(spark: SparkSession, output: str) -> Table:
    return Table(spark, output, "late_trades", "batch")


@dataclass(frozen=True)
class DayCloseResult:
    """The result of a micro-batch that closed the days in the possibly empty range [`first`, `open_from`).

    `others` holds the rows unioned in from another stream. It is only readable until the batch ends.
    """

    first: date
    open_from: date
    table: Table
    others: DataFrame

    def __bool__(self) -> bool:
        return self.open_from > self.first

    def days(self) -> list[date]:
        """Return the days closed by this batch that had trades."""
        return [
            day
            for day in map(date.fromisoformat, self.table.values())
            if self.first <= day < self.open_from
        ]

    def medians(self, days: list[date] | None = None) -> DataFrame:
        """Read trade counts and medians for the given closed days, or for all closed days by default."""
        rows = self.table.read() if days is None else self.table.get(*days)
        return rows.select(*CONTRACT_DAY_KEY, "n_tx", "median_price")


def close_days(
    batch: DataFrame,
    number: int,
    output: str,
    *,
    other_columns: Sequence[str] = (),
    grace_seconds: int = GRACE_SECONDS,
) -> DayCloseResult:
    """Append medians to `closed_medians` for the days closed by this micro-batch of `with_closed_days`.

    Trades published or delivered after their day closed are excluded from the state and written to
    `late_trades` for `backfill_late_trades`. A batch's watermark is determined by the preceding batches.
    A single scan materializes the price counts and late trades and collects the metrics that decide what to write.
    It also materializes rows from any stream unioned with the trades; only those may populate `other_columns`.
    """
    spark = batch.sparkSession
    medians_table = closed_medians(spark, output)
    late_table = late_trades(spark, output)
    progress = get_progress_folder(spark, output)
    # Spark's initial watermark is the Unix epoch.
    initial_day = EPOCH + (-grace_seconds // SECONDS_PER_DAY) * ONE_DAY
    previous_bounds = (
        progress.read_json(f"open-days-{(number - 1) % 2}.json")
        if number
        else [str(initial_day)] * 2
    )
    first_day, open_from = map(date.fromisoformat, previous_bounds)
    is_late_trade = isnotnull("tx_id") & (
        is_late(grace_seconds) | (col("day") < lit(open_from))
    )
    is_other_stream = expr(
        " OR ".join(f"`{name}` IS NOT NULL" for name in other_columns) or "false"
    )
    observation = Observation()
    observed = batch.observe(
        observation,
        unix_date(utc_day("max(indexed_at)", grace_seconds)).alias("open_day"),
        count_if(is_late_trade).alias("n_late"),
        count(WEIGHT).alias("n_tallies"),
        group_size_bound(CONTRACT_DAY_KEY, isnotnull(WEIGHT)).alias("size_bound"),
    )
    materialized = materialize(
        observed.filter(is_late_trade | isnotnull(WEIGHT) | is_other_stream), "closing"
    )
    metrics = observation.get
    n_late = metrics["n_late"]
    n_price_counts = metrics["n_tallies"]
    open_day = (
        initial_day
        if metrics["open_day"] is None
        else EPOCH + metrics["open_day"] * ONE_DAY
    )

    def write_medians() -> None:
        if n_price_counts or not medians_table.exists():
            price_counts = materialized.filter(
                isnotnull(WEIGHT) & lit(n_price_counts > 0)
            ).select(*CONTRACT_DAY_KEY, "price", WEIGHT)
            medians = quantiles_from_counts(
                price_counts,
                CONTRACT_DAY_KEY,
                "price",
                MEDIAN,
                size_bound=metrics["size_bound"],
            )
            medians_table.replace(
                medians.selectExpr(
                    "*", "0L AS n_late", "median_price AS emitted_median"
                )
            )

    def write_late_trades_and_progress() -> None:
        if n_late or not late_table.exists():
            late_table.put(
                materialized.filter(is_late_trade).drop(WEIGHT, *other_columns), number
            )
        progress.write_json(
            f"open-days-{number % 2}.json",
            [str(open_from), str(max(open_from, open_day))],
        )

    run_concurrently(spark, write_medians, write_late_trades_and_progress)
    return DayCloseResult(
        first_day, open_from, medians_table, materialized.filter(is_other_stream)
    )
