"""Queries that load, validate and update stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tokentide.functions.days import day_start
from tokentide.operators.normalize import normalize_trades
from tokentide.operators.trades import quality_report
from tokentide.plans import daily_medians, ingestion
from tokentide.plans.consolidation import consolidate, trade_candidates
from tokentide.plans.current_forecasts import upsert_forecasts
from tokentide.queries.common import load_trades, output_folder
from tokentide.sources.readers import read_csv_lines, read_json_lines, read_table
from tokentide.sources.schemas import RAW_TRADE_COLUMNS

# Rows that arrived on or after this date belong to the latest incremental load.
LATEST_DELIVERY = date(2024, 6, 24)


def normalize_raw_trades(
    spark: SparkSession, data_dir: str, *, columns: dict[str, str] | None = None
) -> DataFrame:
    """Cast an external source's string columns to the trade schema, keeping all rows; invalid values become null.

    `columns` overrides entries in the default mapping from trade field to source column.
    """
    raw_trades = spark.read.parquet(f"{data_dir}/raw_trades.parquet")
    return normalize_trades(
        raw_trades, {**RAW_TRADE_COLUMNS, **(columns or {})}, ["row_id"]
    ).drop("fault")


def ingest_raw_trades(
    spark: SparkSession,
    data_dir: str,
    *,
    load: str = "first",
    output: str | None = None,
) -> DataFrame:
    """Deduplicate and write a text export's valid trades, and quarantine the other rows with a rejection reason."""
    raw_trades = read_table(spark, data_dir, "raw_trades")
    return ingestion.ingest_text_export(
        raw_trades, RAW_TRADE_COLUMNS, output_folder(spark, output), load
    )


def ingest_csv_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    load: str = "first",
    output: str | None = None,
) -> DataFrame:
    """Load CSV exports into a typed table from the `files` folder, or from export_lines by default."""
    lines = (
        read_table(spark, data_dir, "export_lines")
        if files is None
        else read_csv_lines(spark, files)
    )
    return ingestion.ingest_csv(lines, output_folder(spark, output), load)


def ingest_json_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    load: str = "first",
    output: str | None = None,
) -> DataFrame:
    """Load JSON messages from the `files` folder or trade_messages and classify them as valid, invalid or corrupt."""
    messages = (
        read_table(spark, data_dir, "trade_messages")
        if files is None
        else read_json_lines(spark, files)
    )
    return ingestion.ingest_json(messages, output_folder(spark, output), load)


def merge_export_into_history(
    spark: SparkSession,
    data_dir: str,
    *,
    load: str = "first",
    output: str | None = None,
) -> DataFrame:
    """Upsert a second source's new and corrected trades into the history table, initializing it if missing."""
    output_dir = output_folder(spark, output)
    if not ingestion.history_table(spark, output_dir).exists():
        ingestion.write_history(read_table(spark, data_dir, "token_trades"), output_dir)
    return ingestion.merge_export(
        read_table(spark, data_dir, "raw_trades"), RAW_TRADE_COLUMNS, output_dir, load
    )


def consolidate_trade_sources(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the history, both exports and the feed into one deduplicated history and return its daily medians.

    The output folder can then be used as input to any command that only requires token_trades.
    """
    table_names = ("raw_trades", "export_lines", "token_trades", "trade_messages")
    raw_trades, *other_sources = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return consolidate(
        trade_candidates(raw_trades, RAW_TRADE_COLUMNS, *other_sources),
        output_folder(spark, output),
    )


def refresh_daily_medians(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = LATEST_DELIVERY,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update daily medians, including closed days, with trades that arrived on or after `since`.

    If the table does not exist, it is first built from the trades that arrived before `since`.
    """
    trades = load_trades(spark, data_dir)
    output_dir = output_folder(spark, output)
    if not daily_medians.daily_table(spark, output_dir).exists():
        daily_medians.build_daily_table(
            trades.filter(col("indexed_at") < day_start(since)), output_dir
        )
    return daily_medians.refresh_daily_table(trades, since, output_dir)


def upsert_current_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = LATEST_DELIVERY,
    output: str | None = None,
) -> DataFrame:
    """Upsert the forecast log into a table holding the latest forecast per contract, day and model.

    The log is applied in two loads: forecasts issued before `since`, then those issued on or after it.
    """
    forecast_log = read_table(spark, data_dir, "forecast_log")
    output_dir = output_folder(spark, output)
    is_new = col("issued_at") >= day_start(since)
    upsert_forecasts(forecast_log.filter(~is_new), output_dir, f"before-{since}")
    return upsert_forecasts(
        forecast_log.filter(is_new), output_dir, f"since-{since}"
    ).read()


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trade row counts per arrival date, including duplicates, invalid rows, late rows and unknown tokens."""
    return quality_report(
        read_table(spark, data_dir, "token_trades"),
        read_table(spark, data_dir, "minted_tokens"),
    )
