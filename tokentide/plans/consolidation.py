"""Consolidate the stored history, raw and CSV exports and the message feed into one trade history."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from tokentide.functions.days import utc_day
from tokentide.operators.normalize import (
    normalize_trades,
    parse_csv_lines,
    parse_json_messages,
)
from tokentide.operators.ordered import keep_first
from tokentide.operators.prices import daily_median
from tokentide.operators.screening import duplicate_key_hashes, screen
from tokentide.operators.skew import materialize
from tokentide.operators.trades import CONTRACT_DAY_KEY, first_validation_error
from tokentide.session import scratch_scope, run_concurrently
from tokentide.sources.schemas import TRADE_FIELDS
from tokentide.sources.tables import HIGH_COMPRESSION_CODEC, Table

# Sources in priority order, most trusted first.
SOURCES = ("raw", "csv", "history", "feed")
PRECEDENCE = ["trust", "arrival", "place"]

AS_JSON = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    "ignoreNullFields": "false",
}


def _to_candidates(
    rows: DataFrame,
    source: str,
    original_columns: list[str],
    indexed_at_column: str,
    place: Column,
) -> DataFrame:
    """Project a source's typed rows to a common schema. Only rows with a `fault` keep `original_columns`, as JSON."""
    return rows.select(
        *TRADE_FIELDS,
        col(indexed_at_column).alias("indexed_at"),
        lit(source).alias("source"),
        lit(SOURCES.index(source)).alias("trust"),
        when(lit(source == "feed"), col(indexed_at_column)).alias("arrival"),
        place.alias("place"),
        "fault",
        when(isnotnull("fault"), to_json(struct(*original_columns), AS_JSON)).alias(
            "original"
        ),
    )


def trade_candidates(
    raw: DataFrame,
    column_mapping: Mapping[str, str],
    lines: DataFrame,
    history: DataFrame,
    messages: DataFrame,
) -> DataFrame:
    """Parse, validate and union the four sources, adding the `PRECEDENCE` columns used for deduplication.

    Later rows take precedence within an export, while the first message takes precedence in the feed.
    Exports have no publication time, so the trade timestamp is used as `indexed_at`.
    """
    normalized_export = normalize_trades(
        raw, column_mapping, ["row_id", struct("*").alias("row")]
    )
    validated_history = history.withColumn("fault", first_validation_error())
    source_dfs = [
        _to_candidates(
            normalized_export, "raw", ["row.*"], "ts", bitwise_not("row_id")
        ),
        _to_candidates(
            parse_csv_lines(lines), "csv", lines.columns, "ts", bitwise_not("line_id")
        ),
        _to_candidates(
            validated_history, "history", history.columns, "indexed_at", lit(0)
        ),
        _to_candidates(
            parse_json_messages(messages),
            "feed",
            messages.columns,
            "received_at",
            col("message_id"),
        ),
    ]
    return reduce(DataFrame.union, source_dfs)


def deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the highest-precedence valid row per `tx_id`, flagged `disputed` if valid rows disagree on price."""
    disputed = (F.min("price") != F.max("price")).alias("disputed")
    valid = candidates.filter("fault IS NULL").drop("fault", "original")
    possible_duplicates, unique_trades = screen(
        valid, "tx_id", duplicate_key_hashes(valid, "tx_id")
    )
    deduplicated = keep_first(possible_duplicates, ["tx_id"], PRECEDENCE, disputed)
    trades = deduplicated.unionByName(unique_trades.withColumn("disputed", lit(False)))
    return trades.drop(*PRECEDENCE).withColumn("day", utc_day("ts"))


def consolidate(candidates: DataFrame, output: str) -> DataFrame:
    """Rebuild `token_trades.parquet`, `rejected_source_rows` and `consolidated_medians` (returned).

    The history is named like an input table, so `output` serves as the input of any job on trades.
    The sources are parsed once, and only the rows that may share their trade id are shuffled by it.
    """
    spark = candidates.sparkSession
    history = Table(
        spark, output, "token_trades.parquet", "day", HIGH_COMPRESSION_CODEC
    )
    medians = Table(spark, output, "consolidated_medians", "day")
    with scratch_scope():
        materialized = materialize(candidates, "candidates", HIGH_COMPRESSION_CODEC)
        rejected_rows = materialized.filter("fault IS NOT NULL").selectExpr(
            "source", "fault AS reason", "original"
        )
        run_concurrently(
            spark,
            lambda: history.rebuild(deduplicate_candidates(materialized)),
            lambda: Table(spark, output, "rejected_source_rows", "source").rebuild(
                rejected_rows
            ),
        )
    source_counts = [
        count_if(col("source") == source).alias(f"n_{source}") for source in SOURCES
    ]
    daily_counts = (
        history.read()
        .groupBy(*CONTRACT_DAY_KEY)
        .agg(*source_counts, count_if("disputed").alias("n_disputed"))
    )
    daily = daily_median(history.read(), has_copies=False).join(
        daily_counts, CONTRACT_DAY_KEY
    )
    medians.rebuild(daily.select(*daily.drop("median_price").columns, "median_price"))
    return medians.read()
