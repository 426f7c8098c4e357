"""Trade validation and filtering.

Throughout the library, `trades` means the result of `valid_trades`: typed rows with a `day`, which
may still contain exact duplicates. Each operator deduplicates its own input, after selecting the
columns it needs and, where possible, as part of a shuffle it already requires.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tokentide.functions.days import day_start, is_late, is_in_days, utc_day
from tokentide.operators.screening import key_hashes, screen
from tokentide.operators.skew import MAX_FILTER_VALUES, lookup_join, materialize

CONTRACT_KEY = ["contract_id"]
CONTRACT_DAY_KEY = ["contract_id", "day"]
TOKEN_KEY = ["contract_id", "token_id"]
HISTORY_COLUMNS = ["tx_id", "contract_id", "token_id", "ts", "day", "price", "buyer"]


def is_valid_price(value_col: str = "price") -> Column:
    """Check that an amount is finite and non-negative, in a form that supports predicate pushdown."""
    return expr(f"{value_col} >= 0 AND {value_col} < double('inf')")


def first_validation_error() -> Column:
    """Return a typed row's first validation error, or null if it is a valid trade."""
    return (
        when(isnull("tx_id"), "no_id")
        .when(isnull("contract_id"), "no_contract")
        .when(isnull("ts"), "bad_time")
        .when(isnull("price") | ~is_valid_price(), "bad_price")
    )


def valid_trades(df: DataFrame, allow_zero: bool = True) -> DataFrame:
    """Keep rows with an id, a contract, a timestamp and a valid price, and add their UTC `day`."""
    valid_df = df.filter(
        "tx_id IS NOT NULL AND contract_id IS NOT NULL AND ts IS NOT NULL"
    ).filter(is_valid_price())
    return (valid_df if allow_zero else valid_df.filter("price > 0")).withColumn(
        "day", utc_day("ts")
    )


def clean_trades(
    df: DataFrame, allow_zero: bool = True, *, by_day: bool = False
) -> DataFrame:
    """Return deduplicated valid trades in the schema of the stored history.

    With `by_day`, the deduplication shuffle also gives each partition a few days, or part of a skewed day.
    """
    trades = valid_trades(df, allow_zero).select(*HISTORY_COLUMNS)
    return (trades.repartitionByRange("day", "tx_id") if by_day else trades).distinct()


def history_before(trades: DataFrame, cutoff: date) -> DataFrame:
    """Return the trades strictly before `cutoff`, the only ones a forecast for that day may use."""
    return trades.filter(col("ts") < day_start(cutoff))


def filter_by_days(trades: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter trades to the given days. An extra range predicate on `ts` enables data skipping."""
    if not days:
        return trades.filter(lit(False))
    in_ts_range = col("ts").between(
        day_start(min(days)), day_start(max(days)) + expr("INTERVAL 24 HOURS")
    )
    return trades.filter(in_ts_range & is_in_days("day", days))


def distinct_days(df: DataFrame, day_col: str = "day") -> list[date]:
    """Collect the sorted distinct days in `df`. The result is bounded by the date range, not the row count."""
    return sorted(day for (day,) in df.select(day_col).dropna().distinct().collect())


def filter_to_affected_contract_days(
    trades: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the trades whose (contract, day) key occurs in `incoming`."""
    affected_keys = materialize(
        incoming.select(*CONTRACT_DAY_KEY).distinct(), "touched"
    )
    return lookup_join(
        filter_by_days(trades, distinct_days(affected_keys)),
        affected_keys,
        CONTRACT_DAY_KEY,
        "left_semi",
    )


def filter_to_affected_contracts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter stored rows to the contracts in `incoming`. A short list of ids is pushed down to the scan.

    Longer lists use an approximate prefilter, since a join would be skewed by high-volume contracts. False-positive
    contracts may then pass too, each with all its rows; callers drop those from their per-contract results.
    """
    contract_ids = [
        contract
        for (contract,) in incoming.select("contract_id")
        .distinct()
        .take(MAX_FILTER_VALUES + 1)
    ]
    if len(contract_ids) <= MAX_FILTER_VALUES:
        return select_contracts(stored, contract_ids)
    candidates, _ = screen(stored, "contract_id", key_hashes(incoming, "contract_id"))
    return candidates


def select_contracts(
    trades: DataFrame, contracts: Iterable[str] | DataFrame
) -> DataFrame:
    """Filter trades to `contracts`, given as ids or as a DataFrame with a `contract_id` column."""
    if isinstance(contracts, DataFrame):
        return lookup_join(
            trades,
            contracts.select("contract_id").distinct(),
            CONTRACT_KEY,
            "left_semi",
        )
    return trades.filter(col("contract_id").isin(list(contracts)))


def find_existing_trades(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored trades whose `tx_id` also occurs in `incoming`.

    Prefiltering keeps most of a large table out of the shuffle, even if there are too many ids to broadcast.
    A direct outer or anti join of the incoming batch to the table would shuffle all of it.
    """
    candidates, _ = screen(stored, "tx_id", key_hashes(incoming, "tx_id"))
    return candidates.join(incoming.select("tx_id").distinct(), "tx_id", "left_semi")


def most_traded_contract(trades: DataFrame) -> str | None:
    """Return the contract with the most trades, breaking ties by smallest id, or None if there are no trades.

    Counting rows including duplicates is cheap and gives an upper bound. Only the top contract and
    those whose upper bound reaches its distinct count are then deduplicated.
    """

    def find_top_contract(contracts: list[str] | DataFrame) -> Row:
        distinct_trades = (
            select_contracts(trades, contracts)
            .select("contract_id", "tx_id")
            .distinct()
        )
        return (
            distinct_trades.groupBy("contract_id")
            .count()
            .orderBy(desc("count"), "contract_id")
            .first()
        )

    upper_bounds = trades.groupBy("contract_id").count()
    top_two = upper_bounds.orderBy(desc("count")).take(2)
    if not top_two:
        return None
    top_contract = find_top_contract([top_two[0].contract_id])
    if top_two[-1]["count"] >= top_contract["count"]:
        top_contract = find_top_contract(
            upper_bounds.filter(col("count") >= top_contract["count"])
        )
    return top_contract.contract_id


def quality_report(incoming: DataFrame, minted: DataFrame) -> DataFrame:
    """Count duplicate, invalid and valid incoming rows per indexing day."""
    known_tokens = (
        minted.select(*TOKEN_KEY).distinct().withColumn("is_minted", lit(True))
    )
    validated = incoming.withColumn("day", utc_day("ts")).select(
        *TOKEN_KEY,
        "tx_id",
        utc_day("indexed_at").alias("indexed_day"),
        coalesce(first_validation_error(), lit("valid")).alias("verdict"),
        (col("price") == 0).alias("zero_price"),
        is_late().alias("late"),
    )
    deduplicated = (
        lookup_join(validated, known_tokens, TOKEN_KEY, "left")
        .withColumn("unminted", isnotnull("token_id") & isnull("is_minted"))
        .groupBy("tx_id", "indexed_day", "verdict", "zero_price", "late", "unminted")
        .count()
    )
    status_by_metric = {
        "n_no_contract": "no_contract",
        "n_no_time": "bad_time",
        "n_bad_price": "bad_price",
        "n_valid": "valid",
    }
    warning_flags = ["zero_price", "late", "unminted"]
    return deduplicated.groupBy("indexed_day").agg(
        F.sum("count").alias("n_rows"),
        F.sum(col("count") - 1).alias("n_copies"),
        *[
            count_if(col("verdict") == status).alias(metric)
            for metric, status in status_by_metric.items()
        ],
        *[
            count_if((col("verdict") == "valid") & col(flag)).alias(f"n_{flag}")
            for flag in warning_flags
        ],
    )
