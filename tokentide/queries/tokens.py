"""Queries for tokens, token ownership and median token prices per contract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tokentide.operators import repeat_sales, tokens
from tokentide.queries.common import TODAY, load_trades, output_folder
from tokentide.sources.readers import read_table
from tokentide.sources.tables import Table


def token_snapshot(
    spark: SparkSession, data_dir: str, *, cutoff: date = TODAY
) -> DataFrame:
    """Return each token's latest owner and sale price before the cutoff."""
    return tokens.token_snapshot(load_trades(spark, data_dir, cutoff))


def contract_token_median(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TODAY,
    output: str | None = None
) -> DataFrame:
    """Write the median token price per contract, using each token's latest sale before the cutoff."""
    minted_tokens = read_table(spark, data_dir, "minted_tokens")
    table = Table(
        spark, output_folder(spark, output), "contract_token_medians", "cutoff"
    )
    table.put(
        tokens.contract_token_median(
            load_trades(spark, data_dir, cutoff), minted_tokens
        ),
        cutoff,
    )
    return table.get(cutoff).drop("cutoff")


def daily_token_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median token price per contract and day, using each token's latest price as of that day."""
    return tokens.daily_token_median(load_trades(spark, data_dir))


def token_ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's ownership periods and the price change from purchase to resale."""
    return tokens.ownership_history(load_trades(spark, data_dir))


def owner_holdings_value(
    spark: SparkSession, data_dir: str, *, cutoff: date = TODAY
) -> DataFrame:
    """Return the cost basis of each owner's holdings and their value at each contract's median token price."""
    return tokens.holdings_value(
        load_trades(spark, data_dir, cutoff),
        read_table(spark, data_dir, "token_contracts"),
    )


def token_price_estimates(
    spark: SparkSession, data_dir: str, *, cutoff: date = TODAY
) -> DataFrame:
    """Estimate each token's price from its contract's latest median and its historical price-to-median ratio."""
    return tokens.price_estimates(
        load_trades(spark, data_dir, cutoff),
        read_table(spark, data_dir, "minted_tokens"),
    )


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly repeat-sales index to separate price changes from changes in the mix of tokens sold."""
    return repeat_sales.repeat_sales_index(load_trades(spark, data_dir))
