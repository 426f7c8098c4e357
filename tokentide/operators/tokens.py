"""Token-level aggregations of trades: owners, last prices and the median over a contract's tokens."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_from_unix_date, lead, unix_date

from tokentide.operators.ordered import keep_last, with_row_number_and_next
from tokentide.operators.prices import last_medians, with_daily_median
from tokentide.operators.quantiles import (
    WEIGHT,
    exact_quantiles,
    quantiles_from_counts,
    count_values,
)
from tokentide.operators.skew import lookup_join, materialize, aggregate_within_groups
from tokentide.operators.sliding import sliding_quantiles
from tokentide.operators.trades import CONTRACT_KEY, TOKEN_KEY

SALE_ORDER = ["ts", "tx_id"]
TOKEN_MEDIAN = {"token_median": 0.5}


def token_sales(trades: DataFrame, *columns: str) -> DataFrame:
    """Select the token key, sort columns, price and `columns` from trades with a non-null `token_id`."""
    return trades.filter("token_id IS NOT NULL").select(
        *TOKEN_KEY, *SALE_ORDER, "price", *columns
    )


def last_sales(trades: DataFrame, *columns: str) -> DataFrame:
    """Return each token's latest sale. Duplicates cannot affect the result, so no deduplication is needed."""
    return keep_last(token_sales(trades, *columns), TOKEN_KEY, SALE_ORDER)


def token_snapshot(trades: DataFrame) -> DataFrame:
    """Return the latest sale, current owner and sale count for each sold token."""

    def get_last_sale_with_count(sales: DataFrame) -> DataFrame:
        return keep_last(
            sales.distinct(), TOKEN_KEY, SALE_ORDER, count("*").alias("n_sales")
        )

    return aggregate_within_groups(
        token_sales(trades, "buyer"), TOKEN_KEY, get_last_sale_with_count
    ).selectExpr(
        *TOKEN_KEY,
        "tx_id",
        "ts AS last_ts",
        "price AS last_price",
        "buyer AS owner",
        "n_sales",
    )


def _token_price_counts(tokens: DataFrame) -> DataFrame:
    """Count tokens per contract and price. Most tokens share a few prices, such as the mint price."""
    return materialize(count_values(tokens, CONTRACT_KEY, "price"), "token-prices")


def _median_from_counts(price_counts: DataFrame) -> DataFrame:
    return quantiles_from_counts(
        price_counts.filter("price IS NOT NULL"),
        CONTRACT_KEY,
        "price",
        TOKEN_MEDIAN,
        "n_tokens",
    )


def token_median(tokens: DataFrame) -> DataFrame:
    """Compute `n_tokens` and the median `price` per contract, given one row per token."""
    return _median_from_counts(_token_price_counts(tokens))


def contract_token_median(trades: DataFrame, minted: DataFrame) -> DataFrame:
    """Compute the median last sale price of each contract's sold tokens, and count its unsold tokens."""
    # Add each minted token as a sale with a null timestamp, which any real sale supersedes.
    sold_or_minted = token_sales(trades).unionByName(
        minted.select(*TOKEN_KEY), allowMissingColumns=True
    )
    price_counts = _token_price_counts(last_sales(sold_or_minted))
    unsold = price_counts.filter("price IS NULL").select(
        "contract_id", col(WEIGHT).alias("n_unsold")
    )
    return (
        _median_from_counts(price_counts)
        .join(unsold, CONTRACT_KEY, "left")
        .fillna(0, "n_unsold")
    )


def daily_token_median(trades: DataFrame) -> DataFrame:
    """For each contract and day with a sale, compute the median latest price of all tokens sold to date."""

    def build_price_intervals(sales: DataFrame) -> DataFrame:
        start = unix_date("day")
        stop = lead(start).over(Window.partitionBy(*TOKEN_KEY).orderBy("day"))
        closing_sales = keep_last(sales, [*TOKEN_KEY, "day"], SALE_ORDER)
        return closing_sales.select(
            *TOKEN_KEY, "price", start.alias("start"), stop.alias("stop")
        )

    medians = sliding_quantiles(
        token_sales(trades, "day"),
        CONTRACT_KEY,
        "price",
        TOKEN_MEDIAN,
        "n_tokens",
        build_price_intervals,
    )
    return medians.select(
        "contract_id",
        date_from_unix_date("step").alias("day"),
        "n_tokens",
        "token_median",
    )


def ownership_history(trades: DataFrame) -> DataFrame:
    """Return one row per sale with the owner, holding period, purchase price and resale price."""
    return with_row_number_and_next(
        token_sales(trades, "buyer"), TOKEN_KEY, SALE_ORDER, ["ts", "price"]
    ).selectExpr(
        *TOKEN_KEY,
        "number AS sale_no",
        "tx_id",
        "buyer AS owner",
        "ts AS held_from",
        "next.ts AS held_until",
        "price AS paid",
        "next.price AS sold_for",
        "try_divide(next.price, price) AS price_ratio",
    )


def holdings_value(trades: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute the cost of holdings and their value at the token medians, per owner and currency."""
    tokens = materialize(last_sales(trades, "buyer").drop(*SALE_ORDER), "tokens")
    currencies = contracts.select("contract_id", "currency").dropna()
    contract_medians = (
        token_median(tokens).drop("n_tokens").join(currencies, CONTRACT_KEY)
    )
    holdings = (
        tokens.filter("buyer IS NOT NULL")
        .groupBy("contract_id", col("buyer").alias("owner"))
        .agg(count("*").alias("held"), F.sum("price").alias("paid"))
    )
    return (
        lookup_join(holdings, contract_medians, CONTRACT_KEY, sized_by=tokens)
        .groupBy("owner", "currency")
        .agg(
            F.sum("held").alias("n_tokens"),
            count("*").alias("n_contracts"),
            F.sum("paid").alias("paid"),
            F.sum(col("held") * col("token_median")).alias("median_value"),
        )
    )


def price_estimates(trades: DataFrame, minted: DataFrame) -> DataFrame:
    """Estimate each minted token's price as its contract's last median times the token's median `premium`."""
    sales = with_daily_median(trades.select(*TOKEN_KEY, "day", "price", "tx_id"))
    # After deduplication, the id only distributes equal ratios across slices, so a hash is enough.
    sales = materialize(sales.withColumn("tx_id", F.hash("tx_id")), "sales")
    ratios = sales.filter("token_id IS NOT NULL AND median_price > 0")
    ratios = ratios.selectExpr(*TOKEN_KEY, "price / median_price AS ratio", "tx_id")
    premiums = exact_quantiles(
        ratios, TOKEN_KEY, "ratio", {"premium": 0.5}, "n_ratios", has_copies=False
    )
    latest_medians = last_medians(sales)
    tokens = (
        minted.select(*TOKEN_KEY)
        .distinct()
        .join(premiums, TOKEN_KEY, "left")
        .fillna({"n_ratios": 0, "premium": 1.0})
    )
    return lookup_join(
        tokens, latest_medians, CONTRACT_KEY, "left", sized_by=minted
    ).selectExpr(
        *TOKEN_KEY,
        "n_ratios",
        "premium",
        "last_median",
        "premium * last_median AS estimate",
    )
