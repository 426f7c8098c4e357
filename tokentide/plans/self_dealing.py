"""Daily medians excluding wash trades: sales within a group of linked addresses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, greatest, least

from tokentide.operators.components import connected_components
from tokentide.operators.ordered import with_row_number_and_next
from tokentide.operators.prices import daily_median
from tokentide.operators.skew import lookup_join, materialize
from tokentide.operators.tokens import SALE_ORDER, token_sales
from tokentide.operators.trades import (
    CONTRACT_DAY_KEY,
    TOKEN_KEY,
    filter_to_affected_contract_days,
)
from tokentide.sources.tables import Table


def sales_between_addresses(trades: DataFrame) -> DataFrame:
    """Return distinct trades with a known `buyer` and `seller`, inferring the seller from the token's previous buyer."""
    sales = token_sales(trades, "buyer", "day")
    sales_with_next = with_row_number_and_next(
        sales, TOKEN_KEY, SALE_ORDER, ["tx_id", "day", "price", "buyer"]
    )
    return sales_with_next.selectExpr(*TOKEN_KEY, "next.*", "buyer AS seller").dropna(
        subset=["buyer", "seller"]
    )


def address_groups(sales: DataFrame) -> DataFrame:
    """Find connected components of addresses, linking any two that sold the same token to each other.

    Each linked `address` gets the smallest address in its component as its `group_id`.
    """
    pairs = sales.groupBy(
        *TOKEN_KEY,
        least("seller", "buyer").alias("one"),
        greatest("seller", "buyer").alias("other"),
    )
    edges = pairs.agg(
        expr("bool_or(seller < buyer) AND bool_or(seller > buyer)").alias("both_ways")
    )
    return connected_components(edges.filter("both_ways").select("one", "other")).toDF(
        "address", "group_id"
    )


def internal_sales(sales: DataFrame, groups: DataFrame) -> DataFrame:
    """Return sales where the buyer and seller are the same address or belong to the same group."""
    sales_with_groups = sales
    for side in ("seller", "buyer"):
        sales_with_groups = lookup_join(
            sales_with_groups,
            groups.toDF(side, f"{side}_group"),
            [side],
            "left",
            sized_by=sales,
        )
    return sales_with_groups.filter(
        "seller = buyer OR seller_group = buyer_group"
    ).select(*sales.columns)


def market_medians(trades: DataFrame, output: str) -> DataFrame:
    """Write `address_groups`, `internal_trades` (including sellers) and `market_medians`, and return the medians.

    Medians are recomputed only for contract-days that have internal trades.
    """
    groups_table, internal_table, medians_table = (
        Table(trades.sparkSession, output, name)
        for name in ("address_groups", "internal_trades", "market_medians")
    )
    sales = materialize(sales_between_addresses(trades), "sales")
    groups_table.put(address_groups(sales))
    internal_table.put(internal_sales(sales, groups_table.read().drop("version")))

    affected_day_trades = (
        filter_to_affected_contract_days(trades, internal_table.read())
        .select(*CONTRACT_DAY_KEY, "price", "tx_id")
        .distinct()
    )
    market_trades = materialize(
        affected_day_trades.join(internal_table.read(), "tx_id", "left_anti"),
        "market-trades",
    )
    daily = (
        daily_median(trades)
        .join(
            internal_table.read()
            .groupBy(*CONTRACT_DAY_KEY)
            .agg(count("*").alias("n_internal")),
            CONTRACT_DAY_KEY,
            "left",
        )
        .join(
            daily_median(market_trades).selectExpr(
                *CONTRACT_DAY_KEY, "median_price AS of_others"
            ),
            CONTRACT_DAY_KEY,
            "left",
        )
    )
    market_median_expr = "nvl2(n_internal, of_others, median_price) AS market_median"
    medians_table.put(
        daily.selectExpr(
            *CONTRACT_DAY_KEY,
            "n_tx",
            "coalesce(n_internal, 0) AS n_internal",
            "median_price",
            market_median_expr,
        )
    )
    return medians_table.read().drop("version")
