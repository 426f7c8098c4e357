"""Jobs that build and incrementally refresh the daily medians table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from tokentide.functions.days import day_start
from tokentide.operators.prices import daily_median
from tokentide.operators.trades import CONTRACT_DAY_KEY, distinct_days, filter_by_days
from tokentide.sources.tables import Table

DAILY_COLUMNS = [*CONTRACT_DAY_KEY, "n_tx", "median_price"]


def daily_table(spark: SparkSession, output: str) -> Table:
    """Return the daily medians table.

    `refreshed` identifies the refresh that last changed a row, and `old_median` holds the value it replaced.
    """
    return Table(spark, output, "daily_medians", "day")


def build_daily_table(trades: DataFrame, output: str) -> Table:
    """Write the median for every contract and trading day, partitioned by day."""
    table = daily_table(trades.sparkSession, output)
    table.rebuild(
        daily_median(trades).selectExpr(
            "*", "double(NULL) AS old_median", "date(NULL) AS refreshed"
        )
    )
    return table


def refresh_daily_table(trades: DataFrame, since: date, output: str) -> DataFrame:
    """Recompute only the days with trades published on or after `since`, however late those trades arrived.

    A row changes only if its trade count does, so the refresh is idempotent.
    Returns the full table, with each row's previous median and the `change` made by this refresh.
    """
    table = daily_table(trades.sparkSession, output)
    if not table.recover():
        raise FileNotFoundError(f"There is no daily table to refresh below {output}.")
    if affected_days := distinct_days(
        trades.filter(col("indexed_at") >= day_start(since))
    ):
        existing = table.get(*affected_days).select(
            *CONTRACT_DAY_KEY, struct("*").alias("before")
        )
        counts_match = col("before.n_tx") == col("n_tx")
        table.rewrite(
            daily_median(filter_by_days(trades, affected_days))
            .join(existing, CONTRACT_DAY_KEY, "left")
            .select(
                *DAILY_COLUMNS,
                when(counts_match, col("before.old_median"))
                .otherwise(col("before.median_price"))
                .alias("old_median"),
                when(counts_match, col("before.refreshed"))
                .otherwise(lit(since))
                .alias("refreshed"),
            )
        )
    is_unchanged = ~col("refreshed").eqNullSafe(lit(since))
    return table.read().select(
        *DAILY_COLUMNS,
        when(is_unchanged, col("median_price"))
        .otherwise(col("old_median"))
        .alias("old_median"),
        when(is_unchanged, "kept")
        .when(isnull("old_median"), "inserted")
        .otherwise("updated")
        .alias("change"),
    )
