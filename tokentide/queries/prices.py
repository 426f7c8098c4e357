"""Queries for price levels and variability."""

from pyspark.sql import DataFrame, SparkSession

from tokentide.operators import prices, sketches, trends
from tokentide.operators.quantiles import QUARTILES
from tokentide.operators.trades import CONTRACT_KEY, CONTRACT_DAY_KEY
from tokentide.plans.daily_medians import DAILY_COLUMNS, build_daily_table
from tokentide.plans.self_dealing import market_medians
from tokentide.queries.common import load_daily, load_trades, output_folder
from tokentide.sources.readers import read_cutoffs, read_table
from tokentide.sources.tables import Table


def daily_median_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the exact median price per contract and trading day, the target variable for all forecasts."""
    table = build_daily_table(
        load_trades(spark, data_dir), output_folder(spark, output)
    )
    return table.read().select(*DAILY_COLUMNS)


def contract_price_variability(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write price variability statistics for each contract's full history."""
    report_table = Table(spark, output_folder(spark, output), "price_variability")
    report_table.put(
        prices.price_variability(load_trades(spark, data_dir), CONTRACT_KEY)
    )
    return report_table.read().drop("version")


def daily_price_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price variability statistics per contract and day."""
    return prices.price_variability(load_trades(spark, data_dir), CONTRACT_DAY_KEY)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade count, volume, mean price and distinct token and buyer counts per contract and day."""
    return prices.daily_activity(load_trades(spark, data_dir))


def price_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    low: float = 0.125,
    high: float = 8.125,
    bins: int = 64
) -> DataFrame:
    """Compute a price histogram per contract, with equal-width bins plus underflow and overflow bins."""
    return prices.price_histogram(load_trades(spark, data_dir), low, high, bins)


def period_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per week, month and quarter, and its ratio to the previous period's median."""
    return prices.period_medians(load_trades(spark, data_dir))


def history_to_date_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expanding median price per contract and day, using all trades through the previous day."""
    return prices.trailing_trade_quantiles(
        load_trades(spark, data_dir), {"history_median": 0.5}
    )


def trailing_trade_quartiles(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Compute price quartiles over the previous `days` days, more stable than daily quartiles for sparse contracts."""
    return prices.trailing_trade_quantiles(
        load_trades(spark, data_dir), QUARTILES, days
    )


def outlier_trades(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.5
) -> DataFrame:
    """Return price outliers per contract and day: trades whose absolute modified z-score exceeds `threshold`."""
    return prices.find_outliers(load_trades(spark, data_dir), threshold)


def self_dealing_medians(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute daily medians with and without wash trades (sales among addresses linked by round-trip trades)."""
    return market_medians(load_trades(spark, data_dir), output_folder(spark, output))


def rolling_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and standard deviation of daily medians over the 7 and 30 days before each trading day."""
    return trends.rolling_variability(load_daily(spark, data_dir))


def top_median_movers(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Return the contracts with the largest relative day-over-day change in median price, per day and category."""
    return trends.top_movers(
        load_daily(spark, data_dir),
        read_table(spark, data_dir, "token_contracts"),
        places,
    )


def approx_daily_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quartiles from fixed-size sketches, with a rank error of at most 0.1%."""
    return sketches.approx_daily_quartiles(load_trades(spark, data_dir))


def approx_history_median(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write compact daily price summaries and estimate full-history quantiles at each cutoff using only those."""
    summary_table = Table(spark, output_folder(spark, output), "price_summaries", "day")
    summary_table.rebuild(sketches.price_summaries(load_trades(spark, data_dir)))
    quantiles = {"p10": 0.1, "median_price": 0.5, "p90": 0.9}
    return sketches.quantiles_from_summaries(
        summary_table.read(), read_cutoffs(spark, data_dir), quantiles
    )


def approx_active_buyers(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Estimate distinct buyer and token counts over a trailing window of `days` days."""
    return sketches.approx_participants(load_trades(spark, data_dir), days)
