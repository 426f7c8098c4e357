"""Queries for potential buyers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tokentide.operators.buyers import compare_asks_to_forecast, price_guide
from tokentide.operators.trades import (
    clean_trades,
    history_before,
    select_contracts,
    valid_trades,
)
from tokentide.operators.training import Training
from tokentide.plans.daily_forecast import DailyForecast, to_forecast_log
from tokentide.queries.common import (
    TODAY,
    load_forecast_log,
    load_trades,
    output_folder,
)
from tokentide.sources.readers import read_table
from tokentide.sources.tables import Table


def _build_price_guide(
    spark: SparkSession, data_dir: str, log: DataFrame, today: date
) -> DataFrame:
    watchlist, contracts = (
        read_table(spark, data_dir, name)
        for name in ("watchlist_entries", "token_contracts")
    )
    guide = price_guide(load_trades(spark, data_dir), watchlist, contracts, log, today)
    return guide.withColumnRenamed("model_name", "basis")


def _store_price_guide(guide: DataFrame, today: date, folder: str) -> DataFrame:
    table = Table(guide.sparkSession, folder, "price_guide", "day")
    table.put(guide, today)
    return table.get(today).drop("day")


def forecast_to_buyer_guide(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = TODAY,
    pooled: bool = False,
    output: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Run the end-to-end job: train each contract's LSTM, publish the day's forecasts and build the price guides.

    Forecasts are written to `forecast_log` under the output folder, which other commands accept as `log`.
    """
    folder = output_folder(spark, output)
    log_table = Table(spark, folder, "forecast_log", "target_day")
    forecasts = DailyForecast(spark, folder, training, pooled).run(
        load_trades(spark, data_dir), day
    )
    log_table.put(to_forecast_log(forecasts, day), day)
    return _store_price_guide(
        _build_price_guide(spark, data_dir, log_table.get(day), day), day, folder
    )


def buyer_price_guide(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    log: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write today's expected median and last week's price range for each watcher and watched contract."""
    guide = _build_price_guide(
        spark, data_dir, load_forecast_log(spark, data_dir, log), today
    ).drop("last_median")
    guide = guide.withColumn("basis", expr("nvl2(basis, 'forecast', 'last_median')"))
    return _store_price_guide(guide, today, output_folder(spark, output))


def listings_against_forecast(
    spark: SparkSession, data_dir: str, *, log: str | None = None
) -> DataFrame:
    """Compare each asking price with the latest forecast of the median as of listing time."""
    listings = read_table(spark, data_dir, "token_listings")
    return compare_asks_to_forecast(listings, load_forecast_log(spark, data_dir, log))


def watched_trade_history(
    spark: SparkSession,
    data_dir: str,
    *,
    contracts: list[str] | None = None,
    cutoff: date = TODAY,
    allow_zero: bool = False,
) -> DataFrame:
    """Return paid trades before the cutoff for the given contracts, defaulting to all watched contracts."""
    selected_contracts = (
        read_table(spark, data_dir, "watchlist_entries")
        if contracts is None
        else contracts
    )
    trades = valid_trades(read_table(spark, data_dir, "token_trades"), allow_zero)
    return clean_trades(
        select_contracts(history_before(trades, cutoff), selected_contracts)
    )
