"""Buyer-facing outputs: price guides and comparisons of asks and trades with the forecast."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from tokentide.functions.days import ONE_DAY, utc_day
from tokentide.operators.evaluation import (
    FORECAST_DAY_KEY,
    ISSUE_ORDER,
    is_valid_forecast,
)
from tokentide.operators.ordered import as_of_join, keep_last
from tokentide.operators.prices import daily_median, last_medians
from tokentide.operators.quantiles import exact_quantiles
from tokentide.operators.skew import lookup_join, materialize
from tokentide.operators.trades import (
    CONTRACT_KEY,
    CONTRACT_DAY_KEY,
    history_before,
    is_valid_price,
)


def _join_forecast_as_of(
    events: DataFrame, time_col: str, forecast_log: DataFrame
) -> DataFrame:
    """Join each distinct event to the latest valid forecast for its day, issued at or before `time_col`."""
    forecasts = forecast_log.filter(is_valid_forecast()).select(
        *FORECAST_DAY_KEY, *ISSUE_ORDER, "predicted"
    )
    matched = as_of_join(
        events.withColumn("target_day", utc_day(time_col)),
        time_col,
        forecasts,
        FORECAST_DAY_KEY,
        ISSUE_ORDER,
    )
    return matched.drop("target_day", "issued_at")


def compare_asks_to_forecast(listings: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """Compute the ratio of each asking price to the forecast median as of the listing time."""
    asks = listings.filter(is_valid_price("ask_price")).select(
        "listing_id", "contract_id", "ask_price", "listed_at"
    )
    ratio = when(col("predicted") > 0, col("ask_price") / col("predicted"))
    return (
        _join_forecast_as_of(asks, "listed_at", forecast_log)
        .drop("listed_at")
        .withColumn("ask_ratio", ratio)
    )


def price_alerts(
    trades: DataFrame, forecast_log: DataFrame, factor: float = 2.0
) -> DataFrame:
    """Return trades priced more than `factor` times above or below the forecast as of the trade time."""
    sales = trades.select("tx_id", "contract_id", "ts", "price")
    price = col("price")
    predicted = col("predicted")
    side = when(price < predicted / factor, "low").when(
        price > predicted * factor, "high"
    )
    return (
        _join_forecast_as_of(sales, "ts", forecast_log.filter(predicted > 0))
        .withColumn("side", side)
        .dropna(subset="side")
    )


def _get_latest_trades(history: DataFrame, since: date) -> DataFrame:
    """Return each contract's trades on or after `since`, falling back to its last trading day if there are none."""
    start_days = history.groupBy("contract_id").agg(
        least(F.max("day"), lit(since)).alias("start")
    )
    joined = lookup_join(
        history.select(*CONTRACT_DAY_KEY, "price", "tx_id"),
        materialize(start_days, "starts"),
        CONTRACT_KEY,
    )
    return materialize(joined.filter("day >= start").drop("start"), "latest-trades")


def price_guide(
    trades: DataFrame,
    watchlist: DataFrame,
    contracts: DataFrame,
    forecast_log: DataFrame,
    today: date,
    recent_days: int = 7,
) -> DataFrame:
    """Return today's expected median and the recent price quartiles for each watcher and watched contract.

    The expected median is the latest forecast, issued by `model_name`, or `last_median` if there is no forecast.
    """
    since = today - recent_days * ONE_DAY
    latest_trades = _get_latest_trades(history_before(trades, today), since)
    recent_trades = latest_trades.filter(col("day") >= lit(since)).drop("day")
    quartiles = exact_quantiles(
        recent_trades, CONTRACT_KEY, "price", {"q1": 0.25, "q3": 0.75}, "n_recent"
    )
    today_forecasts = forecast_log.filter(
        is_valid_forecast() & (col("target_day") == lit(today))
    )
    latest_forecasts = keep_last(
        today_forecasts.select(*CONTRACT_KEY, *ISSUE_ORDER, "model_name", "predicted"),
        CONTRACT_KEY,
        ISSUE_ORDER,
    )
    per_contract = (
        last_medians(daily_median(latest_trades))
        .join(quartiles, CONTRACT_KEY, "left")
        .join(latest_forecasts, CONTRACT_KEY, "left")
        .join(contracts, CONTRACT_KEY, "left")
        .selectExpr(
            "contract_id",
            "title",
            "currency",
            "model_name",
            "last_median",
            "coalesce(predicted, last_median) AS expected_median",
            "coalesce(n_recent, 0) AS n_recent",
            "q1",
            "q3",
        )
    )
    watched = watchlist.select("watcher", "contract_id").distinct()
    return lookup_join(watched, per_contract, CONTRACT_KEY, sized_by=watchlist).select(
        "watcher", *per_contract.columns
    )
