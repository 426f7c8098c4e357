"""Feature engineering and feature analysis queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tokentide.operators import series, trends
from tokentide.operators.prices import daily_metrics
from tokentide.operators.series import PRICE_AND_COUNT
from tokentide.queries.common import (
    TEST_CUTOFF,
    TODAY,
    load_daily,
    load_trades,
    output_folder,
)
from tokentide.sources.readers import read_cutoffs, read_table
from tokentide.sources.tables import Table


def calendar_filled_medians(
    spark: SparkSession, data_dir: str, *, end: date = TODAY
) -> DataFrame:
    """Build a continuous daily series per contract, forward-filling the median on days without trades."""
    return series.fill_calendar(load_daily(spark, data_dir), end)


def fit_feature_scalers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write min-max scalers per contract, backtest cutoff and feature, fitted only on days before the cutoff."""
    features = (*PRICE_AND_COUNT, "volume")
    cutoffs = read_cutoffs(spark, data_dir)
    cutoff_series = series.series_at_cutoffs(
        load_trades(spark, data_dir), cutoffs, features
    )
    table = Table(spark, output_folder(spark, output), "feature_scalers", "cutoff")
    table.replace(
        series.scaler_rows(series.fit_scalers(cutoff_series, features)).drop("swing"),
        cutoffs,
    )
    return table.get(*cutoffs)


def scaled_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TEST_CUTOFF,
    end: date = TODAY,
    lookback: int = 7
) -> DataFrame:
    """Build labelled windows of scaled price and trade count, split by time into train and test sets."""
    packed_series = series.at_cutoffs(
        series.pack_series(load_daily(spark, data_dir), PRICE_AND_COUNT, end), [cutoff]
    )
    sequences = series.build_sequences(
        series.scale_series(packed_series, PRICE_AND_COUNT),
        lookback,
        len(PRICE_AND_COUNT),
    )
    return series.time_split(sequences).select("contract_id", "day", "split", "x", "y")


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily features with each other and with the next day's median, for feature selection."""
    return trends.feature_correlation(daily_metrics(load_trades(spark, data_dir)))


def median_autocorrelation(
    spark: SparkSession, data_dir: str, *, max_lag: int = 14
) -> DataFrame:
    """Compute the autocorrelation of each contract's daily medians, to help choose the lookback."""
    return trends.autocorrelation(load_daily(spark, data_dir), max_lag)


def history_coverage(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Report gaps and staleness in each contract's history, and whether there is enough data to train an LSTM."""
    contracts = read_table(spark, data_dir, "token_contracts")
    return trends.history_coverage(
        load_trades(spark, data_dir, today), contracts, today
    )
