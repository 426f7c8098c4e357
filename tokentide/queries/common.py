"""Default dates and helpers shared by all queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tokentide.operators.prices import daily_median
from tokentide.operators.trades import history_before, valid_trades
from tokentide.plans.promotion import store_as_of
from tokentide.session import scratch_folder
from tokentide.sources.readers import read_table, read_transactions
from tokentide.sources.schemas import TABLE_SCHEMAS

# The forecast date, and the start dates of the test month and the preceding validation month.
TODAY = date(2024, 6, 30)
TEST_CUTOFF = date(2024, 6, 1)
VALIDATION_CUTOFF = date(2024, 5, 1)


def load_trades(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Load the valid rows of `token_trades`, optionally only those before `cutoff`."""
    trades = valid_trades(read_table(spark, data_dir, "token_trades"))
    return trades if cutoff is None else history_before(trades, cutoff)


def load_daily(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    return daily_median(load_trades(spark, data_dir, cutoff))


def load_forecast_log(spark: SparkSession, data_dir: str, log: str | None) -> DataFrame:
    """Load the Parquet table at `log` (e.g. forecasts this library published), defaulting to the `forecast_log` input."""
    if log is None:
        return read_table(spark, data_dir, "forecast_log")
    return read_transactions(spark, log, schema=TABLE_SCHEMAS["forecast_log"])


def load_models(
    spark: SparkSession, data_dir: str, store_path: str | None
) -> DataFrame:
    """Load the latest model store snapshot under `store_path`, defaulting to the `stored_models` input."""
    models = (
        read_table(spark, data_dir, "stored_models")
        if store_path is None
        else store_as_of(spark, store_path, date.max)
    )
    if models is None:
        raise FileNotFoundError(f"No model store has been renewed below {store_path}.")
    return models


def output_folder(spark: SparkSession, output: str | None) -> str:
    return scratch_folder(spark, "output") if output is None else str(output)
