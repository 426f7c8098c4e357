"""Job that maintains the latest forecast per contract, day and model as forecasts are reissued."""

from pyspark.sql import DataFrame

from tokentide.operators.evaluation import (
    forecast_rejection_reason,
    is_valid_forecast,
    get_latest_forecasts,
)
from tokentide.operators.trades import distinct_days
from tokentide.plans.ingestion import validate_load_name
from tokentide.session import run_concurrently
from tokentide.sources.tables import Table


def upsert_forecasts(incoming: DataFrame, output: str, load_name: str) -> Table:
    """Merge a load of the forecast log into `current_forecasts`; unusable rows go to `rejected_forecasts`.

    The last issued forecast wins whenever it is delivered, so loads may come in any order or twice.
    Only the target days that the load mentions are rewritten.
    """
    spark = incoming.sparkSession
    load_name = validate_load_name(load_name)
    current = Table(spark, output, "current_forecasts", "target_day")

    def merge() -> None:
        if not current.recover():
            current.replace(get_latest_forecasts(incoming))
        elif affected_days := distinct_days(
            incoming.filter(is_valid_forecast()), "target_day"
        ):
            existing = current.get(*affected_days)
            current.rewrite(
                get_latest_forecasts(
                    existing.unionByName(incoming.select(*existing.columns))
                )
            )

    rejected_rows = incoming.withColumn("reason", forecast_rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    run_concurrently(
        spark,
        merge,
        lambda: Table(spark, output, "rejected_forecasts", "load").put(
            rejected_rows, load_name
        ),
    )
    return current
