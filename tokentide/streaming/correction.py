"""Batch job that backfills late-arriving trades into a stream's closed-day medians."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tokentide.functions.days import GRACE_SECONDS, is_late
from tokentide.operators.prices import daily_median
from tokentide.operators.skew import materialize
from tokentide.operators.trades import (
    CONTRACT_DAY_KEY,
    distinct_days,
    filter_to_affected_contract_days,
)
from tokentide.session import scratch_scope
from tokentide.sources.tables import Table
from tokentide.streaming.batches import read_last_finished_batch, get_progress_folder
from tokentide.streaming.closing import closed_medians, late_trades

CORRECTED_FILE = "corrected.json"


def backfill_late_trades(
    history: DataFrame, output: str, grace_seconds: int = GRACE_SECONDS
) -> None:
    """Update `closed_medians` under `output` to include the late trades recorded by the stream so far.

    The stream has evicted the on-time trades of those days, so they are read from the `history` of valid
    trades. Only days with new trades are rewritten. Only finished batches are read, so a stopped stream
    can resume afterwards. The backfill is idempotent, whether the previous run completed or was interrupted.
    """
    spark = history.sparkSession
    medians_table = closed_medians(spark, output)
    late_table = late_trades(spark, output)
    progress = get_progress_folder(spark, output)
    last_batch_id = read_last_finished_batch(spark, output)
    if not medians_table.recover() or last_batch_id is None:
        raise FileNotFoundError(f"No stream has closed any days below {output}.")
    new_late_trades = late_table.get(
        *range(progress.read_json(CORRECTED_FILE) or 0, last_batch_id + 1)
    )
    columns = [*CONTRACT_DAY_KEY, "ts", "price", "tx_id"]
    all_late_trades = (
        late_table.read().filter(col("batch") <= last_batch_id).select(*columns)
    )
    with scratch_scope():
        affected_trades = filter_to_affected_contract_days(
            history.filter(~is_late(grace_seconds))
            .select(*columns)
            .union(all_late_trades),
            new_late_trades,
        )
        _upsert_medians(
            medians_table,
            daily_median(materialize(affected_trades, "late-days")),
            medians_table.get(*distinct_days(new_late_trades)),
        )
    progress.write_json(CORRECTED_FILE, last_batch_id + 1)


def _upsert_medians(
    medians_table: Table, recomputed: DataFrame, existing: DataFrame
) -> None:
    """Upsert medians whose trade count increased, using one full join that preserves the other rows of those days."""
    updates = recomputed.selectExpr(
        *CONTRACT_DAY_KEY, "n_tx AS n_all", "median_price AS median_of_all"
    )
    joined = updates.join(existing, CONTRACT_DAY_KEY, "full").withColumn(
        "has_grown", expr("n_all > coalesce(n_tx, 0)")
    )
    corrected = joined.withColumns(
        {
            "n_tx": expr("if(has_grown, n_all, n_tx)"),
            "median_price": expr("if(has_grown, median_of_all, median_price)"),
            "n_late": expr("if(has_grown, n_all - coalesce(n_tx - n_late, 0), n_late)"),
        }
    )
    medians_table.rewrite(
        corrected.select(*existing.columns, "has_grown"), changed="has_grown"
    )
