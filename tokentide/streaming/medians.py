"""Streaming jobs that incrementally update median prices."""

from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.streaming import DataStreamWriter

from tokentide.functions.days import GRACE_SECONDS, utc_day, utc_hour
from tokentide.operators.ordered import keep_last
from tokentide.operators.prices import intraday_median
from tokentide.operators.tokens import last_sales, token_median
from tokentide.operators.trades import (
    CONTRACT_KEY,
    CONTRACT_DAY_KEY,
    TOKEN_KEY,
    filter_to_affected_contracts,
    valid_trades,
)
from tokentide.session import cached, run_concurrently
from tokentide.sources.tables import Table
from tokentide.streaming.batches import (
    IncrementalStateTable,
    OpenTradesStore,
    each_batch,
)
from tokentide.streaming.closing import close_days, with_closed_days


def daily_medians(
    rows: DataFrame, output: str, grace_seconds: int = GRACE_SECONDS
) -> DataStreamWriter:
    """Append each contract's exact daily median to `closed_medians` once, when the day closes."""
    process_batch = partial(close_days, output=output, grace_seconds=grace_seconds)
    return each_batch(
        with_closed_days(rows, grace_seconds), output, process_batch, cache=False
    )


def intraday_medians(rows: DataFrame, output: str) -> DataStreamWriter:
    """Maintain an hourly running median for each contract and day; see `get_latest_intraday_medians`.

    Each batch appends rows to `intraday_medians` only for the contracts and hours it affects. Only trades
    indexed on the day they occurred are included, so a day is finalized and its state dropped at midnight.
    """

    def process_batch(batch_df: DataFrame, number: int) -> None:
        spark = batch_df.sparkSession
        trades_df = valid_trades(batch_df)
        open_trades_store = OpenTradesStore(trades_df, number, output)
        eligible_df = trades_df.filter(
            (utc_day("indexed_at") == col("day"))
            & (col("day") >= lit(open_trades_store.open_before))
        )

        def write_median_updates() -> None:
            first_affected_hours_df = eligible_df.groupBy(*CONTRACT_DAY_KEY).agg(
                F.min(utc_hour("indexed_at")).alias("first_hour")
            )
            hourly_medians_df = intraday_median(
                filter_to_affected_contracts(
                    open_trades_store.together_with(eligible_df), eligible_df
                )
            )
            updates_df = (
                hourly_medians_df.join(first_affected_hours_df, CONTRACT_DAY_KEY)
                .filter("hour_of_day >= first_hour")
                .drop("first_hour")
            )
            Table(spark, output, "intraday_medians", "day").add(updates_df, number)

        run_concurrently(
            spark,
            write_median_updates,
            lambda: open_trades_store.hold(
                eligible_df.sortWithinPartitions("contract_id")
            ),
        )

    return each_batch(rows.drop("token_id", "buyer"), output, process_batch)


def get_latest_intraday_medians(updates_df: DataFrame) -> DataFrame:
    """Return the latest `intraday_medians` row for each contract, day and hour."""
    return keep_last(updates_df, [*CONTRACT_DAY_KEY, "hour_of_day"], ["batch"]).drop(
        "batch"
    )


def token_medians(rows: DataFrame, output: str) -> DataStreamWriter:
    """Maintain each token's latest sale and each contract's median over those sales.

    Each batch appends its latest sales to `tokens` and reads only the affected contracts, using the sorted
    files for data skipping. It also compacts earlier state parts, but only those not much larger than the
    part being written, so both the part count and write amplification grow only logarithmically.
    The merged part is reused to compute the medians, so no stored part is read twice.

    Read the results with `get_latest_token_sales` and `get_latest_token_medians`.
    """

    def process_batch(batch_df: DataFrame, number: int) -> None:
        spark = batch_df.sparkSession
        token_state = IncrementalStateTable(spark, output, "tokens", number)
        medians_table = Table(spark, output, "token_medians", "batch")
        with cached(
            last_sales(valid_trades(batch_df), "buyer"), eager=False
        ) as new_sales_df:
            retained_sizes, merged_size = _plan_merge(token_state, new_sales_df.count())
            with _deduplicate_token_sales(
                token_state.together_with(new_sales_df, skipping=len(retained_sizes)),
                len(retained_sizes) < len(token_state.parts),
            ) as merged_df:
                affected_sales_df = filter_to_affected_contracts(
                    token_state.together_with(merged_df, up_to=len(retained_sizes)),
                    new_sales_df,
                )
                with _deduplicate_token_sales(
                    affected_sales_df, bool(retained_sizes)
                ) as latest_sales_df:
                    _update_medians(
                        latest_sales_df, new_sales_df, medians_table, number
                    )
                # Write to `tokens` last, because the write invalidates every cache derived from that table.
                token_state.hand_on(
                    merged_df.repartitionByRange(*TOKEN_KEY).sortWithinPartitions(
                        *TOKEN_KEY
                    ),
                    len(retained_sizes),
                    [*retained_sizes, merged_size],
                )

    return each_batch(rows, output, process_batch, cache=False)


def _plan_merge(tokens: IncrementalStateTable, size: int) -> tuple[list[int], int]:
    """Plan compaction for `size` new sales, returning the retained part sizes and the merged part size.

    Part sizes are stored in `tokens.note` and count the sales that have been merged into each part.
    """
    retained_sizes = list(tokens.note or [])
    while retained_sizes and retained_sizes[-1] <= 2 * size:
        size += retained_sizes.pop()
    return retained_sizes, size


def _deduplicate_token_sales(
    sales_df: DataFrame, includes_stored_parts: bool
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields each token's latest sale, cached for reuse.

    Input that includes no stored parts is already deduplicated and cached, so it is yielded unchanged.
    """
    return (
        cached(get_latest_token_sales(sales_df), eager=False)
        if includes_stored_parts
        else nullcontext(sales_df)
    )


def _update_medians(
    latest_sales_df: DataFrame, new_sales_df: DataFrame, medians: Table, number: int
) -> None:
    agg_exprs = [
        count_distinct("buyer").alias("n_owners"),
        F.max("ts").alias("last_ts"),
    ]
    updates_df = token_median(latest_sales_df).join(
        latest_sales_df.groupBy("contract_id").agg(*agg_exprs), CONTRACT_KEY
    )
    # Spark would push a semi join down to the token rows; an inner join runs on one aggregated row per contract.
    medians.put(
        updates_df.join(new_sales_df.select("contract_id").distinct(), CONTRACT_KEY),
        number,
    )


def get_latest_token_sales(updates_df: DataFrame) -> DataFrame:
    """Return each token's latest sale from the `tokens` table, giving its current owner and price."""
    return last_sales(updates_df, "buyer")


def get_latest_token_medians(updates_df: DataFrame) -> DataFrame:
    """Return the latest `token_medians` row for each contract."""
    return keep_last(updates_df, CONTRACT_KEY, ["batch"]).drop("batch")
