"""Repeat-sales price index based on resales of the same token (Bailey, Muth and Nourse, 1963).

Unlike the median, the index is unaffected by changes in the mix of tokens sold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    log,
    struct,
    trunc,
    unix_date,
)

from tokentide.operators.ordered import with_row_number_and_next
from tokentide.operators.tokens import SALE_ORDER, token_sales
from tokentide.operators.trades import TOKEN_KEY


def repeat_sales_index(trades: DataFrame) -> DataFrame:
    """Compute the least-squares price index per contract and week, relative to the contract's first week.

    Resales are pre-aggregated by week pair, so the number of weeks bounds the size of each regression.
    """
    weekly = trades.where("price > 0").withColumn(
        "week", unix_date(trunc("day", "week"))
    )
    resales = with_row_number_and_next(
        token_sales(weekly, "week"), TOKEN_KEY, SALE_ORDER, ["week", "price"]
    )
    week_pairs = (
        resales.where("next.week > week")
        .groupBy("contract_id", "week", col("next.week").alias("later_week"))
        .agg(
            count("*").alias("pairs"),
            F.sum(log("next.price") - log("price")).alias("growth"),
        )
        .groupBy("contract_id")
        .agg(
            collect_list(struct("week", "later_week", "pairs", "growth")).alias("links")
        )
    )
    return week_pairs.mapInArrow(
        _solve_index_batches,
        "contract_id string, week_start date, n_pairs bigint, price_index double",
    )


def _solve_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        split_offsets = np.cumsum(batch["links"].value_lengths())[:-1]
        fields = [
            np.split(field.to_numpy(), split_offsets)
            for field in batch["links"].flatten().flatten()
        ]
        weeks, pair_counts, log_levels = zip(*map(_solve_weekly_levels, *fields))
        yield pa.record_batch(
            {
                "contract_id": batch["contract_id"].take(
                    np.repeat(np.arange(len(weeks)), list(map(len, weeks)))
                ),
                "week_start": pa.array(np.concatenate(weeks), pa.date32()),
                "n_pairs": np.concatenate(pair_counts),
                "price_index": pa.array(
                    np.exp(np.concatenate(log_levels)), from_pandas=True
                ),
            }
        )


def _solve_weekly_levels(
    week: np.ndarray, later_week: np.ndarray, pairs: np.ndarray, growth: np.ndarray
):
    """Return one contract's weeks, sale pair counts and log price levels (NaN if not connected to the first week)."""
    weeks, (buy_idx, sell_idx) = np.unique(
        np.stack([week, later_week]), return_inverse=True
    )
    adjacency = np.zeros((len(weeks), len(weeks)), np.int64)
    adjacency[buy_idx, sell_idx] = adjacency[sell_idx, buy_idx] = pairs
    degrees = adjacency.sum(axis=1)
    net_growth = np.bincount(sell_idx, growth, len(weeks)) - np.bincount(
        buy_idx, growth, len(weeks)
    )

    connected = frontier = np.arange(len(weeks)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~connected
        connected = connected | frontier
    free_idx = np.flatnonzero(connected)[1:]
    log_levels = np.where(connected, 0.0, np.nan)
    log_levels[free_idx] = np.linalg.solve(
        (np.diag(degrees) - adjacency)[np.ix_(free_idx, free_idx)], net_growth[free_idx]
    )
    return weeks, degrees, log_levels
