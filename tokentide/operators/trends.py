"""Time series statistics over each contract's daily aggregates.

These operators start from one row per contract and trading day, so every window is bounded by the
number of calendar days, regardless of how many trades a contract has.
"""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    first,
    inline_outer,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from tokentide.functions.numeric import pearson, sorted_quantile, snap_to_zero
from tokentide.operators.trades import CONTRACT_KEY, CONTRACT_DAY_KEY

DAILY_FEATURES = (
    "median_price",
    "n_tx",
    "volume",
    "n_tokens",
    "n_buyers",
    "next_median",
)


def contract_day_window() -> WindowSpec:
    return Window.partitionBy("contract_id").orderBy("day")


def day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-contract window between two inclusive calendar-day offsets from each row's day."""
    return (
        Window.partitionBy("contract_id")
        .orderBy(unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )


def rolling_variability(
    daily: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute the rolling median and standard deviation of daily medians over the preceding calendar days."""

    def build_window_stats(window_days: int):
        trailing_window = day_range_window(-window_days, -1)
        return struct(
            lit(window_days).alias("window_days"),
            sort_array(collect_list("median_price").over(trailing_window)).alias(
                "medians"
            ),
            stddev_samp("median_price").over(trailing_window).alias("stddev"),
        )

    summaries = daily.select(
        *CONTRACT_DAY_KEY,
        array(*map(build_window_stats, window_sizes)).alias("summaries"),
    )
    return summaries.select(*CONTRACT_DAY_KEY, inline_outer("summaries")).select(
        *CONTRACT_DAY_KEY,
        "window_days",
        size("medians").cast("long").alias("n_days"),
        sorted_quantile("medians").alias("rolling_median"),
        snap_to_zero(col("stddev")).alias("rolling_stddev"),
    )


def autocorrelation(daily: DataFrame, max_lag: int = 14) -> DataFrame:
    """Compute the autocorrelation of each contract's daily medians at lags of 1 to `max_lag` calendar days."""
    recent_medians = collect_list(struct("day", "median_price")).over(
        day_range_window(-max_lag, -1)
    )
    pairs = daily.withColumn("recent", recent_medians).withColumn(
        "earlier", explode("recent")
    )
    return pairs.groupBy(
        "contract_id", datediff("day", "earlier.day").alias("lag_days")
    ).agg(
        count("*").alias("n_pairs"),
        pearson("earlier.median_price", "median_price", min_pairs=3).alias(
            "correlation"
        ),
    )


def feature_correlation(
    daily: DataFrame, features: Sequence[str] = DAILY_FEATURES
) -> DataFrame:
    """Compute pairwise feature correlations per contract. `next_median` is the next calendar day's median."""
    has_next_day = datediff(lead("day").over(contract_day_window()), "day") == 1
    daily_features = daily.withColumn(
        "next_median",
        when(has_next_day, lead("median_price").over(contract_day_window())),
    )
    # Unpivot to one row per feature pair. If either value is null, both are set to null.
    pair_exprs = [
        f"'{a}', '{b}', nvl2({b}, double({a}), NULL), nvl2({a}, double({b}), NULL)"
        for a, b in combinations(sorted(features), 2)
    ]
    return (
        daily_features.selectExpr(
            "contract_id",
            f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) AS (feature_a, feature_b, a, b)",
        )
        .groupBy("contract_id", "feature_a", "feature_b")
        .agg(count("a").alias("n_days"), pearson("a", "b").alias("correlation"))
    )


def top_movers(daily: DataFrame, contracts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` contracts per day and category with the largest relative day-over-day change in median."""
    price_changes = (
        daily.withColumns(
            {
                "previous_day": lag("day").over(contract_day_window()),
                "previous_median": lag("median_price").over(contract_day_window()),
            }
        )
        .filter("previous_day = day - 1 AND previous_median > 0")
        .withColumn("change", col("median_price") / col("previous_median") - 1)
        .join(contracts.select("contract_id", "category"), CONTRACT_KEY, "left")
        .fillna({"category": "unknown"})
    )
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy("day", "category").orderBy(
        F.round(F.abs("change"), 9).desc(), "contract_id"
    )
    top_ranked = price_changes.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    change = snap_to_zero(col("change")).alias("change")
    return top_ranked.select(
        "day",
        "category",
        "place",
        "contract_id",
        "previous_median",
        "median_price",
        change,
    )


def history_coverage(
    trades: DataFrame, contracts: DataFrame, today: date, lookback: int = 7
) -> DataFrame:
    """Report each contract's history length, gaps and staleness as of `today`, and the forecast method it supports."""
    trading_days = (
        trades.select(*CONTRACT_DAY_KEY)
        .distinct()
        .withColumns(
            {
                "gap": datediff("day", lag("day").over(contract_day_window())) - 1,
                "age": datediff("day", first("day").over(contract_day_window())),
            }
        )
    )
    coverage = trading_days.groupBy("contract_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("n_days"),
        coalesce(F.max("gap"), lit(0)).alias("longest_gap"),
        (datediff(lit(today), F.max("day")) - 1).alias("idle_days"),
        count_if(col("age") >= lookback).alias("n_examples"),
    )
    method = (
        when(col("n_examples") > 0, "lstm")
        .when(col("n_days") > 0, "naive")
        .otherwise("none")
    )
    return (
        contracts.select("contract_id", lit(True).alias("listed"))
        .join(coverage, CONTRACT_KEY, "full")
        .fillna({"listed": False, "n_days": 0, "n_examples": 0})
        .withColumn("method", method)
    )
