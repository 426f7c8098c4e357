"""Approximate statistics from mergeable sketches, whose size does not grow with the number of trades."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from tokentide.operators.quantiles import QUARTILES, Quantiles
from tokentide.operators.skew import aggregate_within_groups
from tokentide.operators.trades import CONTRACT_DAY_KEY
from tokentide.operators.trends import day_range_window

# Prices within this factor of each other may share a bucket in a price summary.
BUCKET_RATIO = 1.01


def approx_daily_quartiles(trades: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quartiles per contract and day, with a relative rank error of at most `1 / accuracy`."""
    estimates = percentile_approx("price", list(QUARTILES.values()), accuracy)
    quartile_cols = [estimates[idx].alias(name) for idx, name in enumerate(QUARTILES)]

    def estimate_quartiles(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy(*CONTRACT_DAY_KEY)
            .agg(count("*").alias("n_tx"), *quartile_cols)
        )

    return aggregate_within_groups(
        trades.select(*CONTRACT_DAY_KEY, "price", "tx_id"),
        CONTRACT_DAY_KEY,
        estimate_quartiles,
    )


def _price_bucket() -> Column:
    """Return the price's logarithmic bucket. Zero has no logarithm, so it gets its own null bucket."""
    return floor(log("price") / math.log(BUCKET_RATIO)).alias("band")


def price_summaries(trades: DataFrame) -> DataFrame:
    """Compute the minimum price and trade count of each non-empty price bucket, per contract and day.

    Logarithmic buckets (as in Masson, Rim and Lee, 2019) merge by addition, so the result is deterministic
    and independent of row order. A summary has at most 232 buckets per order of magnitude.
    """

    def build_summaries(df: DataFrame) -> DataFrame:
        grouped = df.distinct().groupBy(*CONTRACT_DAY_KEY, _price_bucket())
        buckets = grouped.agg(
            struct(F.min("price").alias("price"), count("*").alias("n_tx")).alias(
                "entry"
            )
        )
        return buckets.groupBy(*CONTRACT_DAY_KEY).agg(
            sort_array(collect_list("entry")).alias("bands")
        )

    return aggregate_within_groups(
        trades.select(*CONTRACT_DAY_KEY, "price", "tx_id"),
        CONTRACT_DAY_KEY,
        build_summaries,
    )


def quantiles_from_summaries(
    summaries: DataFrame, cutoffs: Sequence[date], quantiles: Quantiles
) -> DataFrame:
    """Estimate each contract's price quantiles before each cutoff, to within 1% of the price at the exact rank."""
    keys = ["contract_id", "cutoff"]
    merged = (
        summaries.repartition("contract_id")
        .withColumn("cutoff", explode(lit(list(cutoffs)).cast("array<date>")))
        .filter("day < cutoff")
        .select(*keys, inline("bands"))
        .groupBy(*keys, _price_bucket())
        .agg(F.min("price").alias("price"), F.sum("n_tx").alias("in_band"))
    )
    price_window = Window.partitionBy(*keys).orderBy("price")
    ranked = merged.withColumns(
        {
            "up_to": F.sum("in_band").over(price_window),
            "n_tx": F.sum("in_band").over(
                price_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    quantile_cols = [
        F.min(when(col("up_to") >= fraction * col("n_tx"), col("price"))).alias(name)
        for name, fraction in quantiles.items()
    ]
    return ranked.groupBy(*keys, "n_tx").agg(*quantile_cols)


def approx_participants(
    trades: DataFrame, days: int = 30, precision: int = 14
) -> DataFrame:
    """Count trades and estimate distinct buyers and tokens (HyperLogLog) over the `days` ending on each trading day."""

    def build_sketches(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy(*CONTRACT_DAY_KEY)
            .agg(
                count("*").alias("n_tx"),
                # HLL sketches ignore empty strings, which are valid values here, so add a prefix.
                hll_sketch_agg(concat(lit(":"), "buyer"), precision).alias("buyers"),
                hll_sketch_agg(concat(lit(":"), "token_id"), precision).alias("tokens"),
            )
        )

    daily = aggregate_within_groups(
        trades.select(*CONTRACT_DAY_KEY, "tx_id", "buyer", "token_id"),
        CONTRACT_DAY_KEY,
        build_sketches,
    )
    trailing_window = day_range_window(1 - days, 0)
    return daily.select(
        *CONTRACT_DAY_KEY,
        F.sum("n_tx").over(trailing_window).alias("n_tx"),
        hll_sketch_estimate(hll_union_agg("buyers").over(trailing_window)).alias(
            "n_buyers"
        ),
        hll_sketch_estimate(hll_union_agg("tokens").over(trailing_window)).alias(
            "n_tokens"
        ),
    )
