"""Exact price statistics over trades: medians, dispersion, activity and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    inline,
    lag,
    lit,
    max_by,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    width_bucket,
)

from tokentide.functions.days import utc_hour
from tokentide.functions.numeric import stable_sum
from tokentide.operators.quantiles import (
    MEDIAN,
    QUARTILES,
    WEIGHT,
    deduplicate_in_groups,
    exact_quantiles,
    aggregate_quantiles,
    quantile_aggregates,
    rank_in_groups,
    rank_in_slices,
    distributed_quantiles,
    count_values,
    with_quantiles,
)
from tokentide.operators.skew import (
    route_by_group_size,
    lookup_join,
    materialize,
    sorted_slices,
)
from tokentide.operators.sliding import sliding_quantiles
from tokentide.operators.trades import CONTRACT_KEY, CONTRACT_DAY_KEY

DISTINCT_COUNTS = {"n_tokens": "token_id", "n_buyers": "buyer"}
DAILY_METRICS = ("median_price", "volume", *DISTINCT_COUNTS)
MAD_QUANTILE = {"mad": 0.5}

# The upper quartile of the standard normal distribution. Converts deviations measured in units of
# median absolute deviation (MAD) to modified z-scores (Iglewicz and Hoaglin, 1993).
NORMAL_QUARTILE = 0.6745


def daily_median(trades: DataFrame, *, has_copies: bool = True) -> DataFrame:
    """Compute `n_tx` and `median_price` (the forecast target) per contract and trading day.

    Pass `has_copies=False` for already deduplicated trades to keep their ids out of the shuffle.
    """
    prices = trades.select(
        *CONTRACT_DAY_KEY, "price", *(["tx_id"] if has_copies else [])
    )
    return exact_quantiles(
        prices, CONTRACT_DAY_KEY, "price", MEDIAN, has_copies=has_copies
    )


def last_medians(daily: DataFrame) -> DataFrame:
    """Return the median price of each contract's latest trading day as `last_median`."""
    return daily.groupBy("contract_id").agg(
        max_by("median_price", "day").alias("last_median")
    )


def daily_metrics(
    trades: DataFrame, metrics: Sequence[str] = DAILY_METRICS
) -> DataFrame:
    """Compute `n_tx` and the given `metrics` per contract and trading day, reading only the required columns."""
    if unknown := set(metrics) - set(DAILY_METRICS):
        raise ValueError(
            f"Unknown daily figures {sorted(unknown)}; choose among {DAILY_METRICS}."
        )
    if set(metrics) == {"median_price"}:
        return daily_median(trades)
    daily = _daily_counts(trades, [name for name in DISTINCT_COUNTS if name in metrics])
    if "median_price" in metrics:
        daily = daily.join(daily_median(trades).drop("n_tx"), CONTRACT_DAY_KEY)
    return daily.select(*CONTRACT_DAY_KEY, "n_tx", *metrics)


def _daily_counts(trades: DataFrame, count_metrics: Sequence[str]) -> DataFrame:
    """Compute exact `n_tx`, `volume` and the given `DISTINCT_COUNTS`, using one plan for all group sizes.

    Each trade is unpivoted into separate rows for its id, token and buyer. The id is part of the shuffle key,
    which spreads skewed days across partitions. A hash aggregate that can spill to disk deduplicates
    the rows, so only partial aggregates reach the next shuffle.
    """
    stack_args = "".join(
        f", {kind}, {DISTINCT_COUNTS[name]}, 0D"
        for kind, name in enumerate(count_metrics, 1)
    )
    unpivoted = trades.selectExpr(
        *CONTRACT_DAY_KEY,
        f"stack({len(count_metrics) + 1}, 0, tx_id, price{stack_args}) AS (kind, id, price)",
    )
    count_exprs = [
        count_if(col("kind") == kind).alias(name)
        for kind, name in enumerate(["n_tx", *count_metrics])
    ]
    deduplicated = unpivoted.filter("id IS NOT NULL").distinct()
    return deduplicated.groupBy(*CONTRACT_DAY_KEY).agg(
        stable_sum("price").alias("volume"), *count_exprs
    )


def daily_activity(trades: DataFrame) -> DataFrame:
    """Compute trade count, volume, mean price and distinct token and buyer counts per contract and trading day."""
    daily = daily_metrics(trades, ["volume", *DISTINCT_COUNTS])
    return daily.selectExpr(
        *CONTRACT_DAY_KEY,
        "n_tx",
        "volume",
        "volume / n_tx AS mean_price",
        *DISTINCT_COUNTS,
    )


def _with_abs_deviation(df: DataFrame) -> DataFrame:
    return df.withColumn("distance", expr("abs(price - median_price)"))


def _moments() -> list[Column]:
    """Return price aggregates for deduplicated trades that need only constant state per group."""
    agg_funcs = {
        "min_price": F.min,
        "max_price": F.max,
        "mean": avg,
        "stddev": stddev_samp,
    }
    return [agg_func("price").alias(name) for name, agg_func in agg_funcs.items()]


def _large_group_stats(
    deduplicated: DataFrame, keys: Sequence[str], with_deviation: bool
) -> DataFrame:
    """Compute the count and quartiles of large groups, and optionally `mad` by re-ranking the same value counts."""
    value_counts = materialize(count_values(deduplicated, keys, "price"), "tallies")
    quartiles = materialize(
        distributed_quantiles(value_counts, keys, "price", QUARTILES), "quartiles"
    )
    if not with_deviation:
        return quartiles
    deviations = _with_abs_deviation(
        lookup_join(value_counts, quartiles.select(*keys, "median_price"), keys)
    )
    mad = distributed_quantiles(
        deviations.select(*keys, "distance", WEIGHT), keys, "distance", MAD_QUANTILE
    )
    return materialize(quartiles.join(mad.drop("n_tx"), list(keys)), "deviations")


def price_variability(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the price range, quartiles, standard deviation, coefficient of variation and MAD per group.

    Trades are shuffled once and sorted twice: by price, then by absolute deviation from the median.
    """

    def process_small_groups(df: DataFrame) -> DataFrame:
        with_quartiles = with_quantiles(
            deduplicate_in_groups(df, keys, "price"), keys, "price", QUARTILES
        )
        return (
            rank_in_groups(_with_abs_deviation(with_quartiles), keys, "distance")
            .groupBy(*keys)
            .agg(
                count("*").alias("n_tx"),
                *[F.max(name).alias(name) for name in QUARTILES],
                *quantile_aggregates("distance", MAD_QUANTILE),
                *_moments(),
            )
        )

    def process_large_groups(df: DataFrame) -> DataFrame:
        prices = materialize(df.distinct().drop("tx_id"), "large-groups")
        return _large_group_stats(prices, keys, with_deviation=True).join(
            prices.groupBy(*keys).agg(*_moments()), list(keys)
        )

    stats = route_by_group_size(
        trades.select(*keys, "price", "tx_id"),
        keys,
        process_small_groups,
        process_large_groups,
    )
    # Identical prices must have zero standard deviation despite rounding error in their mean.
    stats = stats.withColumn(
        "stddev", expr("if(n_tx > 1 AND min_price = max_price, 0D, stddev)")
    )
    output_cols = [*keys, "n_tx", "min_price", *QUARTILES, "max_price"]
    return stats.selectExpr(
        *output_cols,
        "q3 - q1 AS iqr",
        "stddev",
        "try_divide(stddev, mean) AS cv",
        "mad",
    )


def with_daily_median(trades: DataFrame, with_deviation: bool = False) -> DataFrame:
    """Deduplicate trades and add the contract's daily `n_tx`, `median_price` and, optionally, `mad`."""
    output_cols = [
        *trades.columns,
        "n_tx",
        "median_price",
        *(MAD_QUANTILE if with_deviation else []),
    ]

    def process_small_groups(df: DataFrame) -> DataFrame:
        enriched = with_quantiles(
            deduplicate_in_groups(df, CONTRACT_DAY_KEY, "price"),
            CONTRACT_DAY_KEY,
            "price",
            MEDIAN,
        )
        if with_deviation:
            enriched = with_quantiles(
                _with_abs_deviation(enriched),
                CONTRACT_DAY_KEY,
                "distance",
                MAD_QUANTILE,
            )
        return enriched.select(*output_cols)

    def process_large_groups(df: DataFrame) -> DataFrame:
        df = materialize(df.distinct(), "large-days")
        return lookup_join(
            df,
            _large_group_stats(df, CONTRACT_DAY_KEY, with_deviation),
            CONTRACT_DAY_KEY,
        ).select(*output_cols)

    return route_by_group_size(
        trades, CONTRACT_DAY_KEY, process_small_groups, process_large_groups
    )


def find_outliers(
    trades: DataFrame, threshold: float = 3.5, min_trades: int = 5
) -> DataFrame:
    """Return trades whose absolute modified z-score within their contract and day exceeds `threshold`."""
    enriched = with_daily_median(
        trades.select(*CONTRACT_DAY_KEY, "price", "tx_id"), with_deviation=True
    )
    score = try_divide(
        NORMAL_QUARTILE * (col("price") - col("median_price")), col("mad")
    )
    return (
        enriched.filter(col("n_tx") >= min_trades)
        .select(
            "tx_id",
            *CONTRACT_DAY_KEY,
            "price",
            "median_price",
            "mad",
            score.alias("score"),
        )
        .filter(F.abs("score") > threshold)
    )


def price_histogram(trades: DataFrame, low: float, high: float, bins: int) -> DataFrame:
    """Return each contract's non-empty price bins. Bin 0 holds prices < `low`; bin `bins + 1` holds prices >= `high`."""
    if not (low < high and bins >= 1):
        raise ValueError("A histogram needs low < high and at least one bin.")
    bin_index = (
        width_bucket("price", lit(low), lit(high), bins).cast("int").alias("bin")
    )
    counts = trades.groupBy("contract_id", bin_index).agg(
        count_distinct("tx_id").alias("n_tx")
    )
    width = (high - low) / bins
    return counts.select(
        "contract_id",
        "bin",
        when(col("bin") >= 1, low + (col("bin") - 1) * width).alias("bin_low"),
        when(col("bin") <= bins, low + col("bin") * width).alias("bin_high"),
        "n_tx",
        (col("n_tx") / F.sum("n_tx").over(Window.partitionBy("contract_id"))).alias(
            "share"
        ),
    )


def period_medians(
    trades: DataFrame, grains: Sequence[str] = ("week", "month", "quarter")
) -> DataFrame:
    """Compute the median price per contract and calendar period, and its `ratio` to the immediately preceding period."""
    keys = ["contract_id", "grain", "period_start"]
    periods = [
        struct(lit(grain).alias("grain"), trunc("day", grain).alias("period_start"))
        for grain in grains
    ]
    period_cols = inline(array(*periods))

    # Both paths shuffle the trades before exploding them by grain.
    def process_small_groups(df: DataFrame) -> DataFrame:
        exploded = deduplicate_in_groups(df, CONTRACT_KEY, "price").select(
            "*", period_cols
        )
        return aggregate_quantiles(
            rank_in_groups(exploded, keys, "price"), keys, "price", MEDIAN
        )

    def process_large_groups(df: DataFrame) -> DataFrame:
        sliced = sorted_slices(
            count_values(df.distinct(), CONTRACT_DAY_KEY, "price"),
            ["contract_id", "price", "day"],
        )
        return aggregate_quantiles(
            rank_in_slices(sliced.select("*", period_cols), keys, MEDIAN),
            keys,
            "price",
            MEDIAN,
        )

    medians = route_by_group_size(
        trades.select(*CONTRACT_DAY_KEY, "price", "tx_id"),
        CONTRACT_KEY,
        process_small_groups,
        process_large_groups,
    )
    period_window = Window.partitionBy("contract_id", "grain").orderBy("period_start")
    is_adjacent = lag("period_start").over(period_window) == expr(
        "trunc(period_start - 1, grain)"
    )
    ratio = try_divide("median_price", lag("median_price").over(period_window))
    return medians.withColumn("ratio", when(is_adjacent, ratio))


def trailing_trade_quantiles(
    trades: DataFrame, quantiles: dict[str, float], days: int | None = None
) -> DataFrame:
    """Compute price quantiles per contract and calendar day over the preceding `days` days.

    If `days` is None, the window covers all earlier trades and the output ends on the day after the last trade.
    """
    start = unix_date("day") + 1
    stop = start + lit(days).cast("int")
    intervals = trades.select(
        "contract_id", "price", "tx_id", start.alias("start"), stop.alias("stop")
    )
    changes = sliding_quantiles(intervals, CONTRACT_KEY, "price", quantiles)
    daily = changes.withColumn(
        "step", explode(expr("sequence(step, coalesce(next_step - 1, step))"))
    )
    return daily.select(
        "contract_id", date_from_unix_date("step").alias("day"), "n_tx", *quantiles
    )


def intraday_median(trades: DataFrame) -> DataFrame:
    """Compute the running median per contract and day, for each hour in which one of its trades was published."""
    hour_bounds = [
        utc_hour("indexed_at").alias("start"),
        lit(None).cast("int").alias("stop"),
    ]
    intervals = trades.select(*CONTRACT_DAY_KEY, "price", "tx_id", *hour_bounds)
    medians = sliding_quantiles(
        intervals, CONTRACT_DAY_KEY, "price", {"running_median": 0.5}
    )
    return medians.selectExpr(
        *CONTRACT_DAY_KEY, "step AS hour_of_day", "n_tx", "running_median"
    )
