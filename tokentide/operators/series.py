"""Build model inputs from daily metrics: gap filling, scaling and lookback windows.

`pack_series` collects a contract's days into one row of arrays indexed by days since
`first_day`. The date range bounds the size of that row, and downstream steps (scaling for any
number of cutoffs, windowing, training, scoring) need no further shuffle or join.
"""

import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    datediff,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline_outer,
    isnotnull,
    lead,
    least,
    lit,
    nullifzero,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tokentide.functions.days import MIN_DATE, ONE_DAY
from tokentide.functions.numeric import sorted_quantile
from tokentide.operators.prices import daily_metrics
from tokentide.operators.trades import CONTRACT_DAY_KEY, history_before
from tokentide.operators.trends import contract_day_window
from tokentide.session import cpu_bound_task_count

PRICE = "filled_price"
PRICE_ONLY = (PRICE,)
PRICE_AND_COUNT = (PRICE, "n_tx")

MIN_MAX = "min_max"
RELATIVE = "relative"
ROBUST = "robust"
SCALINGS = (MIN_MAX, RELATIVE, ROBUST)

# Weekly seasonality moves the price on at least two days in seven, so this quantile of price moves captures it.
SWING_QUANTILE = 0.8

# Number of most recent trading days whose median defines the recent price level.
RECENT_DAYS = 15


def daily_inputs(trades: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the daily median and trade count, plus any other daily metrics listed in `features`."""
    return daily_metrics(
        trades,
        [name for name in features if name not in PRICE_AND_COUNT] + ["median_price"],
    )


def fill_calendar(daily: DataFrame, end: date | None = None) -> DataFrame:
    """Fill date gaps from each contract's first trading day through `end` (default: its last trading day).

    On days without trades, `median_price` is null, the other metrics are zero and
    `filled_price` is forward-filled from the last median. Values are never backfilled.
    """
    if end is not None:
        daily = daily.filter(col("day") <= lit(end))
    fill_end = coalesce(
        lead("day").over(contract_day_window()) - 1,
        col("day") if end is None else lit(end),
    )
    spans = daily.withColumn("span", datediff(fill_end, "day"))
    metric_cols = [
        name
        for name in daily.columns
        if name not in (*CONTRACT_DAY_KEY, "median_price")
    ]
    return spans.withColumn("idle", explode(sequence(lit(0), "span"))).selectExpr(
        "contract_id",
        "day + idle AS day",
        "idle = 0 AS observed",
        *[f"if(idle = 0, {name}, 0) AS {name}" for name in metric_cols],
        "if(idle = 0, median_price, NULL) AS median_price",
        f"median_price AS {PRICE}",
    )


def pack_series(
    daily: DataFrame, features: Sequence[str] = PRICE_ONLY, end: date | None = None
) -> DataFrame:
    """Return one row per contract with `first_day` and gap-filled daily arrays of `median_price` and `features`."""
    # Repartition explicitly, or Spark would size tasks by the small input rather than the downstream training cost.
    daily = daily.repartition(cpu_bound_task_count(daily), "contract_id")
    value_cols = [
        col(name).cast("double").alias(name) for name in ("median_price", *features)
    ]
    sorted_days = sort_array(collect_list(struct("day", *value_cols)))
    return (
        fill_calendar(daily, end)
        .groupBy("contract_id")
        .agg(F.min("day").alias("first_day"), sorted_days.alias("days"))
        .select(
            "contract_id",
            "first_day",
            *[f"days.{name}" for name in ("median_price", *features)],
        )
    )


def at_cutoffs(series: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Explode each series into one row per `cutoff` after its first trading day."""
    cutoff = explode(lit(sorted(set(cutoffs))).cast("array<date>"))
    return series.withColumn("cutoff", cutoff).filter("first_day < cutoff")


def series_before_cutoff(
    daily: DataFrame, cutoff: date, features: Sequence[str] = PRICE_ONLY
) -> DataFrame:
    """Build each contract's series, including trade counts, through the day before `cutoff` for forecasting."""
    return at_cutoffs(
        pack_series(daily, list(dict.fromkeys([*features, "n_tx"])), cutoff - ONE_DAY),
        [cutoff],
    )


def holdout_series(
    trades: DataFrame, cutoff: date, features: Sequence[str] = PRICE_ONLY
) -> DataFrame:
    """Build each contract's series through its last trading day, for holdout evaluation from `cutoff` onward."""
    return at_cutoffs(pack_series(daily_inputs(trades, features), features), [cutoff])


def series_at_cutoffs(
    trades: DataFrame, cutoffs: Sequence[date], features: Sequence[str] = PRICE_ONLY
) -> DataFrame:
    """Build one series per contract and cutoff for backtesting, in a single pass over the trades."""
    end = max(cutoffs, default=MIN_DATE)
    daily = daily_inputs(history_before(trades, end + ONE_DAY), features)
    return at_cutoffs(pack_series(daily, features, end), cutoffs)


def days_since_first(day: Column | str) -> Column:
    """Return the zero-based index of `day` in a series' arrays."""
    return datediff(day, "first_day")


def before_cutoff(array_col: str) -> Column:
    """Slice a series' array to the days before its `cutoff`, which is always exclusive."""
    return F.slice(array_col, 1, days_since_first("cutoff"))


def value_on(array_col: str, day: Column | str, days_before: int = 0) -> Column:
    """Return a series' value `days_before` days before `day`, or null if out of range."""
    return get(array_col, days_since_first(day) - days_before)


def traded_between(start: Column, end: Column | None = None) -> Column:
    """Check whether a series has a trading day at or after index `start` and, if given, before index `end`."""
    length = greatest((size("median_price") if end is None else end) - start, lit(0))
    return isnotnull(array_max(F.slice("median_price", start + 1, length)))


def fit_scalers(
    series: DataFrame,
    features: Sequence[str] = PRICE_ONLY,
    method: Column | str = MIN_MAX,
) -> DataFrame:
    """Add `scalers` with each feature's `center` and `spread`, fitted only on days before the cutoff.

    `MIN_MAX` uses the minimum and the range (1 if the range is zero). A single outlier daily median
    compresses all other values, and a new price level falls outside the network's training range.
    `RELATIVE` normalizes prices by each window's own level (see `Windows`). The price's spread is the
    median of its positive daily medians, and its `swing` is the `SWING_QUANTILE` of log-scale moves between
    trading days. Other features are centred on their medians. Like `MIN_MAX`, `ROBUST` uses only center
    and spread, but derives both from the recent price level. `method` may vary by row.
    """
    # Fit the price on trading days only, so a median forward-filled over a long gap counts once.
    source_cols = [
        "median_price" if feature == PRICE else feature for feature in features
    ]
    history_cols = {
        f"_known_{source}": sort_array(array_compact(before_cutoff(source)))
        for source in source_cols
    }
    scalers = [
        _fit_scaler(feature, history_col, lit(method))
        for feature, history_col in zip(features, history_cols, strict=True)
    ]
    fitted = (
        _with_price_moves(series)
        .withColumns(history_cols)
        .withColumn("scalers", array(*scalers))
    )
    return fitted.select(*series.drop("scalers").columns, "scalers")


def _with_price_moves(series: DataFrame) -> DataFrame:
    """Add the pre-cutoff median positive price (`_usual`), latest medians (`_recent`) and log-scale moves (`_moves`)."""
    # Halve before adding to avoid overflow on very large prices.
    logs_expr = "transform(_medians, median -> ln(greatest(median / 2 + _usual / 2, 4.9E-324D)))"
    moves_expr = "transform(slice(_logs, 2, size(_logs)), (later, place) -> abs(later - _logs[place]))"
    return (
        series.withColumn("_medians", array_compact(before_cutoff("median_price")))
        .withColumn(
            "_positive", expr("sort_array(filter(_medians, median -> median > 0))")
        )
        .withColumn("_usual", coalesce(sorted_quantile("_positive"), lit(1.0)))
        .withColumn("_recent", sort_array(F.slice(reverse("_medians"), 1, RECENT_DAYS)))
        .withColumn("_logs", expr(logs_expr))
        .withColumn("_moves", sort_array(expr(moves_expr)))
    )


def _fit_scaler(feature: str, sorted_values: str, method: Column) -> Column:
    def build_scaler(center: Column, spread: Column, swing: Column) -> Column:
        fields = {
            "feature": lit(feature),
            "center": center,
            "spread": spread,
            "swing": swing.cast("double"),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def default_to_one(scale: Column) -> Column:
        return coalesce(nullifzero(scale), lit(1.0))

    min_value = element_at(sorted_values, 1)
    value_range = default_to_one(element_at(sorted_values, -1) - min_value)
    if feature == PRICE:
        relative = build_scaler(
            lit(0.0),
            col("_usual"),
            default_to_one(sorted_quantile("_moves", SWING_QUANTILE)),
        )
        recent_level = coalesce(nullifzero(sorted_quantile("_recent")), "_usual")
        robust = build_scaler(
            recent_level, least(2 * recent_level, lit(sys.float_info.max)), lit(None)
        )
    else:
        relative = robust = build_scaler(
            sorted_quantile(sorted_values), value_range, lit(None)
        )
    scaler = when(method == RELATIVE, relative).when(method == ROBUST, robust)
    return scaler.otherwise(build_scaler(min_value, value_range, lit(None)))


def scaler_rows(series: DataFrame) -> DataFrame:
    """Flatten the fitted scalers into rows of `contract_id`, `cutoff`, `feature`, `center`, `spread` and `swing`."""
    return series.select("contract_id", "cutoff", inline_outer("scalers"))


def apply_scalers(series: DataFrame, features: Sequence[str] = PRICE_ONLY) -> DataFrame:
    """Add `inputs` (one scaled array per feature) and `labels` (the medians, scaled with the price scaler)."""
    if features[0] != PRICE:
        raise ValueError(f"The first feature must be {PRICE}.")

    def build_scale_expr(array_col: str, idx: int) -> str:
        return f"transform({array_col}, value -> (value - scalers[{idx}].center) / scalers[{idx}].spread)"

    inputs = ", ".join(
        build_scale_expr(feature, idx) for idx, feature in enumerate(features)
    )
    return series.selectExpr(
        "*",
        f"array({inputs}) AS inputs",
        f"{build_scale_expr('median_price', 0)} AS labels",
    )


def scale_series(
    series: DataFrame,
    features: Sequence[str] = PRICE_ONLY,
    method: Column | str = MIN_MAX,
) -> DataFrame:
    """Fit the scalers at each series' cutoff and apply them to the whole series without clipping."""
    return apply_scalers(fit_scalers(series, features, method), features)


def to_price_units(scaled: Column) -> Column:
    """Inverse-transform a scaled price to its original units."""
    return scaled * expr("scalers[0].spread") + expr("scalers[0].center")


def build_sequences(scaled: DataFrame, lookback: int, n_features: int = 1) -> DataFrame:
    """Explode each scaled series into one row per `day` that has `lookback` days of history.

    `x` holds the lookback window's inputs, oldest first. `y` is the day's label, or null if it had no trades.
    """
    timesteps = ", ".join(
        f"array({', '.join(f'inputs[{feature}][place - {lag}]' for feature in range(n_features))})"
        for lag in range(lookback, 0, -1)
    )
    return (
        scaled.selectExpr("*", "posexplode_outer(labels) AS (place, y)")
        .filter(col("place") >= lookback)
        .selectExpr(
            *scaled.columns, "first_day + place AS day", f"array({timesteps}) AS x", "y"
        )
    )


def time_split(sequences: DataFrame) -> DataFrame:
    """Add `split`: 'train' before the cutoff and 'test' on or after it. A random split would leak future data."""
    return sequences.withColumn("split", expr("if(day < cutoff, 'train', 'test')"))
