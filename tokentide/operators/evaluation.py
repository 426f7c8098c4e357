"""Evaluate forecasts against the actual daily medians.

The forecast log is first deduplicated to one row per contract, day and model, so every window
partitioned by contract and model is bounded by the number of calendar days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from tokentide.functions.days import utc_day
from tokentide.functions.numeric import (
    ZERO_TOLERANCE,
    is_finite,
    sorted_quantile,
    is_non_constant,
    snap_to_zero,
)
from tokentide.operators.ordered import keep_first, keep_last, with_running_aggregates
from tokentide.operators.trends import contract_day_window

FORECAST_DAY_KEY = ["contract_id", "target_day"]
FORECAST_KEY = [*FORECAST_DAY_KEY, "model_name"]
FORECASTER_KEY = ["contract_id", "model_name"]
ISSUE_ORDER = ["issued_at", "forecast_id"]


def is_valid_forecast() -> Column:
    """Return whether a logged forecast is finite and its reported cutoff is on or before the target day."""
    return is_finite("predicted") & (col("cutoff") <= col("target_day"))


def forecast_rejection_reason() -> Column:
    """Return the reason a logged forecast is invalid, or null if it is valid."""
    return when(
        isnull("predicted") | ~is_finite("predicted"), "bad_prediction"
    ).otherwise(_cutoff_rejection_reason())


def _cutoff_rejection_reason() -> Column:
    return when(isnull("cutoff"), "no_cutoff").when(
        col("cutoff") > col("target_day"), "future_cutoff"
    )


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the most recently issued valid forecast per contract, day and model."""
    valid_forecasts = forecast_log.filter(is_valid_forecast()).select(
        *FORECAST_KEY, "forecast_id", "cutoff", "predicted", "issued_at"
    )
    return keep_last(valid_forecasts, FORECAST_KEY, ISSUE_ORDER)


def with_error(forecasts: DataFrame) -> DataFrame:
    return forecasts.withColumn("error", snap_to_zero(col("predicted") - col("actual")))


def miss(forecast_col: str = "predicted") -> Column:
    return F.abs(col(forecast_col) - col("actual"))


def attach_actuals(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Add the target day's `n_tx`, `actual` median and `error`; the last two are null on days without trades."""
    actuals = daily.withColumnsRenamed({"day": "target_day", "median_price": "actual"})
    return with_error(
        forecasts.join(actuals, FORECAST_DAY_KEY, "left").fillna({"n_tx": 0})
    )


def compute_error_metrics(forecasts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute MAE, RMSE, MAPE (as a fraction, skipping zero actuals) and R squared over the days with trades."""
    mse = avg(miss() * miss())
    return (
        forecasts.filter("actual IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_days"),
            avg(miss()).alias("mae"),
            sqrt(mse).alias("rmse"),
            avg(try_divide(miss(), "actual")).alias("mape"),
            when(
                is_non_constant("actual"), 1 - try_divide(mse, var_pop("actual"))
            ).alias("r2"),
        )
    )


def compute_metrics_with_baseline(
    forecasts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Run `compute_error_metrics` for 'predicted' and 'last_median' over the same days, labelled by `forecast`."""
    unpivoted = forecasts.unpivot(
        [*group_cols, "actual"], ["predicted", "last_median"], "forecast", "predicted"
    )
    return compute_error_metrics(unpivoted, [*group_cols, "forecast"])


def compute_skill_scores(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute each model's MAE reduction relative to the naive forecast (last known median) over the same days."""
    with_naive = daily.withColumn(
        "naive", lag("median_price").over(contract_day_window())
    )
    model_mae = avg(miss())
    naive_mae = avg(miss("naive"))
    return (
        attach_actuals(forecasts, with_naive)
        .filter("naive IS NOT NULL")
        .groupBy(*FORECASTER_KEY)
        .agg(
            count("*").alias("n_days"),
            model_mae.alias("model_mae"),
            naive_mae.alias("naive_mae"),
            when(
                naive_mae >= ZERO_TOLERANCE, 1 - try_divide(model_mae, naive_mae)
            ).alias("skill"),
            count_if(miss("naive") - miss() > ZERO_TOLERANCE).alias("n_wins"),
        )
    )


def _forecast_history_window() -> WindowSpec:
    return Window.partitionBy(*FORECASTER_KEY).orderBy(unix_date("target_day"))


def select_best_forecasts(scored: DataFrame, window_days: int = 28) -> DataFrame:
    """Select, per contract and day, the forecast of the model with the lowest MAE over the preceding `window_days`."""
    trailing_window = _forecast_history_window().rangeBetween(-window_days, -1)
    with_mae = scored.select(
        *FORECAST_KEY,
        "predicted",
        count("actual").over(trailing_window).alias("n_scored"),
        avg(miss()).over(trailing_window).alias("trailing_mae"),
    )
    candidates = with_mae.withColumn("untested", isnull("trailing_mae"))
    return keep_first(
        candidates, FORECAST_DAY_KEY, ["untested", "trailing_mae", "model_name"]
    ).drop("untested")


def compute_prediction_intervals(
    scored: DataFrame,
    quantiles: tuple[float, float] = (0.1, 0.9),
    min_residuals: int = 10,
) -> DataFrame:
    """Compute prediction intervals from quantiles of each model's past residuals and flag those covering the actual."""
    preceding_window = _forecast_history_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    residuals = sort_array(
        collect_list(col("actual") - col("predicted")).over(preceding_window)
    )
    low, high = (
        when(
            size("residuals") >= min_residuals,
            col("predicted") + sorted_quantile("residuals", quantile),
        )
        for quantile in quantiles
    )
    intervals = scored.withColumn("residuals", residuals).select(
        *FORECAST_KEY,
        "predicted",
        size("residuals").cast("long").alias("n_residuals"),
        low.alias("low"),
        high.alias("high"),
        "actual",
    )
    return intervals.withColumn(
        "covered",
        col("actual").between(
            col("low") - ZERO_TOLERANCE, col("high") + ZERO_TOLERANCE
        ),
    )


def detect_error_drift(
    scored: DataFrame,
    today: date,
    recent_days: int = 7,
    base_days: int = 28,
    factor: float = 2.0,
    min_days: int = 3,
) -> DataFrame:
    """Flag models whose MAE in the `recent_days` before `today` exceeds `factor` times that of the prior `base_days`."""
    age_days = datediff(lit(today), "target_day")
    recent_error = when(age_days <= recent_days, miss())
    base_error = when(age_days > recent_days, miss())
    has_drifted = (least(count(recent_error), count(base_error)) >= min_days) & (
        avg(recent_error) > factor * avg(base_error)
    )
    return (
        scored.filter(
            isnotnull("actual") & age_days.between(1, recent_days + base_days)
        )
        .groupBy(*FORECASTER_KEY)
        .agg(
            count(recent_error).alias("n_recent"),
            count(base_error).alias("n_base"),
            avg(recent_error).alias("recent_mae"),
            avg(base_error).alias("base_mae"),
            has_drifted.eqNullSafe(True).alias("retrain"),
        )
    )


def audit_lookahead(forecast_log: DataFrame, trades: DataFrame) -> DataFrame:
    """Count the target-day trades already published when each logged forecast was issued, and report a `finding`.

    Forecasts and trades are unioned into one timeline per contract and day with a running count, so
    the cost scales with the sum of their row counts rather than the product.
    """
    late_issue_reason = when(
        utc_day("issued_at") > col("target_day"), "issued_after_day"
    )
    forecast_events = forecast_log.select(
        *FORECAST_DAY_KEY,
        col("issued_at").alias("at"),
        "forecast_id",
        coalesce(_cutoff_rejection_reason(), late_issue_reason).alias("fault"),
        lit(0).cast("long").alias("n_visible"),
    )
    trade_events = trades.selectExpr(
        "contract_id",
        "day AS target_day",
        "indexed_at AS at",
        "tx_id",
        "1L AS n_visible",
    )
    timeline = forecast_events.unionByName(trade_events, allowMissingColumns=True)
    # A forecast has a null tx_id, so it sorts before trades published at the same timestamp.
    with_counts = with_running_aggregates(
        timeline, FORECAST_DAY_KEY, ["at", "tx_id", "forecast_id"], n_visible=F.sum
    )
    return with_counts.filter("tx_id IS NULL").selectExpr(
        "forecast_id",
        "n_visible",
        "coalesce(fault, if(n_visible > 0, 'trades_visible', 'clean')) AS finding",
    )
