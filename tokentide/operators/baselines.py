"""Baseline forecasts that an LSTM has to beat to be worth running."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lag,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    transform,
)

from tokentide.functions.numeric import array_sum
from tokentide.operators.evaluation import with_error
from tokentide.operators.series import (
    PRICE,
    before_cutoff,
    fill_calendar,
    to_price_units,
    value_on,
)
from tokentide.operators.trades import CONTRACT_DAY_KEY
from tokentide.operators.trends import contract_day_window

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 11))

# Sums of squared errors within this factor of each other are treated as equal.
TIE_TOLERANCE_FACTOR = 1.000000001


def naive_forecast(daily: DataFrame) -> DataFrame:
    """Predict the last known median for every calendar day after a contract's first trade."""
    forecasts = fill_calendar(daily).select(
        *CONTRACT_DAY_KEY,
        lag(PRICE).over(contract_day_window()).alias("predicted"),
        col("median_price").alias("actual"),
    )
    return with_error(forecasts.filter("predicted IS NOT NULL"))


def baseline_forecasts(series: DataFrame) -> DataFrame:
    """Return four heuristic forecasts for each series' cutoff day, along with the actual median."""
    with_history = series.withColumns(
        {
            "week": F.slice(reverse(before_cutoff(PRICE)), 1, 7),
            "medians": array_compact(before_cutoff("median_price")),
        }
    )
    forecasts = {
        "last": get("week", 0),
        "week_ago": coalesce(get("week", 6), get("week", 0)),
        "week_mean": array_sum("week") / size("week"),
        "history_mean": array_sum("medians") / size("medians"),
    }
    wide = with_history.withColumns(
        {**forecasts, "actual": value_on("median_price", "cutoff")}
    )
    long = wide.unpivot(
        ["contract_id", "cutoff", "actual"], list(forecasts), "baseline", "predicted"
    )
    return with_error(
        long.select("contract_id", "cutoff", "baseline", "predicted", "actual")
    )


def exponential_smoothing(
    daily: DataFrame, alphas: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Smooth each contract's medians with the smallest `alpha` that minimises the squared error."""

    def smooth(alpha: Column) -> Column:
        def update(state: Column, median: Column) -> Column:
            error = median - state["predicted"]
            return make_state(
                state["sse"] + error * error, state["predicted"] + alpha * error
            )

        def make_state(sse: Column, level: Column) -> Column:
            return struct(
                alpha.alias("alpha"), sse.alias("sse"), level.alias("predicted")
            )

        return aggregate("medians", make_state(lit(0.0), get("medians", 0)), update)

    medians = sort_array(collect_list(struct("day", "median_price")))["median_price"]
    return (
        daily.groupBy("contract_id")
        .agg(count("*").alias("n_days"), medians.alias("medians"))
        .withColumn("fits", transform(lit(sorted(alphas)), smooth))
        .withColumn(
            "best",
            expr(
                f"filter(fits, fit -> fit.sse <= {TIE_TOLERANCE_FACTOR}D * array_min(fits.sse))[0]"
            ),
        )
        .select("contract_id", "n_days", "best.*")
    )


@dataclass(frozen=True)
class LinearModel:
    """An autoregressive model on scaled prices; `coefficients` are ordered from the oldest day to the newest."""

    n_train: int
    intercept: float
    coefficients: tuple[float, ...]

    def predict(self) -> Column:
        """Return the forecast in price units for a row of `build_sequences`."""
        terms = (
            weight * col("x")[day][0] for day, weight in enumerate(self.coefficients)
        )
        return to_price_units(sum(terms, lit(self.intercept)))


def fit_linear(sequences: DataFrame, lookback: int) -> LinearModel:
    """Fit the minimum-norm least-squares model on all labelled sequences.

    A single aggregation yields the normal equations, whose size depends only on `lookback`. MLlib's
    regression is not used because it returns a different solution when the inputs are collinear.
    """
    terms = ["1D", *[f"x[{day}][0]" for day in range(lookback)], "y"]
    examples = sequences.filter("y IS NOT NULL").selectExpr(
        *[f"{term} AS t{i}" for i, term in enumerate(terms)]
    )
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = examples.selectExpr(
        *[f"coalesce(sum(t{i} * t{j}), 0D)" for i, j in pairs]
    ).first()
    gram = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(pairs, sums):
        gram[i, j] = gram[j, i] = total
    intercept, *coefficients = np.linalg.lstsq(
        gram[:-1, :-1], gram[:-1, -1], rcond=1e-13
    )[0].tolist()
    return LinearModel(int(gram[0, 0]), intercept, tuple(coefficients))
