"""Numeric column expressions: quantiles of sorted arrays and statistics that never raise."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    covar_pop,
    expr,
    lit,
    stddev_pop,
    try_divide,
    when,
)

# Differences this small are floating-point noise.
ZERO_TOLERANCE = 1e-9

# Values are treated as constant if their range is at most this fraction of their maximum.
CONSTANT_TOLERANCE = 1e-12


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite. NaN also returns false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def quantile_rank_exprs(count: str, quantile: float) -> tuple[str, str]:
    """Return SQL expressions for the zero-based ranks of the two sorted values that bracket a quantile."""
    return f"floor(({count} - 1) * {quantile}D)", f"ceil(({count} - 1) * {quantile}D)"


def interpolate_quantile(low: str, high: str, count: str, quantile: float) -> Column:
    """Interpolate between the values at `quantile_rank_exprs` (Hyndman and Fan, 1996, type 7); null if `count` is 0."""
    weight = f"(({count} - 1) * {quantile}D % 1)"
    return expr(f"""CASE WHEN {count} = 0 THEN NULL WHEN {low} = {high} THEN {low}
        ELSE {low} * (1 - {weight}) + {high} * {weight} END""")


def sorted_quantile(array_col: str, quantile: float = 0.5) -> Column:
    """Return a quantile (the median by default) of each sorted array in a column."""
    count = f"size({array_col})"
    return interpolate_quantile(
        *(f"{array_col}[{rank}]" for rank in quantile_rank_exprs(count, quantile)),
        count,
        quantile,
    )


def stable_sum(value: str) -> Column:
    """Sum a group's non-negative doubles with much less order-dependent rounding error.

    The leading 24 bits and the remainders are summed separately, so each sum has spare precision.
    """
    high_part = expr(f"double(float(if({value} > 1E38D, 0, {value})))")
    return F.sum(high_part) + F.sum(col(value) - high_part)


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def is_non_constant(value: str) -> Column:
    """Check whether a group's non-negative values differ by more than rounding error."""
    return F.max(value) - F.min(value) > CONSTANT_TOLERANCE * F.max(value)


def pearson(left: str, right: str, min_pairs: int = 2) -> Column:
    """Return a group's correlation, or null if either column is constant. Both must be null on the same rows."""
    correlation = try_divide(
        covar_pop(left, right), stddev_pop(left) * stddev_pop(right)
    )
    return when(
        (F.count(left) >= min_pairs) & is_non_constant(left) & is_non_constant(right),
        snap_to_zero(correlation),
    )
