"""Exact per-group quantiles in bounded memory, regardless of the size or number of groups.

Unlike Spark's `percentile`, this never collects a group in memory. Values are represented as value counts,
each standing for `WEIGHT` rows, and ordered by Spark's external sort. A cumulative sum gives the ranks each
one covers, and only those covering a target rank are aggregated. The sort, windows and aggregate can all
spill to disk.

Groups too large for a single task use a distributed sort instead, and only the few slices that
contain a target rank are ranked.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from tokentide.functions.numeric import interpolate_quantile, quantile_rank_exprs
from tokentide.operators.skew import (
    POSITION,
    SLICE,
    route_by_group_size,
    materialize,
    sorted_slices,
)
from tokentide.session import max_group_rows

Quantiles = Mapping[str, float]

MEDIAN = {"median_price": 0.5}
QUARTILES = {"q1": 0.25, "median_price": 0.5, "q3": 0.75}

WEIGHT = "_weight"

# The running sum of weights within a group (including the current row), and the group's total weight.
CUMULATIVE_WEIGHT = "_through"
TOTAL = "_total"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Quantiles,
    count_col: str = "n_tx",
    *,
    has_copies: bool = True,
) -> DataFrame:
    """Compute each group's row count and the named quantiles of `value_col`, which must not contain nulls.

    Rows that match in every column are deduplicated, so callers should include an id column.
    Pass `has_copies=False` for already deduplicated input: every row is counted and no id needs to be shuffled.
    """

    def process_small_groups(subset: DataFrame) -> DataFrame:
        value_counts = (
            deduplicate_in_groups(subset, keys, value_col)
            if has_copies
            else subset.withColumn(WEIGHT, lit(1))
        )
        return aggregate_quantiles(
            rank_in_groups(value_counts, keys, value_col),
            keys,
            value_col,
            quantiles,
            count_col,
        )

    def process_large_groups(subset: DataFrame) -> DataFrame:
        value_counts = count_values(
            subset.distinct() if has_copies else subset, keys, value_col
        )
        return distributed_quantiles(
            materialize(value_counts, "tallies"), keys, value_col, quantiles, count_col
        )

    return route_by_group_size(df, keys, process_small_groups, process_large_groups)


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each value's occurrences per group as `WEIGHT`. Map-side aggregation combines ties before the shuffle."""
    return df.groupBy(*keys, value_col).agg(count("*").alias(WEIGHT))


def quantiles_from_counts(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Quantiles,
    count_col: str = "n_tx",
    *,
    size_bound: int | None = None,
) -> DataFrame:
    """Compute exact quantiles from materialized value counts. Group size here is the number of distinct values.

    `size_bound` is an upper bound on group size. If it rules out large groups, the group size check is skipped.
    """

    def process_small_groups(subset: DataFrame) -> DataFrame:
        return aggregate_quantiles(
            rank_in_groups(subset, keys, value_col),
            keys,
            value_col,
            quantiles,
            count_col,
        )

    if size_bound is not None and size_bound <= max_group_rows(
        value_counts.sparkSession
    ):
        return process_small_groups(value_counts)
    return route_by_group_size(
        value_counts,
        keys,
        process_small_groups,
        lambda subset: distributed_quantiles(
            subset, keys, value_col, quantiles, count_col
        ),
    )


def distributed_quantiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Quantiles,
    count_col: str = "n_tx",
) -> DataFrame:
    """Compute quantiles of large groups using a distributed sort of their materialized value counts."""
    ranked = rank_in_slices(
        sorted_slices(value_counts, [*keys, value_col]), keys, quantiles
    )
    return aggregate_quantiles(ranked, keys, value_col, quantiles, count_col)


def _group(keys: Sequence[str]) -> str:
    # Sorting by the hash first avoids most comparisons of long ids.
    return f"PARTITION BY _group_hash, {', '.join(keys)}"


def _repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, unless already partitioned by them or by a subset of them."""
    if "_group_hash" in df.columns:
        return df
    return df.repartition(*keys).withColumn("_group_hash", xxhash64(*keys))


def deduplicate_in_groups(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Deduplicate rows and set their `WEIGHT` to 1, sharing the sort that `rank_in_groups` requires."""
    sort_cols = [
        value_col,
        *[name for name in df.columns if name not in (*keys, value_col)],
    ]
    over_clause = f"OVER ({_group(keys)} ORDER BY {', '.join(sort_cols)})"
    flagged = _repartition_by_keys(df, keys).selectExpr(
        "*", f"rank() {over_clause} = row_number() {over_clause} AS _is_first"
    )
    return flagged.filter("_is_first").drop("_is_first").withColumn(WEIGHT, lit(1))


def rank_in_groups(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add `CUMULATIVE_WEIGHT` and `TOTAL`, sorting each group by `value_col` within one task."""
    window_prefix = (
        f"{_group(keys)} ORDER BY {value_col} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return _repartition_by_keys(value_counts, keys).withColumns(
        {
            CUMULATIVE_WEIGHT: expr(
                f"sum({WEIGHT}) OVER ({window_prefix} CURRENT ROW)"
            ),
            TOTAL: expr(f"sum({WEIGHT}) OVER ({window_prefix} UNBOUNDED FOLLOWING)"),
        }
    )


def rank_in_slices(
    sliced: DataFrame, keys: Sequence[str], quantiles: Quantiles
) -> DataFrame:
    """Keep the sorted slices that contain a target rank of `quantiles`, and add `CUMULATIVE_WEIGHT` and `TOTAL`.

    `keys` may be finer-grained than the keys used for slicing, so several groupings can share one sort.
    """
    slice_keys = [*keys, SLICE]
    target_slices = locate_ranks(
        sliced.groupBy(*slice_keys).agg(F.sum(WEIGHT).alias("size")), keys, quantiles
    )
    target_slices = target_slices.select(
        struct(*slice_keys).alias("_place"), "before", col("total").alias(TOTAL)
    ).distinct()
    candidates = sliced.withColumn("_place", struct(*slice_keys)).join(
        materialize(target_slices, "ranks"), "_place"
    )
    cumulative_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return candidates.withColumn(
        CUMULATIVE_WEIGHT, col("before") + F.sum(WEIGHT).over(cumulative_window)
    )


def _rank_predicates(fraction: float) -> list[str]:
    """Return SQL predicates that test whether a ranked row covers a quantile's lower and upper rank."""
    return [
        f"({CUMULATIVE_WEIGHT} - {WEIGHT} <= {rank} AND {rank} < {CUMULATIVE_WEIGHT})"
        for rank in quantile_rank_exprs(TOTAL, fraction)
    ]


def _quantile(value_col: str, fraction: float, over_clause: str = "") -> Column:
    low, high = (
        f"(max(if({predicate}, {value_col}, NULL)) {over_clause})"
        for predicate in _rank_predicates(fraction)
    )
    return interpolate_quantile(
        low, high, TOTAL if over_clause else f"max({TOTAL})", fraction
    )


def quantile_aggregates(value_col: str, quantiles: Quantiles) -> list[Column]:
    """Return aggregate expressions that compute `quantiles` from a group's ranked value counts."""
    return [
        _quantile(value_col, fraction).alias(name)
        for name, fraction in quantiles.items()
    ]


def aggregate_quantiles(
    ranked: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Quantiles,
    count_col: str = "n_tx",
) -> DataFrame:
    """Aggregate ranked value counts into one row per group with its row count and quantiles."""
    target_rows = ranked.filter(
        " OR ".join(
            predicate
            for fraction in quantiles.values()
            for predicate in _rank_predicates(fraction)
        )
    )
    return target_rows.groupBy(*keys).agg(
        F.max(TOTAL).alias(count_col), *quantile_aggregates(value_col, quantiles)
    )


def with_quantiles(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, quantiles: Quantiles
) -> DataFrame:
    """Add the group's count `n_tx` and quantiles to each row, sorting each group within one task."""
    over_clause = f"OVER ({_group(keys)})"
    quantile_cols = {
        name: _quantile(value_col, fraction, over_clause)
        for name, fraction in quantiles.items()
    }
    return rank_in_groups(value_counts, keys, value_col).withColumns(
        {"n_tx": col(TOTAL), **quantile_cols}
    )


def slice_by_value(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_cols: str
) -> DataFrame:
    """Split each group into sorted slices. A hash tiebreaker lets equal values span slices to avoid skew."""
    salted = df.select(*keys, value_col, *extra_cols, F.hash(*df.columns).alias("_tie"))
    return sorted_slices(salted, [*keys, value_col, "_tie"]).drop("_tie")


def locate_ranks(
    slices: DataFrame, keys: Sequence[str], quantiles: Quantiles
) -> DataFrame:
    """Return one row per target `rank` of `quantiles` with the slice containing it, based on each slice's `size`."""
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    with_offsets = slices.withColumns(
        {
            "before": F.sum("size").over(slice_window) - col("size"),
            "total": F.sum("size").over(
                slice_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    ranks = [
        expr(rank)
        for fraction in quantiles.values()
        for rank in quantile_rank_exprs("total", fraction)
    ]
    return (
        with_offsets.withColumn("rank", explode(array_distinct(array(*ranks))))
        .withColumn("rank_in_slice", col("rank") - col("before"))
        .filter("rank_in_slice >= 0 AND rank_in_slice < size")
    )


def interpolate_ranks(
    rank_values: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Quantiles,
    count_col: str,
) -> DataFrame:
    """Interpolate quantiles from the values at the ranks returned by `locate_ranks`."""
    ranked = rank_values.withColumns(
        {WEIGHT: lit(1), CUMULATIVE_WEIGHT: col("rank") + 1, TOTAL: col("total")}
    )
    return aggregate_quantiles(ranked, keys, value_col, quantiles, count_col)
