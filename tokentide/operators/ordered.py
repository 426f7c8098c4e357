"""Skew-tolerant operations on ordered rows within groups.

A plain window processes a whole group in one task. For large groups the window runs within sorted
slices instead, and one summary row per slice carries state from the preceding or following slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit, min_by, row_number, struct

from tokentide.operators.skew import (
    POSITION,
    SLICE,
    route_by_group_size,
    sorted_slices,
    repartition_slices,
)

Aggregate = Callable[[Column | str], Column]


def _pick_row_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Aggregate,
    *extra_aggs: Column,
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    # Spark uses a sort-based aggregate here; a leading hash key avoids most comparisons of long ids.
    aggregated = rows.groupBy(F.hash(*keys), *keys).agg(
        agg_fn(struct(*order_by, *value_cols)).alias("_row"), *extra_aggs
    )
    columns = [name if name in keys else f"_row.{name}" for name in rows.columns]
    return aggregated.select(*columns, *aggregated.columns[len(keys) + 2 :])


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's last row by `order_by`, plus `extra_aggs`. Partially aggregates before the shuffle."""
    return _pick_row_per_group(rows, keys, order_by, F.max, *extra_aggs)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's first row by `order_by`, plus `extra_aggs`. Partially aggregates before the shuffle."""
    return _pick_row_per_group(rows, keys, order_by, F.min, *extra_aggs)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: Aggregate,
) -> DataFrame:
    """Deduplicate rows and replace the named columns with their running aggregate (sum, max, etc.) within each group."""

    def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}

    def accumulate(
        df: DataFrame, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(build_window_exprs(running_window))

    def process_small_groups(df: DataFrame) -> DataFrame:
        return accumulate(df.repartition(*keys).distinct(), keys, order_by)

    def process_large_groups(df: DataFrame) -> DataFrame:
        sliced = sorted_slices(df.distinct(), [*keys, *order_by])
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_totals = sliced.groupBy(*keys, SLICE).agg(
            *[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
        )
        carry_rows = slice_totals.withColumns(build_window_exprs(preceding_window))
        # A carry row has a null position, so it sorts first in its slice.
        seeded = repartition_slices(
            sliced.unionByName(carry_rows, allowMissingColumns=True), keys
        )
        accumulated = accumulate(seeded, [*keys, SLICE], [POSITION])
        return accumulated.filter(col(POSITION).isNotNull()).drop(SLICE, POSITION)

    return route_by_group_size(rows, keys, process_small_groups, process_large_groups)


def as_of_join(
    events: DataFrame,
    time_col: str,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Join each distinct event to the latest update with the same keys at or before the event's time.

    `order_by` ranks the updates and must start with their timestamp. Unmatched events get nulls. Both
    sides are unioned into one timeline, which avoids pairing each event with every update for its key.
    """
    update_struct = struct(
        *order_by, *[name for name in updates.columns if name not in (*keys, *order_by)]
    )
    update_rows = updates.select(
        *keys,
        col(order_by[0]).alias(time_col),
        lit(False).alias("_is_event"),
        update_struct.alias("_known"),
    )
    timeline = events.withColumn("_is_event", lit(True)).unionByName(
        update_rows, allowMissingColumns=True
    )
    # The hash only spreads rows with the same timestamp across slices; the running max selects the update.
    timeline = timeline.withColumn("_tie", F.hash(*timeline.columns))
    matched = with_running_aggregates(
        timeline, keys, [time_col, "_is_event", "_tie"], _known=F.max
    )
    return matched.filter("_is_event").select(*events.columns, "_known.*")


def with_row_number_and_next(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Deduplicate rows, then add a 1-based row `number` within each group and the following row's `fields` as `next`."""
    fields_struct = struct(*fields)

    def add_window_columns(
        df: DataFrame, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return df.withColumns(
            {
                "number": row_number().over(window).cast("long"),
                "next": lead(fields_struct).over(window),
            }
        )

    def process_small_groups(df: DataFrame) -> DataFrame:
        return add_window_columns(df.repartition(*keys).distinct(), keys, order_by)

    def process_large_groups(df: DataFrame) -> DataFrame:
        sliced = sorted_slices(df.distinct(), [*keys, *order_by])
        slice_window = Window.partitionBy(*keys).orderBy(SLICE)
        slice_stats = sliced.groupBy(*keys, SLICE).agg(
            count("*").alias("_size"), min_by(fields_struct, POSITION).alias("_head")
        )
        slice_stats = slice_stats.withColumns(
            {
                "_before": F.sum("_size").over(slice_window) - col("_size"),
                "_next_head": lead("_head").over(slice_window),
            }
        )
        return (
            add_window_columns(
                repartition_slices(sliced, keys), [*keys, SLICE], [POSITION]
            )
            .join(slice_stats, [*keys, SLICE])
            .selectExpr(
                *df.columns,
                "_before + number AS number",
                "coalesce(next, _next_head) AS next",
            )
        )

    return route_by_group_size(rows, keys, process_small_groups, process_large_groups)
