"""Exact quantiles of groups whose values change over time: running, trailing and last-sale medians.

Exploding each value into one row per active step would multiply the data by the length of the
history. Instead each value is shuffled once, with its start and stop steps.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, greatest, lead, lit, sequence

from tokentide.functions.order_statistics import DynamicOrderStatistics
from tokentide.operators.quantiles import (
    Quantiles,
    interpolate_ranks,
    locate_ranks,
    slice_by_value,
)
from tokentide.operators.skew import (
    SLICE,
    Transform,
    route_by_group_size,
    materialize,
    repartition_slices,
)


def sliding_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Quantiles,
    count_col: str = "n_tx",
    prepare: Transform = lambda df: df.distinct(),
) -> DataFrame:
    """Compute quantiles of the active values after each `step` at which a group changes and is not empty.

    `prepare` reduces complete groups to one row per value; by default it deduplicates. Each value is
    active from the integer step `start` (inclusive) to `stop` (exclusive), or indefinitely if `stop` is
    null. A result is valid until `next_step`, the group's next change, which is null if there is none.
    """
    return route_by_group_size(
        df,
        keys,
        small=lambda subset: _small_group_quantiles(
            prepare(subset.repartition(*keys)), keys, value_col, quantiles, count_col
        ),
        large=lambda subset: _large_group_quantiles(
            prepare(subset), keys, value_col, quantiles, count_col
        ),
    )


def _build_changing_groups(
    table: pa.Table, offsets: np.ndarray, value_col: str
) -> DynamicOrderStatistics:
    intervals = (
        table.select([value_col, "start", "stop"]).to_struct_array().combine_chunks()
    )
    return DynamicOrderStatistics(
        pa.ListArray.from_arrays(np.append(offsets, len(table)), intervals)
    )


def _group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    run_ends = [pc.run_end_encode(table[key].combine_chunks()).run_ends for key in keys]
    return np.unique(np.concatenate([[0], *run_ends]))[:-1]


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rechunk sorted batches at group boundaries, buffering at most one batch and one group."""
    buffered = []
    for batch in batches:
        with_previous_row = pa.Table.from_batches(
            [*[previous[-1:] for previous in buffered[-1:]], batch]
        )
        if last_start := _group_starts(with_previous_row, keys)[-1]:
            split_index = last_start - (len(with_previous_row) - len(batch))
            yield pa.Table.from_batches([*buffered, batch[:split_index]])
            buffered, batch = [], batch[split_index:]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _small_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Quantiles,
    count_col: str,
) -> DataFrame:
    probabilities = np.array(list(quantiles.values()))[:, None]
    output_names = [*keys, "step", "next_step", count_col, *quantiles]

    def compute_quantiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_groups(batches, keys):
            offsets = _group_starts(table, keys)
            order_stats = _build_changing_groups(table, offsets, value_col)
            group, step, n_active = order_stats.changes()
            next_step = pa.array(
                np.roll(step, -1), pa.int32(), mask=np.diff(group, append=-1) != 0
            )
            non_empty = n_active > 0
            group = group[non_empty]
            step = step[non_empty]
            n_active = n_active[non_empty]
            position = (n_active - 1) * probabilities
            low, high = order_stats.ranked(
                group,
                step,
                np.stack([np.floor(position), np.ceil(position)]).astype(int),
            )
            fraction = position % 1
            results = np.where(low == high, low, low * (1 - fraction) + high * fraction)
            columns = [
                pa.array(step, pa.int32()),
                next_step.filter(non_empty),
                pa.array(n_active, pa.int64()),
            ]
            group_keys = table.select(keys).take(offsets[group])
            yield from pa.table(
                [*group_keys.columns, *columns, *results], output_names
            ).to_batches()

    quantile_fields = ", ".join(f"{name} double" for name in quantiles)
    schema = f"{df.select(*keys).schema.toDDL()}, step int, next_step int, {count_col} bigint, {quantile_fields}"
    return (
        df.select(*keys, value_col, "start", "stop")
        .sortWithinPartitions(*keys)
        .mapInArrow(compute_quantiles, schema)
    )


def _large_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Quantiles,
    count_col: str,
) -> DataFrame:
    """Slice by value, count active values per slice and step, then look up the target ranks in their slices."""
    sliced = slice_by_value(df, keys, value_col, "start", "stop")
    last_step = sliced.agg(F.max(greatest("start", "stop"))).first()[0]
    changes = (
        sliced.selectExpr(
            *keys, SLICE, "stack(2, start, 1, stop, -1) AS (step, change)"
        )
        .filter("step IS NOT NULL")
        .groupBy(*keys, SLICE, "step")
        .agg(F.sum("change").alias("change"))
    )
    step_window = Window.partitionBy(*keys, SLICE).orderBy("step")
    slice_sizes = changes.withColumns(
        {
            "size": F.sum("change").over(step_window),
            "through": coalesce(lead("step").over(step_window) - 1, lit(last_step)),
        }
    ).withColumn("step", explode(sequence("step", "through")))
    target_ranks = locate_ranks(slice_sizes, [*keys, "step"], quantiles)
    target_ranks = materialize(
        target_ranks.select(*keys, SLICE, "step", "total", "rank", "rank_in_slice"),
        "ranks",
    )

    def lookup_ranks(intervals: pa.Table, slice_ranks: pa.Table) -> pa.Table:
        step, rank = (
            slice_ranks[name].to_numpy() for name in ("step", "rank_in_slice")
        )
        values = _build_changing_groups(intervals, np.zeros(1, int), value_col).ranked(
            np.zeros_like(rank), step, rank
        )
        return slice_ranks.select([*keys, "step", "total", "rank"]).append_column(
            value_col, pa.array(values)
        )

    schema = f"{df.select(*keys).schema.toDDL()}, step int, total bigint, rank bigint, {value_col} double"
    intervals = repartition_slices(
        sliced.join(target_ranks, [*keys, SLICE], "left_semi"), keys
    )
    rank_values = (
        intervals.groupBy(*keys, SLICE)
        .cogroup(target_ranks.groupBy(*keys, SLICE))
        .applyInArrow(lookup_ranks, schema)
    )
    timeline = changes.select(*keys, "step").distinct()
    timeline = timeline.withColumn(
        "next_step", lead("step").over(Window.partitionBy(*keys).orderBy("step"))
    )
    return timeline.join(
        interpolate_ranks(
            rank_values, [*keys, "step"], value_col, quantiles, count_col
        ),
        [*keys, "step"],
    )
