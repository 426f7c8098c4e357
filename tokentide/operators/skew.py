"""Skew handling for aggregations, sorts and joins.

A single contract, day or token can hold a third of all trades. Operators that need a whole group in
one partition therefore count rows per group first. Groups within `max_group_rows` use a single
shuffle, with sorts and aggregates that can spill. Larger groups are split into sorted slices of at
most that size, or salted for a join. Both paths use every row and give the same result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tokentide.session import (
    cpu_bound_task_count,
    create_small_dataframe,
    fits_broadcast,
    input_bytes,
    max_group_rows,
    scratch_folder,
)

Transform = Callable[[DataFrame], DataFrame]

SLICE = "_slice"
POSITION = "_position"

# Each large group takes two integers, so a broadcast of this many is a few megabytes.
MAX_BROADCAST_GROUPS = 100_000

# A longer IN list would cost more in query planning than it saves in the scan.
MAX_FILTER_VALUES = 200

# Salts are hash partitioned, so several are needed per task to balance the load.
SALTS_PER_PIECE = 8

# Number of groups tracked by the top-k sketch. Adds tens of kilobytes to each task result.
SKETCHED_GROUPS = 1500


def materialize(df: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Truncate lineage by writing Parquet to shared scratch storage, which survives executor loss."""
    path = f"{scratch_folder(df.sparkSession, label)}/rows"
    (df.write.option("compression", codec) if codec else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class LargeGroups:
    """The groups of a table that are too large for one task.

    `listed` holds each group's key hash and the number of splits it needs. A hash collision can only
    misclassify a small group as large, which does not change its result. `scan_filter` matches all
    rows of these groups and is simple enough for predicate pushdown.
    """

    keys: Sequence[str]
    listed: DataFrame
    scan_filter: Column

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        joined = df.withColumn("_group", xxhash64(*self.keys)).join(
            self.listed, "_group", "left"
        )
        n_splits = when(self.scan_filter, col("_pieces"))
        return joined.select(*df.columns, coalesce(n_splits, lit(1)).alias("_pieces"))

    def inside(self, df: DataFrame) -> DataFrame:
        return (
            self._with_pieces(df.filter(self.scan_filter))
            .filter("_pieces > 1")
            .drop("_pieces")
        )

    def outside(self, df: DataFrame) -> DataFrame:
        return self._with_pieces(df).filter("_pieces = 1").drop("_pieces")

    def salted_join(self, facts: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join with the skewed keys salted, replicating only their lookup rows once per salt.

        The salt is derived from the input partition id, which is stable across task retries and also
        distributes fact rows that are exact duplicates.
        """
        n_salts = when(col("_pieces") > 1, col("_pieces") * SALTS_PER_PIECE).otherwise(
            1
        )
        facts = self._with_pieces(facts).withColumn(
            "_salt", pmod(spark_partition_id(), n_salts)
        )
        lookup = self._with_pieces(lookup).withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return (
            facts.drop("_pieces")
            .join(lookup.drop("_pieces"), [*self.keys, "_salt"], how)
            .drop("_salt")
        )


def find_large_groups(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> LargeGroups | None:
    """Return the groups with more than `limit` rows (default `max_group_rows`), or None if there are none.

    Rows are counted by the first key and a hash of all keys, so this pass shuffles few columns.
    """
    spark = df.sparkSession
    limit = limit or max_group_rows(spark)
    group_sizes = (
        df.groupBy(keys[0], xxhash64(*keys).alias("_group"))
        .count()
        .filter(col("count") > limit)
    )
    large_groups = group_sizes.select(
        keys[0], "_group", ceil(col("count") / limit).alias("_pieces")
    )
    collected = large_groups.limit(MAX_BROADCAST_GROUPS + 1).collect()
    if not collected:
        return None
    if len(collected) > MAX_BROADCAST_GROUPS:
        # Too many to broadcast: fall back to a shuffle join and let adaptive query execution handle the skew.
        splits_df = large_groups.groupBy("_group").agg(
            F.max("_pieces").alias("_pieces")
        )
        return LargeGroups(keys, materialize(splits_df, "large-groups"), lit(True))
    splits_by_hash = {group_hash: n_splits for _, group_hash, n_splits in collected}
    splits_df = broadcast(
        create_small_dataframe(
            spark, list(splits_by_hash.items()), "_group bigint, _pieces bigint"
        )
    )
    first_key_values = {
        value if isinstance(value, str | int) else None for value, *_ in collected
    }
    if len(first_key_values) <= MAX_FILTER_VALUES and None not in first_key_values:
        return LargeGroups(keys, splits_df, col(keys[0]).isin(sorted(first_key_values)))
    return LargeGroups(keys, splits_df, lit(True))


def group_size_bound(keys: Sequence[str], condition: Column) -> Column:
    """Return a shuffle-free aggregate giving an upper bound on group size among rows matching `condition`.

    Observing it during a write can avoid the counting pass. Spark's top-k sketch may miss or undercount a group,
    but by less than 6 / `SKETCHED_GROUPS` of the rows, so that error margin is added.
    """
    group_hash = when(condition, xxhash64(*keys))
    # Take the top two, since one may be the null that represents all non-matching rows.
    top_groups = call_function("approx_top_k", group_hash, lit(2), lit(SKETCHED_GROUPS))
    group_sizes = F.filter(top_groups, lambda entry: isnotnull(entry["item"]))["count"]
    return coalesce(array_max(group_sizes), lit(0)) + ceil(
        6 * count(group_hash) / SKETCHED_GROUPS
    )


def route_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Transform,
    large: Transform,
    limit: int | None = None,
) -> DataFrame:
    """Apply `small` to the groups that fit in a task and `large` to the others, and union the results.

    `df` is scanned once for the counts, once for the small groups and, unless the scan can skip other
    rows, once more in full for the large groups. Materialize it first if it is expensive to compute.
    """
    large_groups = find_large_groups(df, keys, limit)
    if large_groups is None:
        return small(df)
    return small(large_groups.outside(df)).unionByName(large(large_groups.inside(df)))


def aggregate_within_groups(
    df: DataFrame, keys: Sequence[str], aggregate: Transform
) -> DataFrame:
    """Apply a chain of aggregations that is safe for any group size but costs one shuffle per step.

    Small groups are repartitioned by `keys` first, so none of the steps has to shuffle them again.
    """
    return route_by_group_size(
        df,
        keys,
        small=lambda subset: aggregate(subset.repartition(*keys)),
        large=aggregate,
    )


def sorted_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows globally and split them into slices of at most `max_group_rows`.

    `SLICE` and `POSITION` both increase with `order_by`; positions are consecutive within a slice. The
    result is materialized because callers read it twice and must see the same slice boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumn(POSITION, monotonically_increasing_id()), "slices"
    )
    # Scaling with the square root of the input size keeps both slice size and slice count small.
    rows_per_slice = min(
        max_group_rows(df.sparkSession), math.isqrt(input_bytes(numbered)) + 1
    )
    return numbered.withColumn(SLICE, expr(f"{POSITION} div {rows_per_slice}"))


def repartition_slices(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition materialized slices for per-slice work. Sorted rows compress well, so Spark would coalesce them."""
    return sliced.repartition(cpu_bound_task_count(sliced), *keys, SLICE)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key, avoiding skewed partitions.

    A lookup within the session's broadcast threshold is broadcast. Otherwise skewed keys are salted.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    large_groups = find_large_groups(facts if sized_by is None else sized_by, keys)
    return (
        large_groups.salted_join(facts, lookup, how)
        if large_groups
        else facts.join(lookup, list(keys), how)
    )
