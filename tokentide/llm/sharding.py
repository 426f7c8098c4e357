"""Sharding that preserves the corpus's source mixture, using proportional stratified interleaving in Spark SQL.

Rows are randomly ranked within their source. Dividing the rank by the source's row count spreads each
source evenly over [0, 1), so any contiguous range of rows in that order contains the sources in proportion.

To avoid a single-task sort, both rankings split [0, 1) into narrow buckets, number the rows within each
bucket and add the row count of the preceding buckets. The number of buckets does not affect the result.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    row_number,
    struct,
    xxhash64,
)

from tokentide.llm.common import deterministic_uniform
from tokentide.operators.skew import materialize
from tokentide.session import create_small_dataframe, shuffle_partitions

BUCKETS_PER_TASK = 8


def assign_shards(
    df: DataFrame,
    num_shards: int,
    stratum_col: str = "source",
    shuffle_by: Sequence[str] = ("doc_id",),
    seed: int = 42,
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive `slot` within it. Shard sizes differ by at most one row.

    The order within each stratum is derived from `seed` and the `shuffle_by` columns, which should be
    mostly unique; the other columns break ties. Null is a valid stratum or id, and duplicate rows
    each get their own slot. All input columns pass through unchanged, except that an existing
    `shard` or `slot` is replaced. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    num_buckets = BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    bucketed = df.select(
        struct("*").alias("row"),
        struct(stratum_col).alias("stratum"),
        deterministic_uniform(seed, *shuffle_by).alias("draw"),
    ).withColumn("cell", floor(col("draw") * num_buckets))
    cell_offsets = materialize(_compute_cell_offsets(bucketed), "cells")
    # Give each stratum a random offset so that tiny strata do not all land in the middle shard.
    fractional_rank = (col("rank") + deterministic_uniform(seed, "stratum")) / col(
        "total"
    )
    bucket = floor(fractional_rank * num_buckets)
    bucket_offsets, total_rows = _compute_bucket_offsets(cell_offsets, bucket)

    cell_window = Window.partitionBy("stratum", "cell").orderBy(
        "draw", xxhash64(col("row").cast("string"))
    )
    bucket_window = Window.partitionBy("band").orderBy(
        fractional_rank, "stratum", "rank"
    )
    sharded = (
        bucketed.withColumn("in_cell", row_number().over(cell_window) - 1)
        .join(cell_offsets, ["stratum", "cell"])
        .withColumn("rank", col("before") + col("in_cell"))
        .withColumn("band", bucket)
        .withColumn("in_band", row_number().over(bucket_window) - 1)
        .join(broadcast(bucket_offsets), "band")
        .withColumn("position", col("band_start") + col("in_band"))
        .withColumn("shard", expr(f"position * {num_shards} div {max(total_rows, 1)}"))
        .withColumn(
            "slot",
            expr(
                f"position - (shard * {total_rows} + {num_shards - 1}) div {num_shards}"
            ),
        )
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return sharded.select(*passthrough_cols, col("shard").cast("int"), "slot")


def _compute_cell_offsets(bucketed: DataFrame) -> DataFrame:
    """Compute the row `count`, start offset (`before`) and stratum `total` for each cell (a bucket within a stratum)."""
    stratum_window = Window.partitionBy("stratum")
    return (
        bucketed.groupBy("stratum", "cell")
        .count()
        .withColumns(
            {
                "before": F.sum("count").over(stratum_window.orderBy("cell"))
                - col("count"),
                "total": F.sum("count").over(stratum_window),
            }
        )
    )


def _compute_bucket_offsets(
    cell_offsets: DataFrame, bucket: Column
) -> tuple[DataFrame, int]:
    """Return each fractional-rank bucket's start offset and the total row count, using only the cell counts."""
    repartitioned = cell_offsets.repartition(
        shuffle_partitions(cell_offsets.sparkSession), "stratum", "cell"
    )
    ranks = repartitioned.withColumn(
        "rank", explode(expr("sequence(before, before + count - 1)"))
    )
    bucket_sizes = dict(sorted(ranks.groupBy(bucket).count().collect()))
    *offsets, total_rows = accumulate(bucket_sizes.values(), initial=0)
    return (
        create_small_dataframe(
            cell_offsets.sparkSession,
            list(zip(bucket_sizes, offsets, strict=True)),
            "band bigint, band_start bigint",
        ),
        total_rows,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory. A shard's files, sorted by name, are in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
