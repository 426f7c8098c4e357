"""Compute all subtree sums of a forest using centroid decomposition.

A component's centroid is the deepest node whose subtree holds over half the component's weight. The nodes
above that threshold form the path from the centroid to the root. The totals of the centroid and the components
below it are added along that path, then the centroid is removed. Each value is thus added to each ancestor
exactly once, at the first centroid between them. Each split at least halves the weights, so even a chain
needs only a logarithmic number of splits, whereas bottom-up aggregation needs one iteration per level.

Spark splits the components that are too large for one task. The same recursion then continues within tasks.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, struct, when

from tokentide.llm.common import configure_arrow_batch_size
from tokentide.operators.skew import lookup_join, materialize

NO_PARENT = -1


def compute_subtree_sums(
    nodes: DataFrame, paths: DataFrame, value_cols: Sequence[str], max_task_nodes: int
) -> DataFrame:
    """Sum the integer `value_cols` over the subtree of each `node`, including the node itself.

    `nodes` must also have `parent`, `top` (the tree's root), `weight` (any positive, additive measure
    of the subtree) and `path` (the id of a downward path through the node). `paths` lists those paths as
    `path`, `node` and `parent`. No task holds a component with more than `max_task_nodes` nodes.
    """
    if max_task_nodes < 1:
        raise ValueError("A task must be allowed at least one node.")
    remaining = nodes.select("node", "parent", "top", "weight", "path", *value_cols)
    small_components, contributions = [], []
    while not (
        large_components := _find_large_components(remaining, max_task_nodes)
    ).isEmpty():
        marked = _mark_centroids(
            lookup_join(remaining, large_components, ["top"], "left"), paths
        )
        small_components.append(
            marked.filter("centroid IS NULL").select(*remaining.columns)
        )
        contributions.append(_compute_path_contributions(marked, value_cols))
        split_exprs = {
            "top": coalesce("branch", "top"),
            "weight": expr("weight - if(on_path, centroid_weight, 0)"),
        }
        remaining = (
            marked.filter("node != centroid")
            .withColumns(split_exprs)
            .select(*remaining.columns)
        )
    local_sums = _compute_local_subtree_sums(
        reduce(DataFrame.union, small_components, remaining), value_cols
    )
    return (
        reduce(DataFrame.union, contributions, local_sums)
        .groupBy("node")
        .agg(*_sum_exprs(value_cols))
    )


def _sum_exprs(value_cols: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in value_cols]


def _find_large_components(nodes: DataFrame, max_task_nodes: int) -> DataFrame:
    sizes = nodes.groupBy("top").agg(
        count("*").alias("size"), F.max("weight").alias("top_weight")
    )
    return materialize(
        sizes.filter(col("size") > max_task_nodes).drop("size"), "components"
    )


def _mark_centroids(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Add `centroid` to nodes with a `top_weight`. Nodes below it also get `branch`, the centroid's child leading to them."""
    nodes = nodes.withColumn("on_path", expr("2 * weight > top_weight"))
    min_weight_nodes = (
        nodes.filter("on_path")
        .groupBy("top")
        .agg(F.min(struct("weight", "node")).alias("it"))
    )
    centroids = min_weight_nodes.selectExpr(
        "top", "it.node AS centroid", "it.weight AS centroid_weight"
    )
    centroids = materialize(centroids, "centroids")
    branches = paths.selectExpr("path", "parent AS centroid", "node AS branch")
    branches = materialize(
        lookup_join(branches, centroids.select("centroid"), ["centroid"]), "branches"
    )
    joined = lookup_join(
        lookup_join(nodes, centroids, ["top"], "left"),
        branches,
        ["path", "centroid"],
        "left",
    )
    return materialize(
        joined.withColumn("branch", when(~col("on_path"), col("branch"))), "split"
    )


def _compute_path_contributions(
    marked: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Assign the totals of each centroid and the components below it to every node on its path to the component root."""
    totals = (
        marked.filter("node = centroid OR branch IS NOT NULL")
        .groupBy("top")
        .agg(*_sum_exprs(value_cols))
    )
    return lookup_join(
        marked.filter("on_path").select("top", "node"), totals, ["top"]
    ).select("node", *value_cols)


def _compute_local_subtree_sums(
    nodes: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    def sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, parent, weight, *node_values = batch["members"].flatten().flatten()
            parents = pc.index_in(parent, node).fill_null(NO_PARENT).to_numpy()
            sums = compute_forest_sums(
                parents, weight.to_numpy(), np.column_stack(node_values)
            )
            yield pa.record_batch([node, *sums.T], ["node", *value_cols])

    configure_arrow_batch_size(nodes.sparkSession)
    components = nodes.groupBy("top").agg(
        collect_list(struct("node", "parent", "weight", *value_cols)).alias("members")
    )
    return components.mapInArrow(
        sum_subtrees, nodes.select("node", *value_cols).schema.toNullable()
    )


def compute_forest_sums(
    parents: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the subtree sums of `values` (one row per node), splitting all components of a forest at once."""
    indices = np.arange(len(parents))
    weights = weights.copy()
    sums = np.zeros_like(values)
    # The last entry is a sentinel indexed by NO_PARENT.
    is_active = np.append(np.ones(len(parents), bool), False)
    roots = _find_roots(np.where(is_active[parents], parents, indices))
    while is_active.any():
        on_path = is_active[:-1] & (2 * weights > weights[roots])
        is_centroid = np.append(on_path, False)
        is_centroid[parents[on_path]] = False
        centroids = np.flatnonzero(is_centroid)
        is_active[centroids] = False
        new_roots = _find_roots(
            np.where(is_active[:-1] & is_active[parents], parents, indices)
        )

        in_centroid_subtree = is_centroid[:-1] | (
            is_active[:-1] & is_centroid[parents[new_roots]]
        )
        totals = np.zeros_like(values)
        removed_weights = np.zeros_like(weights)
        np.add.at(totals, roots[in_centroid_subtree], values[in_centroid_subtree])
        removed_weights[roots[centroids]] = weights[centroids]
        sums[on_path] += totals[roots[on_path]]
        weights[on_path] -= removed_weights[roots[on_path]]
        roots = new_roots
    return sums


def _find_roots(ancestors: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer jumping. A root points to itself."""
    while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
        ancestors = next_ancestors
    return ancestors
