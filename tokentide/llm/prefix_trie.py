"""Build a prefix trie of conversation turns to measure the savings from prefix sharing.

Each node has a 128-bit id: the XOR of the hashes of the (depth, turn) pairs in its prefix.
Unlike a hash chain, this can be computed in chunks for very long conversations, and no text is
shuffled. With 10^12 nodes, the probability of any accidental id collision is about 10^-15.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    sha2,
    sort_array,
    unhex,
    xxhash64,
)

from tokentide.llm.centroids import compute_subtree_sums
from tokentide.llm.common import null_to_empty, configure_arrow_batch_size
from tokentide.operators.ordered import with_running_aggregates
from tokentide.operators.skew import lookup_join, materialize

ROOT_NODE_ID = bytes(16)
HASH_LANES = ("high", "low")

# Maximum batch size when concatenating the ids of conversations that end at the same node.
ID_BATCH_SIZE = 4096


class Trie(NamedTuple):
    """A trie's `nodes`, plus `endings`, which maps each `conv_id` to its terminal `node`."""

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    token_count: Column | None = None,
    nodes_per_task: int = 2048,
) -> Trie:
    """Build a trie from `turns` (`conv_id`, `turn`, `role`, `text`), including any `conversations` without turns.

    Each distinct prefix is a `node` with a `depth` and a `parent`; the root is the empty prefix. `n_convs`
    counts the conversations with that prefix, `conv_id` is their minimum id, and `parent_conv_id` is the
    parent's `conv_id`. `n_children` counts direct children, and `tokens` is the `token_count` of the last turn
    (code points by default). Over each subtree, `n_leaves` counts the leaves and `saved_tokens` sums
    (n_convs - 1) * tokens.

    Null roles and texts are treated as empty, and texts are compared in full. Rows are ordered by turn, nulls
    first, then by a digest of role and text. Duplicate rows count as separate turns, and rows with a null
    `conv_id` are dropped. Empty input returns no nodes; other columns are ignored.
    """
    hashed_turns = _hash_turns(
        turns, length(null_to_empty("text")) if token_count is None else token_count
    )
    turn_counts = hashed_turns.selectExpr("conv_id", "1 AS turns")
    if conversations is not None:
        turn_counts = turn_counts.union(
            conversations.filter("conv_id IS NOT NULL").selectExpr("conv_id", "0")
        )
    lengths = materialize(
        turn_counts.groupBy("conv_id").agg(F.sum("turns").alias("length")), "lengths"
    )
    prefixes = materialize(_expand_prefixes(hashed_turns, lengths), "steps")

    # Each node is weighted by its conversation count, so subtree weights can be derived from conversation lengths alone.
    nodes = prefixes.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.max("tokens").alias("tokens"),
        F.sum(col("length") - col("depth") + 1).alias("weight"),
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    nodes = nodes.join(child_counts, "node", "left").fillna(0, "n_children")
    nodes = materialize(nodes.withColumn("top", lit(ROOT_NODE_ID)), "nodes")

    metrics = {
        "n_leaves": expr("bigint(n_children = 0)"),
        "saved_tokens": expr("(n_convs - 1) * tokens"),
    }
    forest = nodes.withColumns({"path": col("conv_id"), **metrics})
    subtree_sums = compute_subtree_sums(
        forest,
        prefixes.withColumnRenamed("conv_id", "path"),
        list(metrics),
        nodes_per_task,
    )
    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    enriched_nodes = lookup_join(nodes, parents, ["parent"], "left").join(
        subtree_sums, "node"
    )
    output_columns = [
        "node",
        "parent",
        "tokens",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *metrics,
    ]
    return Trie(
        enriched_nodes.select(*output_columns),
        prefixes.filter("depth = length").select("conv_id", "node"),
    )


def _hash_turns(turns: DataFrame, token_count: Column) -> DataFrame:
    role = null_to_empty("role")
    digest = unhex(sha2(concat_ws(":", length(role), role, null_to_empty("text")), 256))
    hashed_turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        digest.alias("digest"),
        coalesce(token_count.cast("long"), lit(0)).alias("tokens"),
        monotonically_increasing_id().alias("serial"),
    )
    return materialize(hashed_turns, "turns")


def _expand_prefixes(hashed_turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """Return one row per prefix of each conversation, including the empty prefix at the root."""

    def build_node_id(lanes: Iterable[Column]) -> Column:
        return unhex(concat(*[lpad(F.hex(lane), 16, "0") for lane in lanes]))

    depth_input = hashed_turns.withColumn("depth", lit(1))
    prefixes = with_running_aggregates(
        depth_input, ["conv_id"], ["turn", "digest", "serial"], depth=F.sum
    ).drop("turn", "serial")
    hashes = {lane: xxhash64(lit(lane), "depth", "digest") for lane in HASH_LANES}
    prefixes = with_running_aggregates(
        prefixes.withColumns(hashes),
        ["conv_id"],
        ["depth"],
        **dict.fromkeys(HASH_LANES, bit_xor),
    )
    parent_id = build_node_id(
        col(lane).bitwiseXOR(turn_hash) for lane, turn_hash in hashes.items()
    )
    prefixes = prefixes.select(
        "conv_id",
        "depth",
        "tokens",
        build_node_id(map(col, HASH_LANES)).alias("node"),
        parent_id.alias("parent"),
    )
    roots = lengths.withColumns(
        {"depth": lit(0), "tokens": lit(0), "node": lit(ROOT_NODE_ID)}
    )
    return lookup_join(
        prefixes, lengths, ["conv_id"], sized_by=hashed_turns
    ).unionByName(roots, allowMissingColumns=True)


def build_trie_report(trie: Trie) -> DataFrame:
    """Return each node's statistics and `ends_sha256`, a digest of the conversations that end at that node.

    The digest covers their integer ids, sorted ascending and comma-separated. Hashing is sequential, so the
    ids are concatenated into batches in parallel and the batches are then streamed in order.
    """

    def compute_digest(id_batches: Iterable[tuple[bytes, str]]) -> str:
        digest = hashlib.sha256()
        for index, (_, ids) in enumerate(id_batches):
            digest.update(b"," * (index > 0) + ids.encode())
        return digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values(), strict=True) for batch in batches
        )
        digests = (
            (node, compute_digest(group))
            for node, group in groupby(rows, itemgetter(0))
        )
        for chunk in batched(digests, ID_BATCH_SIZE):
            yield pa.record_batch(
                list(zip(*chunk, strict=True)), ["node", "ends_sha256"]
            )

    configure_arrow_batch_size(trie.nodes.sparkSession)
    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    id_batches = trie.endings.groupBy(
        "node", expr(f"conv_id div {ID_BATCH_SIZE} AS run")
    ).agg(ids.alias("ids"))
    sorted_batches = (
        id_batches.repartition("node")
        .sortWithinPartitions("node", "run")
        .select("node", "ids")
    )
    report = trie.nodes.join(
        sorted_batches.mapInArrow(hash_partition, "node binary, ends_sha256 string"),
        "node",
        "left",
    )
    return report.fillna({"ends_sha256": compute_digest([])}).drop(
        "node", "parent", "tokens"
    )
