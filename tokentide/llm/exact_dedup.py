"""Exact deduplication, aggregated in three stages so that no single task processes a whole duplicate group.

1. Each scan task combines the duplicates that it reads (map-side combine).
2. The local groups are shuffled by digest and salt, which spreads a skewed group over many tasks.
3. Only the best row per salt keeps its text, and these winners are shuffled by digest.

The digest is only a partitioning key: every stage compares the full content, so collisions cause no false merges.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    isnull,
    length,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tokentide.llm.common import (
    document_key,
    null_to_empty,
    configure_arrow_batch_size,
    encode_utf8,
)

# A task flushes its combine buffer at `LOCAL_BYTES`, counting distinct texts plus `MEMBER_BYTES` per group member.
LOCAL_BYTES = 8 * 2**20
MEMBER_BYTES = 512


def without_white_space(text: bytes) -> bytes:
    return text.translate(None, b" \t\n\v\f\r")


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[bytes], bytes] = without_white_space,
    digest: Callable[[bytes], str] = sha256,
    salts: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `keep_id`, `group_size`, `kept` and the content `digest` for each row of `docs`.

    Texts of any length are duplicates if their UTF-8 bytes are identical after `normalize`; null is treated
    as empty. Exactly one row per group is kept, even among identical rows: the one with the most code
    points, then the smallest id, nulls last. Empty input gives no rows; other columns are ignored.
    """
    local_groups = _combine_locally(docs, normalize, digest)
    local_groups = local_groups.withColumn(
        "members", sort_array("members")
    ).withColumns(
        {
            "salt": spark_partition_id() % salts,
            # The serial number breaks ties between identical rows that were read by different tasks.
            "best": struct(
                col("members")[0].alias("member"),
                monotonically_increasing_id().alias("serial"),
            ),
        }
    )
    resolved = _combine_salt_winners(_combine_salted(local_groups))
    return resolved.select(
        "digest", "best", "outcome", posexplode("members").alias("place", "member")
    ).select(
        "member.key.*",
        col("outcome.best.member.key.doc_id").alias("keep_id"),
        col("outcome.size").alias("group_size"),
        ((col("best") == col("outcome.best")) & (col("place") == 0)).alias("kept"),
        "digest",
    )


def _combine_locally(
    docs: DataFrame, normalize: Callable[[bytes], bytes], digest: Callable[[bytes], str]
) -> DataFrame:
    """Return one row per task-local group of equal `content`, with `members` that sort in order of preference."""
    negated_length = (-length(null_to_empty("text"))).alias("shortness")
    member = struct(negated_length, isnull("doc_id").alias("no_id"), document_key())
    rows = docs.select(member.alias("member"), encode_utf8("text").alias("text"))
    schema = StructType.fromDDL("digest string, content binary").add(
        "members", ArrayType(rows.schema[0].dataType)
    )
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(groups: dict[bytes, list]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(map(digest, groups)), list(groups), list(groups.values())],
            arrow_schema,
        )

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, buffered_bytes = defaultdict(list), 0
        for batch in batches:
            for document, text in zip(
                batch["member"].to_pylist(), batch["text"], strict=True
            ):
                content = normalize(text.as_py())
                buffered_bytes += MEMBER_BYTES + (
                    0 if content in groups else len(content)
                )
                groups[content].append(document)
                if buffered_bytes >= LOCAL_BYTES:
                    yield to_record_batch(groups)
                    groups, buffered_bytes = defaultdict(list), 0
        if groups:
            yield to_record_batch(groups)

    configure_arrow_batch_size(docs.sparkSession)
    return rows.mapInArrow(combine, schema)


def _combine_salted(local_groups: DataFrame) -> DataFrame:
    """Number and count the distinct contents per digest and salt, keeping each one's text only on its winning row."""
    content_window = Window.partitionBy("digest", "salt", "content")
    salted = local_groups.repartition("digest", "salt").withColumns(
        {
            "variant": dense_rank().over(
                Window.partitionBy("digest", "salt").orderBy("content")
            ),
            "size": F.sum(size("members")).over(content_window),
            "wins": col("best") == F.min("best").over(content_window),
        }
    )
    return salted.withColumn("content", when(col("wins"), col("content")))


def _combine_salt_winners(salted: DataFrame) -> DataFrame:
    """Aggregate the winners across salts, then propagate each `outcome` to the other rows, which stay salted."""
    content_window = Window.partitionBy(
        "digest", when(~col("wins"), col("salt")), "content"
    )
    outcome = struct(
        F.min("best").over(content_window).alias("best"),
        F.sum("size").over(content_window).alias("size"),
    )
    combined = salted.withColumn("outcome", when(col("wins"), outcome)).drop("content")
    return combined.withColumn(
        "outcome",
        F.max("outcome").over(Window.partitionBy("digest", "salt", "variant")),
    )
