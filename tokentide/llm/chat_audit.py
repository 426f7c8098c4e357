"""Parse chat examples to verify that formatting is lossless and that loss masks cover exactly the replies."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, length, substr, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tokentide.llm.chat import ChatTemplate
from tokentide.llm.common import TEXT_BATCH_SIZE

AUDIT_METRICS_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation audit metrics for `expand_examples` output, using only its text and loss spans.

    `n_turns` and `turns_sha256` (over role, newline, text, newline per turn) describe the last example.
    `loss_chars` and `loss_sha256` cover all loss spans in order, and `formatted_chars` covers all examples.
    Hashes are updated incrementally, so a conversation's examples need not be held in memory at once.
    """
    loss_text = substr(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    turns = when(
        col("example") == col("n_examples") - 1, template.parse("text")
    ).otherwise(array())
    parsed_examples = examples.select(
        "conv_id",
        "example",
        turns.alias("turns"),
        template.unescape(loss_text).alias("trained"),
        length("text").alias("chars"),
    )
    schema = StructType(
        [examples.schema["conv_id"], *StructType.fromDDL(AUDIT_METRICS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        audits = (
            (conv_id, *_compute_audit_metrics(conv_rows))
            for conv_id, conv_rows in groupby(rows, itemgetter("conv_id"))
        )
        for audit_batch in batched(audits, TEXT_BATCH_SIZE):
            yield pa.record_batch(list(zip(*audit_batch, strict=True)), arrow_schema)

    sorted_examples = parsed_examples.repartition("conv_id").sortWithinPartitions(
        "conv_id", "example"
    )
    return sorted_examples.mapInArrow(audit_partition, schema)


def _compute_audit_metrics(rows: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for row in rows:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in row["turns"]
            ).encode()
        )
        loss_hash.update(row["trained"].encode())
        n_turns += len(row["turns"])
        loss_chars += len(row["trained"])
        formatted_chars += row["chars"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
