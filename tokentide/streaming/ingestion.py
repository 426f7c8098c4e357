"""Streaming job that ingests the live JSON feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tokentide.operators.ordered import keep_first
from tokentide.operators.trades import HISTORY_COLUMNS
from tokentide.plans.ingestion import validate_messages
from tokentide.session import run_concurrently
from tokentide.sources.tables import Table
from tokentide.streaming.batches import (
    coalesce_to_state_partitions,
    each_batch,
    enable_rocksdb_state_store,
)

ARRIVAL_ORDER = ["received_at", "message_id"]


def ingest_messages(messages: DataFrame, output: str) -> DataStreamWriter:
    """Append each trade's first valid message to `feed_trades` and rejected messages to `rejected_messages`.

    A trade may be redelivered at any time, so its ID stays in Spark's keyed state indefinitely; the session
    is configured to use the RocksDB state store. The state only identifies new IDs, because Spark's own
    deduplication would pick an arbitrary message per ID within a batch. Stored trades are never read.
    """
    enable_rocksdb_state_store(messages.sparkSession)
    validated_df = validate_messages(messages)
    new_ids_df = (
        validated_df.filter("status = 'valid'")
        .select("tx_id")
        .distinct()
        .withColumn("status", lit("new_id"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        valid_df = batch_df.filter("status = 'valid'").select(
            *HISTORY_COLUMNS, *ARRIVAL_ORDER
        )
        new_trades_df = keep_first(valid_df, ["tx_id"], ARRIVAL_ORDER).join(
            batch_df.filter("status = 'new_id'"), "tx_id", "left_semi"
        )
        rejected_df = batch_df.filter("reason IS NOT NULL").select(
            *ARRIVAL_ORDER, "payload", "reason"
        )
        run_concurrently(
            spark,
            lambda: Table(spark, output, "feed_trades", "batch").put(
                new_trades_df, batch_id
            ),
            lambda: Table(spark, output, "rejected_messages", "batch").put(
                rejected_df, batch_id
            ),
        )

    return each_batch(
        coalesce_to_state_partitions(validated_df).unionByName(
            new_ids_df, allowMissingColumns=True
        ),
        output,
        process_batch,
    )
