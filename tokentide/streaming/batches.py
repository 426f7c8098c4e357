"""Shared streaming utilities: the micro-batch writer and tables that persist state between batches."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tokentide.functions.days import MIN_DATE, day_start, utc_day
from tokentide.session import MEBIBYTE, cached, scratch_scope, shuffle_partitions
from tokentide.sources.files import Folder
from tokentide.sources.tables import Table

ROCKSDB_STATE_STORE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload only each batch's changes when checkpointing.
    "rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would require a read before every write.
    "rocksdb.trackTotalNumberOfRows": "false",
}

# Every state partition writes files in every batch, regardless of its size.
BYTES_PER_STATE_PARTITION = 2 * MEBIBYTE

ADAPTIVE_ENABLED_KEY = "spark.sql.adaptive.enabled"

FINISHED_FILE = "finished.json"


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Configure the session's streaming queries to store keyed state in RocksDB rather than on the heap."""
    for name, value in ROCKSDB_STATE_STORE_SETTINGS.items():
        spark.conf.set(f"spark.sql.streaming.stateStore.{name}", value)


def estimate_state_partitions(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the number of state partitions for a stream over `size_bytes` of input files.

    Each task reports a metric for every state partition, so metrics overhead is quadratic in the partition
    count. Beyond one partition per core, the count therefore scales with the square root of the input size.
    """
    partitions_by_size = 1 + math.ceil(size_bytes / BYTES_PER_STATE_PARTITION)
    return min(
        partitions_by_size,
        max(spark.sparkContext.defaultParallelism, math.isqrt(partitions_by_size)),
        shuffle_partitions(spark),
    )


def coalesce_to_state_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce `rows` to at most the state partition count before a union with a stateful operator's output.

    These tasks also report metrics for every state partition, so their number must not scale with the file count.
    """
    return rows.coalesce(shuffle_partitions(rows.sparkSession))


def get_progress_folder(spark: SparkSession, output: str) -> Folder:
    return Folder(spark, f"{output}/progress")


def read_last_finished_batch(spark: SparkSession, output: str) -> int | None:
    return get_progress_folder(spark, output).read_json(FINISHED_FILE)


@contextmanager
def _adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable adaptive query execution (AQE), which Spark disables for stateful streaming queries.

    Processing an emitted micro-batch is stateless. Without AQE, skewed joins would not be split, and
    every task would write a separate file to each table partition.
    """
    original_value = spark.conf.get(ADAPTIVE_ENABLED_KEY)
    spark.conf.set(ADAPTIVE_ENABLED_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(ADAPTIVE_ENABLED_KEY, original_value)


def each_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], object],
    *,
    cache: bool = True,
    eager: bool = True,
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each micro-batch and its ID, checkpointing under `output`.

    After a restart, Spark replays the unfinished batch with the same ID. Append jobs therefore
    partition by batch ID, so a replay overwrites the earlier attempt. Each batch is read once, and
    its scratch directories and obsolete state partitions are cleaned up on completion.
    Disable `eager` if `process_batch` starts with a single full scan, and disable `cache` if that is its
    only scan. Stateful streams benefit from fewer scans: on each one, even from the cache, every task
    reports all state store metrics to the driver.
    """

    def run_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        # An already processed batch must still be consumed, or Spark will not update its state store.
        is_processed = read_last_finished_batch(spark, output) == number
        cache_context = (
            cached(batch, eager or is_processed)
            if cache or is_processed
            else nullcontext()
        )
        with scratch_scope(), cache_context, _adaptive_execution(spark):
            if not is_processed:
                process_batch(batch, number)
                get_progress_folder(spark, output).write_json(FINISHED_FILE, number)
        IncrementalStateTable.empty_freed_parts(spark, output, number)

    return stream.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", f"{output}/checkpoint"
    )


class IncrementalStateTable:
    """State saved by earlier micro-batches: table partitions (`parts`, oldest first) and their metadata (`note`).

    Each batch adds one partition and may compact the most recent ones into it. Replays are safe because a batch
    never overwrites a partition its predecessor left active, and even and odd batches use separate manifests.
    """

    def __init__(self, spark: SparkSession, output: str, name: str, number: int):
        self._name, self._number = name, number
        self._table = Table(spark, output, name, "part")
        self._progress = get_progress_folder(spark, output)
        previous_manifest = (
            self._progress.read_json(f"{(number - 1) % 2}.json")
            if number
            else {"parts": [], "note": None}
        )
        self.parts = previous_manifest["parts"]
        self.note = previous_manifest["note"]

    def together_with(
        self, new_rows: DataFrame, skipping: int = 0, up_to: int | None = None
    ) -> DataFrame:
        """Union `new_rows` with the stored partitions in `parts[skipping:up_to]`."""
        parts = self.parts[skipping:up_to]
        return (
            new_rows.unionByName(self._table.get(*parts).drop("part"))
            if parts
            else new_rows
        )

    def hand_on(self, rows: DataFrame, n_retained: int, metadata: object) -> None:
        """Save the next batch's state: `rows` as a new partition, plus the oldest `n_retained` partitions."""
        new_part = next(part_id for part_id in count() if part_id not in self.parts)
        self._table.put(rows, new_part)
        manifest = {
            "table": self._name,
            "parts": [*self.parts[:n_retained], new_part],
            "freed": self.parts[n_retained:],
        }
        self._progress.write_json(
            f"{self._number % 2}.json", {**manifest, "note": metadata}
        )

    @staticmethod
    def empty_freed_parts(
        spark: SparkSession, output: str, finished_batch_id: int
    ) -> None:
        if manifest := get_progress_folder(spark, output).read_json(
            f"{finished_batch_id % 2}.json"
        ):
            Table(spark, output, manifest["table"], "part").empty(*manifest["freed"])


class OpenTradesStore(IncrementalStateTable):
    """The `open_trades` state table, which buffers trades for days that have not closed yet.

    A day closes when a trade is published after its end. Most batches only append their trades.
    A batch that closes days compacts the remaining trades into one partition and marks all others obsolete.
    """

    def __init__(self, trades: DataFrame, number: int, output: str):
        super().__init__(trades.sparkSession, output, "open_trades", number)
        self.open_before = date.fromisoformat(self.note) if self.note else MIN_DATE
        (open_day,) = trades.agg(utc_day("max(indexed_at)")).first()
        self.open_from = max(self.open_before, open_day or MIN_DATE)

    @property
    def closes_days(self) -> bool:
        """Whether this batch closes any days, i.e. the range [`open_before`, `open_from`) is non-empty."""
        return self.open_from > self.open_before

    def hold(self, new_trades: DataFrame) -> None:
        """Save the trades of open days for the next batch and evict the rest."""
        n_retained = 0 if self.closes_days else len(self.parts)
        open_trades = self.together_with(new_trades, n_retained).filter(
            col("ts") >= day_start(self.open_from)
        )
        self.hand_on(open_trades, n_retained, str(self.open_from))
