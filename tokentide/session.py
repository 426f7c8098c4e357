"""Spark session setup, library configuration and scratch directory management."""

import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tokentide.sources.files import TemporaryFolder

MAX_GROUP_ROWS = "spark.tokentide.maxGroupRows"
MIN_TASK_BYTES = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

MEBIBYTE = 2**20
MAX_CONCURRENT_ACTIONS = 8

# These settings do not affect results; they improve performance and make the output easier to read.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs run the same query plans for every day and batch; these settings let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

# Per session: the number of active `small_tasks` contexts and the original config value to restore.
_small_tasks: dict[SparkSession, tuple[int, str | None]] = {}
_small_tasks_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("tokentide").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group for a single task. Larger groups are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of `rows`. Sources of unknown size are treated as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def cpu_bound_task_count(rows: DataFrame) -> int:
    """Return the task count for CPU-bound work: at least one per core, and more for large inputs."""
    spark = rows.sparkSession
    tasks_by_size = min(input_bytes(rows) // (64 * MEBIBYTE), shuffle_partitions(spark))
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the size of `rows`, estimated from its files, is within the broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder below `spark.checkpoint.dir` that lasts until the application or `scratch_scope` ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tokentide-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = TemporaryFolder(spark, checkpoint_dir, prefix)
    if scope := _scratch_scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch directories on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily prevent AQE from coalescing small partitions to fewer than one per core. Contexts may overlap.

    Use this when the cost of opening files matters more than data volume. Large shuffles are unaffected.
    """
    with _small_tasks_lock:
        ref_count, original_value = _small_tasks.get(spark) or (
            0,
            spark.conf.get(MIN_TASK_BYTES, None),
        )
        _small_tasks[spark] = ref_count + 1, original_value
        spark.conf.set(MIN_TASK_BYTES, "1b")
    try:
        yield
    finally:
        with _small_tasks_lock:
            ref_count, original_value = _small_tasks.pop(spark)
            if ref_count > 1:
                _small_tasks[spark] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(MIN_TASK_BYTES)
            else:
                spark.conf.set(MIN_TASK_BYTES, original_value)


def create_small_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so that reading it does not require Python workers."""
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(StructType.fromDDL(schema).names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so blocks are recomputed after executor loss.

    `eager` can be disabled if the first action runs alone and scans all rows, since that populates the cache.
    """
    rows.persist()
    try:
        if eager:
            rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so stragglers do not leave executors idle. Return their results."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
