"""Replay stored tables through a streaming job in arrival order, for backfills or testing."""

from collections.abc import Callable, Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from tokentide.session import scratch_folder, run_concurrently
from tokentide.sources.files import Folder

# A DataFrame and the name of its arrival timestamp column.
Source = tuple[DataFrame, str]

# Cap the file size so that all cores can read a load in parallel.
ROWS_PER_FILE = 200_000

NO_DATA_BATCHES_ENABLED_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


class FileStreamReplay:
    """Replay tables as file streams, delivering their rows unchanged in incremental loads.

    All sources are split into the same equal-length time intervals, so their streams stay aligned.
    """

    def __init__(self, *sources: Source, loads: int = 3):
        if loads < 1:
            raise ValueError("A replay needs at least one load.")
        spark = sources[0][0].sparkSession
        self._folder = Folder(spark, scratch_folder(spark, "replay"))
        self._loads = loads
        arrival_times_df = reduce(
            DataFrame.union,
            [
                df.select(unix_seconds(arrival_col).alias("at"))
                for df, arrival_col in sources
            ],
        )
        min_ts, max_ts = (
            arrival_times_df.agg(F.min("at"), F.max("at")).fillna(0).first()
        )

        def stage_source(source_index: int, df: DataFrame, arrival_col: str) -> None:
            load_index = floor(
                (unix_seconds(arrival_col) - min_ts) * loads / (max_ts - min_ts + 1)
            )
            writer = df.withColumn("load", load_index).write.option(
                "maxRecordsPerFile", ROWS_PER_FILE
            )
            writer.partitionBy("load").parquet(
                f"{self._folder.path}/waiting-{source_index}"
            )

        run_concurrently(
            spark,
            *[
                partial(stage_source, source_index, *source)
                for source_index, source in enumerate(sources)
            ],
        )
        self.streams = [
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._folder.make(f"delivered-{source_index}"))
            for source_index, (df, _) in enumerate(sources)
        ]
        if not any(self._waiting(0)):
            # Stage an empty file; otherwise no batch would run and no output tables would be created.
            sources[0][0].limit(0).write.parquet(
                f"{self._folder.path}/waiting-0/load=0"
            )

    def _waiting(self, load_index: int) -> list[tuple[str, str]]:
        moves = [
            (f"waiting-{i}/load={load_index}", f"delivered-{i}/load-{load_index}")
            for i in range(len(self.streams))
        ]
        return [move for move in moves if self._folder.has(move[0])]

    def deliveries(self) -> Iterator[int]:
        """Move each staged load into the stream input directories, yielding its index after the move."""
        for load_index in range(self._loads):
            if moves := self._waiting(load_index):
                for staging_path, input_path in moves:
                    self._folder.move(staging_path, input_path)
                yield load_index

    def run(self, job: Callable[..., DataStreamWriter]) -> None:
        """Run `job(*streams)` after each load is delivered, resuming from the previous run's checkpoint.

        Results finalized by one load's watermark are emitted with the next load, so only the last load
        needs a trailing no-data micro-batch.
        """
        for load_index in self.deliveries():
            is_last = not any(map(self._waiting, range(load_index + 1, self._loads)))
            self.streams[0].sparkSession.conf.set(NO_DATA_BATCHES_ENABLED_KEY, is_last)
            run_available_now(job(*self.streams))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
