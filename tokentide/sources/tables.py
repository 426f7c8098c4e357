"""Output tables stored as plain partitioned Parquet and updated only by partition overwrite."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit, when
from pyspark.sql.types import StructType

from tokentide.session import MEBIBYTE, input_bytes, run_concurrently, small_tasks
from tokentide.sources.files import Folder

# Spark's readers skip names that start with an underscore.
SCHEMA_FILE = "_schema.json"
REWRITE_FILE = "_rewrite.json"

# For tables that consist mostly of IDs and addresses, which Spark's default codec compresses poorly.
HIGH_COMPRESSION_CODEC = "zstd"

# Compaction threshold: SPARE_FILES files per partition, plus one file per BYTES_PER_FILE of data.
SPARE_FILES = 4
BYTES_PER_FILE = 16 * MEBIBYTE


class Table:
    """A Parquet table at `<output>/<name>`, partitioned by a single column.

    Writes overwrite whole partitions and leave the others untouched, which makes jobs idempotent.
    Writing to a directory that contains unrelated data raises an error. A truncated partition
    keeps a zero-row file, so every Parquet reader sees the same table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name: str,
        partition_col: str = "version",
        codec: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, f"{output}/{name}")
        self.divided_by = partition_col
        self.codec = codec

    def exists(self) -> bool:
        """Return whether at least one write has completed."""
        return self.folder.read_json(SCHEMA_FILE) is not None

    def values(self) -> list[str]:
        """List the existing partition values."""
        prefix = f"{self.divided_by}="
        return [
            name.removeprefix(prefix)
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def read(self) -> DataFrame:
        """Read the full table, preserving the written column order. Empty tables are supported."""
        return self._read([self.folder.path])

    def get(self, *partitions: object) -> DataFrame:
        """Read the given partitions without listing the others."""
        return self._read(
            [f"{self.folder.path}/{name}" for name in self._existing(partitions)]
        )

    def is_compact(self, *partitions: object) -> bool:
        """Return whether the file count of the given partitions is within the compaction threshold."""
        rows = self.get(*partitions)
        return (
            len(rows.inputFiles())
            <= SPARE_FILES * len(partitions) + input_bytes(rows) // BYTES_PER_FILE
        )

    def put(self, rows: DataFrame, partition: object = "latest") -> None:
        """Overwrite a single partition with `rows`, even if `rows` is empty. Does not shuffle."""
        self._write(rows.withColumn(self.divided_by, lit(partition)), [partition])

    def replace(
        self, rows: DataFrame, covering: Iterable[object] = (), arranged: bool = False
    ) -> None:
        """Overwrite the partitions present in `rows` and truncate any others listed in `covering`.

        Set `arranged` to skip the rebalance when each partition's rows already span few tasks for their size.
        """
        (self._write if arranged else self._write_balanced)(rows, covering)

    def rebuild(self, rows: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite the entire table with `rows`."""
        self.replace(rows, self.values(), arranged=arranged)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append rows to their partitions in `batch` subpartitions. Adding the same batch again overwrites it."""
        self._write_balanced(rows.withColumn("batch", lit(batch_id)), (), "batch")

    def empty(self, *partitions: object) -> None:
        """Truncate the given partitions."""
        self._empty(self._existing(partitions))

    def rewrite(
        self,
        rows: DataFrame,
        covering: Iterable[object] = (),
        *,
        arranged: bool = False,
        changed: str | None = None,
    ) -> None:
        """Overwrite partitions like `replace`, with rows derived from this same table.

        The rows are staged first because they cannot be recomputed after a partial overwrite.
        `recover` completes an interrupted rewrite. If `changed` names an extra boolean column,
        only partitions containing a flagged row are overwritten, and none are truncated.
        """
        if changed is None:
            self._staged().put(rows)
            manifest = {
                "covering": [str(value) for value in covering],
                "arranged": arranged,
            }
        else:
            observation = Observation()
            changed_partitions = collect_set(
                when(col(changed), col(self.divided_by).cast("string"))
            )
            self._staged().put(
                rows.observe(observation, changed_partitions.alias("values")).drop(
                    changed
                )
            )
            manifest = {
                "covering": [],
                "arranged": arranged,
                "only": sorted(observation.get["values"]),
            }
            if not manifest["only"]:
                return
        self.folder.write_json(REWRITE_FILE, manifest)
        self.recover()

    def recover(self) -> bool:
        """Complete any pending rewrite and return whether the table exists. Call before reading for a new rewrite."""
        if manifest := self.folder.read_json(REWRITE_FILE):
            rows = self._staged().read().drop("stage")
            if "only" in manifest:
                rows = rows.filter(
                    col(self.divided_by).cast("string").isin(manifest["only"])
                )
            self.replace(rows, manifest["covering"], manifest.get("arranged", False))
            self.folder.write_json(REWRITE_FILE, None)
        return self.exists()

    def _staged(self) -> "Table":
        return Table(
            self.spark, f"{self.folder.path}/_staged", "rows", "stage", self.codec
        )

    def _existing(self, partitions: Iterable[object]) -> list[str]:
        """Return the directory names of the given partitions, skipping any that do not exist."""
        return list(
            filter(
                self.folder.has,
                dict.fromkeys(f"{self.divided_by}={value}" for value in partitions),
            )
        )

    def _schema(self) -> StructType:
        if (schema := self.folder.read_json(SCHEMA_FILE)) is None:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}.")
        return StructType.fromJson(schema)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = self._schema()
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        return rows.selectExpr(*[f"`{name}`" for name in schema.names])

    def _write_balanced(
        self, rows: DataFrame, covering: Iterable[object], *subpartition_cols: str
    ) -> None:
        """Rebalance and write, splitting skewed partitions and distributing small ones intact across all cores."""
        with small_tasks(rows.sparkSession):
            self._write(
                rows.hint("rebalance", self.divided_by), covering, *subpartition_cols
            )

    def _write(
        self, rows: DataFrame, covering: Iterable[object], *subpartition_cols: str
    ) -> None:
        self._claim_folder()
        # File names are unique per write, so a partition that still contains an old file received no new rows.
        old_files = {
            name: self.folder.any_file(name) for name in self._existing(covering)
        }
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.divided_by, *subpartition_cols).parquet(
            self.folder.path, compression=self.codec
        )
        schema = rows.schema.toNullable().jsonValue()
        if schema != self.folder.read_json(SCHEMA_FILE):
            self.folder.write_json(SCHEMA_FILE, schema)
        self._empty(
            [name for name, file in old_files.items() if file and self.folder.has(file)]
        )

    def _claim_folder(self) -> None:
        if not self.folder.has(SCHEMA_FILE):
            if any(not name.startswith("_") for name in self.folder.names()):
                raise FileExistsError(
                    f"{self.folder.path} holds other data; choose another output folder."
                )
            self.folder.write_json(SCHEMA_FILE, None)

    def _empty(self, partition_dirs: list[str]) -> None:
        def truncate_partition(name: str) -> None:
            self.get().drop(self.divided_by).write.mode("overwrite").parquet(
                f"{self.folder.path}/{name}"
            )

        run_concurrently(
            self.spark, *[partial(truncate_partition, name) for name in partition_dirs]
        )
