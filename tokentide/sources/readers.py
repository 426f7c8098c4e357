"""Readers for input tables and directories of export files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tokentide.sources.files import Folder
from tokentide.sources.schemas import TABLE_SCHEMAS, TRADE_SCHEMA

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true", "escape": '"', "timeZone": "UTC"},
    "json": {"timeZone": "UTC"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the file or directory `<name>.parquet`, `.csv` or `.json` in `data_dir`."""
    folder = Folder(spark, data_dir)
    for fmt in FORMAT_OPTIONS:
        if folder.has(f"{name}.{fmt}"):
            return read_transactions(
                spark, f"{folder.path}/{name}.{fmt}", fmt, TABLE_SCHEMAS[name]
            )
    raise FileNotFoundError(f"There is no table {name} in {data_dir}.")


def read_transactions(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: str = TRADE_SCHEMA
) -> DataFrame:
    """Read Parquet, CSV or JSON Lines files with an explicit schema.

    Values that do not match the schema become null. For exports that need strict validation and a
    quarantine, use `read_csv_lines` or `read_json_lines` with the ingestion jobs instead.
    """
    if fmt not in FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown format {fmt!r}; choose one of {sorted(FORMAT_OPTIONS)}."
        )
    return (
        spark.read.schema(schema)
        .options(**FORMAT_OPTIONS[fmt])
        .format(fmt)
        .load(str(path))
    )


def read_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw lines from a directory of CSV files as `file_name` and `line_text`."""
    return spark.read.text(str(input_dir)).select(
        "_metadata.file_name", col("value").alias("line_text")
    )


def read_json_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw lines from a directory of JSON Lines files as `payload` with a unique `message_id`."""
    lines = spark.read.text(str(input_dir))
    return lines.select(
        monotonically_increasing_id().alias("message_id"), col("value").alias("payload")
    )


def read_cutoffs(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the sorted backtest cutoffs. They are unique dates, so the table is small enough to collect."""
    return sorted(
        row.cutoff for row in read_table(spark, data_dir, "backtest_cutoffs").collect()
    )
