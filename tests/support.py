"""Shared test helpers for sample tables, DuckDB queries and approximate row comparison."""

import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tokentide.session import MAX_GROUP_ROWS
from tokentide.sources.schemas import TABLE_SCHEMAS


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1.",
            2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def write_tables(output_dir: Path, **tables: list[tuple] | pa.Table) -> str:
    """Write all input tables to `output_dir` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        schema, rows = pq.read_schema(
            f"{get_sample_dir('sf0.001')}/{name}.parquet"
        ), tables.get(name, [])
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            )
        pq.write_table(rows.cast(schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def copy_with_overrides(data_dir: str, output_dir: Path, **overrides: str) -> str:
    """Copy the input tables, replacing each table named in `overrides` with the result of its SQL query."""
    return write_tables(
        output_dir,
        **{
            name: run_sql(data_dir, overrides.get(name, f"FROM {name}"))
            for name in TABLE_SCHEMAS
        },
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def force_large_group_path(spark: SparkSession, rows: int = 3):
    """Treat groups larger than `rows` as too large for one task, and disable auto-broadcast and partition coalescing."""
    conf = {
        MAX_GROUP_ROWS: str(rows),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(spark, conf)


def to_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return rows as sorted tuples. Float and list columns are compared last so rounding does not change the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = (
        list(zip(*(column.to_pylist() for column in result.columns)))
        if isinstance(result, pa.Table)
        else result
    )
    is_inexact = [
        any(isinstance(value, float | list) for value in column)
        for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_inexact)), key=is_inexact.__getitem__)
    return sorted(
        map(tuple, rows),
        key=lambda row: [(row[i] is not None, row[i]) for i in column_order],
    )


def is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def stop_at(owner: type, method: str, condition: Callable[..., bool]) -> Iterator[None]:
    """Inject a failure just before a call to `method` that satisfies `condition`, and assert that the block raises it."""
    original_method = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if condition(*args, **kwargs):
            raise RuntimeError("stopped by the test")
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


@contextmanager
def noted_actions(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame collected, counted or written within the block."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df_or_writer, *args, **kwargs):
            df = (
                df_or_writer
                if isinstance(df_or_writer, DataFrame)
                else df_or_writer._df
            )
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df_or_writer, *args, **kwargs)

        return wrapper

    actions = {
        "collect": dataframe_cls,
        "count": dataframe_cls,
        "toArrow": dataframe_cls,
        "parquet": DataFrameWriter,
        "save": DataFrameWriter,
    }
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        for name, owner in actions.items():
            patch.setattr(owner, name, with_plan_capture(getattr(owner, name)))
        yield plans


def list_parquet_files(root_dir: str) -> set[str]:
    """Recursively list Parquet files under `root_dir`, excluding staged files. File names are unique to each write."""
    return {
        str(file.relative_to(root_dir))
        for file in Path(root_dir).rglob("*.parquet")
        if "_staged" not in file.parts
    }
