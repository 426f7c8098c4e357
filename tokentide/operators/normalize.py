"""Normalize string columns, CSV lines and JSON messages from external sources into typed trade rows.

Invalid rows are not dropped here. The `fault` column holds each row's validation error, or null if it is valid.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, struct, when
from pyspark.sql.types import TimestampType

from tokentide.functions.days import utc_day
from tokentide.functions.parsing import (
    trim_to_null,
    parse_csv_record,
    parse_json_object,
    parse_price,
    parse_timestamp,
)
from tokentide.operators.trades import HISTORY_COLUMNS, first_validation_error
from tokentide.sources.schemas import TRADE_FIELDS


def _evaluate_once(*columns: Column) -> Column:
    """Wrap the columns in a single-row generator so that downstream filters do not repeat the parsing."""
    return inline(array(struct(*columns)))


def normalize_trades(
    raw: DataFrame,
    column_mapping: Mapping[str, str],
    passthrough_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Return `passthrough_cols` followed by the typed trade fields, `day` and `fault`.

    `column_mapping` maps each trade field to its source column, which may hold strings or typed values.
    """
    missing_fields = [
        field for field in TRADE_FIELDS if column_mapping.get(field) not in raw.columns
    ]
    if missing_fields:
        details = ", ".join(
            f"{column_mapping.get(field)!r} for {field}" for field in missing_fields
        )
        raise ValueError(f"The source lacks mapped columns: {details}.")
    source_cols = {field: col(f"`{column_mapping[field]}`") for field in TRADE_FIELDS}
    typed_cols = {
        field: trim_to_null(column.cast("string"))
        for field, column in source_cols.items()
    }
    is_timestamp = raw.schema[column_mapping["ts"]].dataType == TimestampType()
    typed_cols["ts"] = (
        source_cols["ts"] if is_timestamp else parse_timestamp(typed_cols["ts"])
    )
    typed_cols["price"] = parse_price(typed_cols["price"])
    parsed = raw.select(
        *passthrough_cols,
        _evaluate_once(*[column.alias(field) for field, column in typed_cols.items()]),
    )
    validated = parsed.withColumns(
        {"day": utc_day("ts"), "fault": first_validation_error()}
    )
    return validated.select(
        *parsed.columns[: len(passthrough_cols)], *HISTORY_COLUMNS, "fault"
    )


def _normalize_records(df: DataFrame, record: Column, parse_error: str) -> DataFrame:
    """Add the trade fields from a struct of strings, setting `fault` to `parse_error` where the struct is null."""
    parsed = df.select("*", _evaluate_once(record.alias("record")))
    parsed = parsed.select(
        *df.columns, isnull("record").alias("is_unreadable"), "record.*"
    )
    normalized = normalize_trades(
        parsed, {field: field for field in TRADE_FIELDS}, [*df.columns, "is_unreadable"]
    )
    fault = when(col("is_unreadable"), parse_error).otherwise(col("fault"))
    return normalized.withColumn("fault", fault).drop("is_unreadable")


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Add the trade fields parsed from `line_text`, dropping headers and blank lines."""
    header_pattern = ",".join(f'[ "]*{field}[ "]*' for field in TRADE_FIELDS)
    records = lines.filter(~col("line_text").rlike(rf"^(?:\s*|{header_pattern})\z"))
    return _normalize_records(
        records, parse_csv_record(col("line_text"), TRADE_FIELDS), "bad_record"
    )


def parse_json_messages(messages: DataFrame) -> DataFrame:
    """Add the trade fields parsed from `payload`, setting `fault` to 'corrupt' if it is not a complete JSON object."""
    return _normalize_records(
        messages, parse_json_object(col("payload"), TRADE_FIELDS), "corrupt"
    )
