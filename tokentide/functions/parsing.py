"""Strict string parsers that return null for malformed input instead of raising.

Spark's built-in casts and parsers are lenient: they accept `2024` as a timestamp, `1f` as a number and
`{} junk` as an object. Each function therefore validates the format before Spark converts the value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    from_csv,
    from_json,
    get,
    lit,
    md5,
    nullif,
    regexp_extract,
    size,
    substring,
    timestamp_micros,
    transform,
    trim,
    unix_micros,
    when,
)

from tokentide.functions.numeric import is_finite

# Accepted formats: ISO 8601 timestamps with seconds, decimal numbers and RFC 4180 fields.
HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
TIMESTAMP_PATTERN = rf"^((?!0000)\d{{4}}-\d\d-\d\d[ T]{HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?)(?:Z|[+-]{HOUR_MINUTE_PATTERN})?\z"
NUMBER_PATTERN = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid date and time, assuming UTC unless it ends with an offset."""
    local_timestamp = concat(
        regexp_extract(text, TIMESTAMP_PATTERN, 1), lit("Z")
    ).try_cast("timestamp")
    has_offset = substring(text, -6, 1).isin("+", "-")
    offset = when(
        has_offset, substring(text, -6, 6).try_cast("interval hour to minute")
    )
    return timestamp_micros(
        unix_micros(local_timestamp)
        - coalesce(offset.cast("long"), lit(0)) * 60_000_000
    )


def parse_price(text: Column) -> Column:
    """Parse a decimal number as a finite double. Adding zero normalizes -0 to 0."""
    number = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & is_finite(number), number + 0.0)


def parse_csv_record(line: Column, fields: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of string `fields`; null if it is malformed or has the wrong field count."""
    schema = ", ".join(f"{name} string" for name in fields)
    is_valid = line.rlike(
        rf"^{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN}){{{len(fields) - 1}}}\z"
    )
    return when(is_valid, from_csv(line, schema, {"escape": '"'}))


def parse_json_object(payload: Column, fields: Sequence[str]) -> Column:
    """Parse the top-level `fields` into a struct of strings; null unless the payload is a single JSON object.

    The payload is parsed as the middle element of a three-element array, so trailing text is an error. It could
    inject brackets to close that array or open another, so the outer elements hold a sentinel it cannot contain: its own hash.
    """
    fields_ddl = ", ".join(f"{name}: string" for name in fields)
    wrapped = format_string(
        '{"items":[{"_seal":"%1$s"},%2$s,{"_seal":"%1$s"}]}', md5(payload), payload
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
    parsed = from_json(
        wrapped,
        f"items array<struct<{fields_ddl}, _seal: string>>, corrupt string",
        options,
    )

    def extract_payload(document: Column) -> Column:
        items = document["items"]
        sentinels_match = (get(items, 0)["_seal"] == md5(payload)) & (
            get(items, 0) == get(items, 2)
        )
        is_valid = document["corrupt"].isNull() & (size(items) == 3) & sentinels_match
        return when(is_valid, get(items, 1).dropFields("_seal"))

    # Bind the document to a lambda variable so it is parsed once, however often it is referenced.
    return transform(array(parsed), extract_payload)[0]
