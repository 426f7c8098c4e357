"""Fuzz tests comparing the strict parsers with Python's standard library on randomly mutated strings."""

import csv
import json
import math
import random
import re
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

from tests.awkward import (
    INVALID_PRICES,
    INVALID_TIMESTAMPS,
    VALID_PRICES,
    VALID_TIMESTAMPS,
)
from tokentide.functions.parsing import (
    parse_csv_record,
    parse_json_object,
    parse_price,
    parse_timestamp,
)


def fuzz_texts(
    texts: list[str | None], alphabet: str, n_variants: int = 3000
) -> list[str]:
    """Return the non-null inputs plus variants with up to two characters inserted, replaced or removed."""
    rng = random.Random(3)
    originals = [text for text in texts if text is not None]
    variants = set(originals)
    for text in rng.choices(originals, k=n_variants):
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        variants.add(text)
    return sorted(variants)


def assert_parses_like(spark, texts: list[str], parser, reference_parser) -> None:
    rows = (
        spark.createDataFrame(pa.table({"text": texts}))
        .select("text", parser(col("text")))
        .collect()
    )
    assert [
        (text, parsed) for text, parsed in rows if parsed != reference_parser(text)
    ] == []
    assert {parsed is None for _, parsed in rows} == {True, False}


def test_parse_timestamp_matches_reference(spark):
    def reference_parse_epoch_micros(text: str) -> int | None:
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?",
            text,
            re.ASCII,
        ):
            return None
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return None
        since_epoch = timestamp.replace(
            tzinfo=timestamp.tzinfo or UTC
        ) - datetime.fromtimestamp(0, UTC)
        return since_epoch // timedelta(microseconds=1)

    edge_cases = [
        "2024-03-10 02:30:00",
        "1582-10-10T00:00:00+23:59",
        "1969-12-31 23:59:59.5",
        "0000-01-01 00:00:00",
    ]
    texts = fuzz_texts(
        [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, *edge_cases], "0123456789:-+ TZ.\n٣"
    )
    assert_parses_like(
        spark,
        texts,
        lambda text: unix_micros(parse_timestamp(text)),
        reference_parse_epoch_micros,
    )


def test_parse_price_matches_reference(spark):
    def reference_parse_price(text: str) -> float | None:
        try:
            return (
                float(text)
                if set(text) <= set("0123456789+-.eE") and math.isfinite(float(text))
                else None
            )
        except ValueError:
            return None

    assert_parses_like(
        spark,
        fuzz_texts([*VALID_PRICES, *INVALID_PRICES, "9" * 400], "09.eE+-_dD \n٣"),
        parse_price,
        reference_parse_price,
    )


def test_parse_csv_record_matches_reference(spark):
    def reference_parse_csv(line: str) -> tuple | None:
        if not re.fullmatch(",".join([r'("([^"]|"")*"|[^,"]*)'] * 3), line):
            return None
        return tuple(next(csv.reader([line], strict=True)))

    def parse_and_fill_null_fields(line):
        record = parse_csv_record(line, ["a", "b", "c"])
        return when(
            record.isNotNull(),
            struct(*[coalesce(record[name], lit("")) for name in "abc"]),
        )

    lines = [
        "a,b,c",
        '"a","b ""x"", y","c"',
        ",,",
        '"",""""," "',
        "#a,\\,ñ",
        f'"{"x" * 50_000}",b,c',
    ]
    assert_parses_like(
        spark,
        fuzz_texts(lines[:-1], 'x", \\\t') + lines[-1:],
        parse_and_fill_null_fields,
        reference_parse_csv,
    )


def test_parse_json_object_matches_reference(spark):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def reference_parse_json(payload: str) -> tuple | None:
        try:
            document = json.loads(payload, parse_constant=reject_constant)
        except ValueError:
            return None
        return (document.get("id"),) if isinstance(document, dict) else None

    payloads = [
        '{"id":"a\\u00f1\\"","n":1.5}',
        ' { "meta": {"id": [1, {}]}, "id": null } ',
        "{}",
        "[{}]",
        '{"n":NaN}',
    ]
    payloads += [
        '{"id":"a"},{"id":"b"}',
        '{"id":"a"},null',
        '{"id":"a"}]}',
        "{},{}]}",
        '{"ID":"a"}',
        "null",
    ]
    payloads += [
        '{"id":"a"},null]} junk',
        '{},{"_seal":"0"}]} junk',
        '{}],"items":[{"_seal":"0"},{"id":"a"}',
    ]
    texts = fuzz_texts(payloads, "{}[]\",:'0 x\\")
    assert_parses_like(
        spark,
        texts,
        lambda payload: parse_json_object(payload, ["id"]),
        reference_parse_json,
    )
