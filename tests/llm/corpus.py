"""Synthetic documents for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tokentide.session import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row words content digest salt fingerprint component_id kept quality host path position shingle "
    "text_hash rank band count part example size faults n_tokens _group _salt _position"
).split()


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with common stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ra te su né vo da pi ber ond".split()

    def generate_word() -> str:
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=3))
        )

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1])[0]
        for _ in range(n_words)
    ).strip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from (doc_id, text[, lang, source]) tuples, adding the conflicting columns."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return with_conflicting_columns(
        create_small_dataframe(spark, full_rows, DOCUMENTS_SCHEMA).repartition(
            n_partitions
        )
    )


LONG_TEXT = prose(0, 60_000)

# Covers null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row.
EDGE_CASE_DOCUMENTS = [
    (-1, None, None, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, LONG_TEXT),
    (-5, "ÀÉ \x00 😀 İ ß "),
    (-6, prose(-6, 40)),
    (-6, prose(-6, 40)),
    (-7, prose(1007, 40)),
    (-7, prose(1008, 40)),
    (None, prose(1009, 40)),
    (None, prose(1010, 40)),
    (None, None),
]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
