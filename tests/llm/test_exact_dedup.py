import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, prose
from tests.support import assert_same_rows, to_sorted_rows, settings
from tokentide.llm import exact_dedup
from tokentide.llm.exact_dedup import find_exact_duplicates

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *[(doc_id, prose(doc_id % 7, 20) + " " * (doc_id % 3)) for doc_id in range(60)],
    (100, LONG_TEXT + "x"),
    (101, LONG_TEXT.replace(" ", "\n")),
    (102, "a b"),
    (103, "a b"),
    (104, "A b"),
    (None, "ab "),
]


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    return [
        (
            member[-1],
            min(members)[-1],
            len(members),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]


@pytest.mark.parametrize(("partitions", "salts"), [(1, 1), (7, 3), (5, 1024)])
def test_groups_and_canonical_documents_match_reference(spark, partitions, salts):
    result_df = find_exact_duplicates(documents(spark, ROWS, partitions), salts=salts)
    assert_same_rows(result_df.drop("text_hash"), reference_exact_dedup(ROWS))


def test_hash_collisions_do_not_merge_distinct_documents(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "LOCAL_BYTES", 2000)
    result_df = find_exact_duplicates(
        documents(spark, ROWS, 6), digest=lambda content: str(len(content) % 2), salts=2
    )
    assert_same_rows(
        result_df.drop("text_hash", "digest"),
        [row[:-1] for row in reference_exact_dedup(ROWS)],
    )


def test_supports_custom_normalization(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "a b"), (2, "A B"), (3, "ab")]), normalize=bytes.lower
    )
    assert to_sorted_rows(result_df.select("doc_id", "keep_id")) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_skewed_group_is_spread_across_partitions(spark):
    duplicates_df = spark.range(0, 16_000, 1, 16).selectExpr(
        "id AS doc_id", "'same' AS text"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = find_exact_duplicates(duplicates_df).withColumn(
            "task", spark_partition_id()
        )
        partition_counts = (
            result_df.groupBy("task", "keep_id", "group_size").count().collect()
        )
    assert {(row.keep_id, row.group_size) for row in partition_counts} == {(0, 16_000)}
    assert max(row["count"] for row in partition_counts) <= 16_000 / 3


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
