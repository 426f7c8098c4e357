"""Tests for the corpus jobs on the sample tables."""

import hashlib
import html
import re
import zlib

import duckdb
import pyarrow as pa
import pytest

from tests import by_hand
from tests.support import assert_same_rows
from tokentide.cli import main
from tokentide.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["exact_dedup", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        expected = pa.table(conn.sql(statement))
    result_df = query(spark, sample)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_bpe_round_trip_is_lossless(spark, small_sample):
    docs = by_hand.table(small_sample, "documents")
    expected = [
        (doc["doc_id"], hashlib.sha256(doc["text"].encode()).hexdigest())
        for doc in docs
    ]
    assert_same_rows(
        queries.bpe_round_trip(spark, small_sample).select("doc_id", "decoded_sha256"),
        expected,
    )


def test_near_duplicates_include_all_exact_duplicates(spark, small_sample):
    rows_by_id = {
        row.doc_id: row for row in queries.near_dedup(spark, small_sample).collect()
    }
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows_by_id.values()
    )
    components = {
        (doc["text"], rows_by_id[doc["doc_id"]].component_id)
        for doc in by_hand.table(small_sample, "documents")
    }
    assert len(components) == len(dict(components)) < len(rows_by_id)


def test_manifest_is_identical_with_and_without_writing_shards(
    spark, small_sample, output
):
    manifest_df = queries.mixture_shards(spark, small_sample)
    content_by_id = {
        doc["doc_id"]: doc["text"].encode()
        for doc in by_hand.table(small_sample, "documents")
    }
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in content_by_id.items()
    ]
    assert_same_rows(manifest_df.select("doc_id", "size", "text_crc32"), expected)
    assert_same_rows(
        queries.mixture_shards(spark, small_sample, output=output), manifest_df
    )


def test_page_texts_extracts_article_from_each_sample_page(spark, sample):
    def extract_article_text(page_html: str) -> str:
        fragments = re.split(
            "</?(?:h1|p)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", fragment)).split())
                    for fragment in fragments
                ),
            )
        )

    expected = [
        (page["page_id"], extract_article_text(page["html"]))
        for page in by_hand.table(sample, "pages")
    ]
    assert_same_rows(
        queries.page_texts(spark, sample).select("page_id", "text"), expected
    )


@pytest.mark.parametrize(
    "command",
    [
        ["token_counts"],
        ["chat_examples"],
        ["document_quality", "--max-labels", "50"],
        ["url_verdicts", "--rules", "block net/"],
    ],
    ids=lambda command: command[0],
)
def test_jobs_run_from_cli(spark, small_sample, output, command):
    main([*command, "--input", small_sample, "--result", output], [queries])
    assert spark.read.parquet(output).count() > 30
