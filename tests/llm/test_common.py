import pyarrow as pa
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import get_executed_plan
from tests.support import to_sorted_rows, settings
from tokentide.llm.common import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    bounded_sample,
    drop_documents,
    keep_documents,
    configure_arrow_batch_size,
    read_corpus_table,
    deterministic_uniform,
)
from tokentide.session import create_small_dataframe


def test_document_filters_shuffle_text_at_most_once(spark, small_sample):
    docs = read_corpus_table(spark, small_sample, "documents")
    doc_keys = to_sorted_rows(
        docs.filter("doc_id < 3").select("doc_id", xxhash64("text"))
    )
    keys_df = create_small_dataframe(spark, doc_keys, "doc_id bigint, text_hash bigint")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = keep_documents(docs, keys_df)
        assert get_executed_plan(matched_df).count("Exchange") == 2
    unmatched_df = drop_documents(docs, keys_df)
    assert "Exchange hashpartitioning" not in get_executed_plan(unmatched_df)
    assert (matched_df.count(), unmatched_df.count()) == (3, docs.count() - 3)


def test_bounded_sample_selects_bottom_k_regardless_of_partitioning(spark):
    expected = to_sorted_rows(
        spark.range(5000).orderBy(deterministic_uniform(42, "id")).limit(20)
    )
    assert (
        to_sorted_rows(bounded_sample(spark.range(5000).repartition(7), 20, "id"))
        == expected
    )
    assert bounded_sample(spark.range(5), 20, "id").count() == 5


def test_arrow_batch_limit_keeps_texts_intact_and_respects_session_override(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"bytes": [sum(map(len, batch["text"].to_pylist()))]})
            for batch in batches
        )

    def get_batch_sizes(n_texts: int, length: int) -> list[tuple]:
        configure_arrow_batch_size(spark)
        texts_df = spark.range(n_texts, numPartitions=1).selectExpr(
            f"repeat(string(id), {length}) AS text"
        )
        return to_sorted_rows(texts_df.mapInArrow(measure_batches, "bytes bigint"))

    assert get_batch_sizes(6, BATCH_BYTES // 2) == [(BATCH_BYTES,)] * 3
    assert get_batch_sizes(2, 3 * BATCH_BYTES) == [(3 * BATCH_BYTES,)] * 2
    with settings(spark, {BATCH_BYTES_CONFIG_KEY: "64m"}):
        assert get_batch_sizes(6, BATCH_BYTES // 2) == [(3 * BATCH_BYTES,)]
