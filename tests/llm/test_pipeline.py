"""Tests for the corpus pipeline on sample data with injected low-quality, toxic, duplicate and contaminated documents."""

import pytest

import corpus_pipeline
from tests import by_hand
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.support import assert_same_rows, list_parquet_files, to_sorted_rows, stop_at
from tokentide.llm.bpe import Vocabulary, decode
from tokentide.llm.common import read_corpus_table, resolve_tokenizer_path
from tokentide.llm.queries import BPE_RANKS
from tokentide.sources.files import Folder


def test_each_stage_drops_expected_injected_documents(spark, sample, tmp_path, output):
    text_by_id = {
        doc["doc_id"]: doc["text"] for doc in by_hand.table(sample, "documents")
    }
    clean_texts = [
        text_by_id[row["doc_id"]]
        for row in by_hand.table(sample, "labels")
        if row["quality"] and not row["toxic"]
    ]
    unique_texts = [
        " ".join(" ".join(clean_texts[start : start + 20]).split()[::-1])
        for start in range(0, 100, 20)
    ]
    injected_texts = {
        -1: unique_texts[0].replace(" ", " | "),
        -2: f"{unique_texts[1][:400]} you stupid worthless idiot and pathetic loser",
        -3: unique_texts[2] + "\n",
        -4: unique_texts[2],
        -5: unique_texts[3] + " the end",
        -6: unique_texts[3],
        -7: f"{unique_texts[4]} {by_hand.table(sample, 'benchmark')[0]['text']}",
    }
    docs_df = read_corpus_table(spark, sample, "documents")
    injected_df = documents(spark, list(injected_texts.items())).select(docs_df.columns)
    docs_df.union(injected_df).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_corpus_table(spark, sample, name).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    with stop_at(
        Folder, "move", lambda folder, name, new_name: new_name == "bpe_encoding"
    ):
        corpus_pipeline.run(spark, str(tmp_path), output)
    committed_files = list_parquet_files(output)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), output)
    assert {
        file.partition("/")[0] for file in list_parquet_files(output) ^ committed_files
    } == {"bpe_encoding"}
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, sample, output)
    stage_dfs = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]
    remaining_ids = [
        {
            -doc_id
            for (doc_id,) in to_sorted_rows(df.filter("doc_id < 0").select("doc_id"))
        }
        for df in stage_dfs
    ]
    assert remaining_ids == [{3, 4, 5, 6, 7}, {3, 5, 6, 7}, {3, 6, 7}, {3, 6}, {3, 6}]
    assert all(df.columns == docs_df.columns for df in stage_dfs[:-1])
    decoded_col = decode(
        "token_ids", Vocabulary.read(resolve_tokenizer_path(BPE_RANKS))
    ).cast("string")
    assert_same_rows(
        encoded_df.select("doc_id", decoded_col), stage_dfs[-2].select("doc_id", "text")
    )
    assert set(clean_texts) <= {
        text for (text,) in to_sorted_rows(stage_dfs[0].select("text"))
    }


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.drop_poor_documents, [0, 1, 2, 11]),
        (corpus_pipeline.drop_copies, [0, 1, 6, 11]),
        (corpus_pipeline.drop_near_copies, [0, 1, 6, 11]),
        (corpus_pipeline.drop_benchmark_leaks, []),
    ],
)
def test_filters_leave_retained_edge_case_rows_unchanged(spark, sample, stage, dropped):
    expected_rows = [
        row for i, row in enumerate(EDGE_CASE_DOCUMENTS) if i not in dropped
    ]
    assert_same_rows(
        stage(spark, documents(spark, EDGE_CASE_DOCUMENTS), sample),
        documents(spark, expected_rows),
    )


def test_encodes_all_edge_case_rows(spark, sample):
    encoded_df = corpus_pipeline.encode_documents(
        spark, documents(spark, EDGE_CASE_DOCUMENTS), sample
    )
    assert_same_rows(
        encoded_df.selectExpr("doc_id", "n_tokens > 0"),
        [(row[0], bool(row[1])) for row in EDGE_CASE_DOCUMENTS],
    )


def test_empty_input_returns_no_rows(spark, small_sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, small_sample, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
