"""Preprocess raw documents into token IDs: quality filtering, exact and near deduplication, decontamination, encoding.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///out

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` contains the
`documents`, `labels` and `benchmark` tables. Filter stages return rows of `docs` unchanged, including any extra
columns. Different texts that share a null or duplicate ID are treated separately. Empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from tokentide.llm.bpe import Vocabulary, encode
from tokentide.llm.classifier import train_classifier
from tokentide.llm.common import (
    drop_documents,
    keep_documents,
    read_corpus_table,
    read_fault_labels,
    resolve_tokenizer_path,
)
from tokentide.llm.decontamination import find_contamination
from tokentide.llm.exact_dedup import find_exact_duplicates
from tokentide.llm.quality import score_quality
from tokentide.llm.queries import BPE_RANKS
from tokentide.llm.simhash import find_near_duplicates
from tokentide.session import build_session, scratch_folder, scratch_scope
from tokentide.sources.files import Folder

INPUT_FILE = "_input.json"


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts, and documents flagged as junk or toxic by a classifier trained on the labels in `sf_dir`.

    `source` and `lang` serve as the site's host and path; if both are missing, all documents belong to one site.
    Duplicate rows are either all kept or all dropped.
    """
    classifier = train_classifier(
        read_corpus_table(spark, sf_dir, "documents"), read_fault_labels(spark, sf_dir)
    )
    host, path = (
        col(name) if name in docs.columns else lit("") for name in ("source", "lang")
    )
    return drop_documents(
        docs, score_quality(docs, classifier, host, path).filter("NOT kept")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, treating null as empty.

    Keeps the row with the longest text, breaking ties by smallest ID.
    """
    return keep_documents(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words form a single cluster."""
    return keep_documents(
        docs,
        find_near_duplicates(docs, shingle_words=3, max_distance=2).filter("is_first"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a word 10-gram from a benchmark item, or a shorter item in full. Null texts never match."""
    contamination_df = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return drop_documents(docs, contamination_df.filter("n_hit > 0"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each full text and return `doc_id`, `token_ids` and `n_tokens`. Null or empty texts have no tokens."""
    token_ids = encode("text", Vocabulary.read(resolve_tokenizer_path(BPE_RANKS)))
    return docs.select("doc_id", token_ids.alias("token_ids")).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )


PIPELINE_STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, writing one Parquet table per stage under `output` or a scratch directory.

    Each table is written to a staging path and renamed on completion, so an interrupted run resumes at the first
    incomplete stage.
    """
    output_dir = Folder(spark, output or scratch_folder(spark, "corpus"))
    if not output_dir.names():
        output_dir.write_json(INPUT_FILE, str(sf_dir))
    elif output_dir.read_json(INPUT_FILE) != str(sf_dir):
        raise FileExistsError(
            f"{output_dir.path} holds something other than a run on {sf_dir}."
        )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in PIPELINE_STAGES:
        if not output_dir.has(stage_name):
            staging_dir = f"_{stage_name}-{uuid.uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output_dir.path}/{staging_dir}"
                )
            output_dir.move(staging_dir, stage_name)
        docs = spark.read.parquet(f"{output_dir.path}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="the folder for each stage's table: a new one, or that of a stopped run",
    )
    given = parser.parse_args()
    run(build_session(), given.input, given.output)
