"""Shared helpers for corpus operators: reading tables, keying rows and applying a function to texts.

Document operators read only `doc_id` and `text`, so other columns cannot clash with theirs. Their
results are narrow rows keyed by `doc_id` and `text_hash`. This composite key also distinguishes
documents with a null or duplicate id; rows that match on both are duplicates and share a result.
"""

import math
import os
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tokentide.operators.skew import materialize

# Convert this many texts to Python objects at a time, so a task holds little more than its Arrow batch in memory.
TEXT_BATCH_SIZE = 256

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_fault_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table as the classifier's boolean fault labels: `junk` and `toxic`."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.selectExpr("doc_id", "quality = 0 AS junk", "toxic = 1 AS toxic")


def resolve_tokenizer_path(path: str) -> str:
    """Resolve a relative path against TOKENIZER_DIR, if set. Absolute paths are returned unchanged."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    return null_to_empty(text).cast("binary")


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a document's join `key`. It is a struct, so it matches itself even if the id is null."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove the documents whose keys appear in `rejected`, preserving all columns of `docs`."""
    # Materialize the keys so Spark knows their size and, if they can be broadcast, avoids shuffling the text.
    keys = materialize(_select_keys(rejected).distinct(), "rejected")
    return _key_documents(docs).join(keys, "key", "left_anti").select("row.*")


def keep_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return exactly one row of `docs`, with all its columns, for each document key in `selected`.

    Only unselected and duplicate keys are joined to the texts, which avoids a shuffle when there are few of them.
    """
    selected_keys = _select_keys(selected).selectExpr(
        "key", "0 AS rows", "true AS is_chosen"
    )
    key_counts = selected_keys.union(
        _key_documents(docs).selectExpr("key", "1", "false")
    ).groupBy("key")
    key_counts = key_counts.agg(
        F.sum("rows").alias("rows"), F.max("is_chosen").alias("is_chosen")
    )
    exception_keys = materialize(
        key_counts.where("rows > 1 OR NOT is_chosen"), "exceptions"
    )
    result = _key_documents(docs).join(exception_keys, "key", "left_anti")
    if not (duplicate_keys := exception_keys.where("is_chosen")).isEmpty():
        result = result.union(
            _key_documents(docs)
            .join(duplicate_keys, "key", "left_semi")
            .dropDuplicates(["key"])
        )
    return result.select("row.*")


def _key_documents(docs: DataFrame) -> DataFrame:
    # Cast up front: an implicit cast in the join would hide the partitioning by key and cause another shuffle.
    (key_field,) = docs.select(document_key()).schema.toNullable()
    return docs.select(
        document_key().cast(key_field.dataType), struct("*").alias("row")
    )


def _select_keys(results: DataFrame) -> DataFrame:
    return results.select(struct("doc_id", "text_hash").alias("key"))


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def bounded_sample(
    df: DataFrame, size: int, *columns: str, seed: int = 42
) -> DataFrame:
    """Sample the `size` rows with the lowest seeded hashes, prefiltering to avoid sorting every row."""
    sort_key = deterministic_uniform(seed, *columns)
    prefilter_fraction = (size + 10 * math.sqrt(size) + 10) / max(df.count(), 1)
    return df.where(sort_key < prefilter_fraction).orderBy(sort_key).limit(size)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to `BATCH_BYTES`, unless the session already sets a limit.

    A task holds several off-heap copies of its batch, and Spark's default limit lets a batch grow to 64 MiB.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_texts(
    factory: Callable[[], Callable[[bytes], object]],
    text: Column | str,
    return_type: str,
) -> Column:
    """Apply a function to each full text's UTF-8 bytes, treating null as empty. `factory` creates it once per task."""
    configure_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = factory()
        for batch in batches:
            for start in range(0, len(batch), TEXT_BATCH_SIZE):
                yield pa.array(
                    list(
                        map(function, batch.slice(start, TEXT_BATCH_SIZE).to_pylist())
                    ),
                    arrow_type,
                )

    return map_batches(encode_utf8(text))


class WordCache(dict):
    """A bounded cache where `cache[word]` returns `function(word)`. Only short words are cached."""

    MAX_WORDS = 2**19
    MAX_LENGTH = 48

    def __init__(self, function: Callable[[str], object]):
        super().__init__()
        self._function = function

    def __missing__(self, word: str) -> object:
        result = self._function(word)
        if len(word) <= self.MAX_LENGTH:
            if len(self) == self.MAX_WORDS:
                self.clear()
            self[word] = result
        return result
