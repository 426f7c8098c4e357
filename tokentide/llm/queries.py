"""Corpus jobs, exposed as functions of `(spark, data_dir)` and as `python -m tokentide.llm` commands.

`data_dir` contains Parquet tables: `documents` (doc_id, text, lang, source), `labels` (doc_id, plus quality
and toxic as 0/1 flags), `benchmark` (item_id, text), `pages` (page_id, url, html) and `conversations`
(conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tokentide.llm.alignment import align_tokens, count_pairs, score_links
from tokentide.llm.bpe import Vocabulary, encode_and_decode
from tokentide.llm.chat import expand_examples
from tokentide.llm.classifier import train_classifier
from tokentide.llm.common import (
    read_corpus_table,
    read_fault_labels,
    resolve_tokenizer_path,
    encode_utf8,
)
from tokentide.llm.decontamination import find_contamination
from tokentide.llm.exact_dedup import find_exact_duplicates
from tokentide.llm.extraction import extract_pages, label_by_markup, train_extractor
from tokentide.llm.mixing import assign_cyclic_weights, plan_mixture, repeat_documents
from tokentide.llm.page_layouts import generate_labelled_pages
from tokentide.llm.prefix_trie import build_trie, build_trie_report
from tokentide.llm.quality import score_quality
from tokentide.llm.sharding import assign_shards, write_shards
from tokentide.llm.simhash import find_near_duplicates
from tokentide.llm.token_counts import Unigrams, count_tokens
from tokentide.llm.token_spans import TokenizerPair
from tokentide.llm.url_filter import Rule, classify_urls

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
UNIGRAM_PIECES = "piece_bpe_32k.model"
ALIGNED_A = "byte_bpe_50k.json"
ALIGNED_B = "piece_bpe_32k.model"

# Default URL rules for the sample pages.
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def _list_digest(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    dedup_results = find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return dedup_results.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def near_dedup(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near duplicates."""
    dedup_results = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return dedup_results.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    *,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Report each document's word overlap with the benchmark, with a count and digest of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        docs, benchmark, window_words, containment=containment
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(
    spark: SparkSession, data_dir: str, *, max_labels: int = 20_000
) -> DataFrame:
    """Score each document's quality from its text and site, using source as the host and language as the path."""
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = train_classifier(docs, read_fault_labels(spark, data_dir), max_labels)
    scored = score_quality(docs, classifier, host="source", path="lang")
    fault_cols = [col("faults")[name].alias(f"p_{name}") for name in ("junk", "toxic")]
    return scored.select(
        "doc_id",
        "kept",
        "quality",
        *fault_cols,
        "host",
        "path",
        "host_quality",
        "path_quality",
    )


def mixture_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 16,
    seed: int = 42,
    output: str | None = None,
) -> DataFrame:
    """Assign documents to shards with equal row counts, stratified by source, and write them to `output` if set.

    Returns the manifest. `law` is always "rows"; `grown_shard` is null because adding a shard moves every boundary.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    integrity_cols = [
        (octet_length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
    ]
    if output is None:
        manifest = assign_shards(
            docs.select("doc_id", "source", *integrity_cols), shards, seed=seed
        )
    else:
        sharded = assign_shards(docs, shards, seed=seed)
        write_shards(sharded, output)
        manifest = (
            spark.read.schema(sharded.schema)
            .parquet(output)
            .select("doc_id", "source", *integrity_cols, "shard", "slot")
        )
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def chat_examples(
    spark: SparkSession, data_dir: str, *, keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per assistant reply, with all preceding turns as context."""
    return expand_examples(
        read_corpus_table(spark, data_dir, "conversations"),
        keep_unanswered=keep_unanswered,
    )


def page_texts(
    spark: SparkSession, data_dir: str, *, labelled: str | None = None
) -> DataFrame:
    """Extract each page's main text.

    The extractor is trained on synthetic common layouts plus the `labelled` Parquet table (page_id, html,
    main_text) if given, or otherwise the pages with explicit article markup. Empty input returns no rows.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    synthetic_pages = generate_labelled_pages(spark)
    labelled_pages = (
        spark.read.parquet(labelled) if labelled else label_by_markup(pages)
    )
    return extract_pages(
        pages,
        train_extractor(
            labelled_pages.select(*synthetic_pages.columns).union(synthetic_pages)
        ),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: tuple[str, ...] = URL_RULES,
    threshold: float = 0.2,
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's trust and distrust scores."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        list(map(Rule.parse, rules)),
        threshold=threshold,
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, pieces: str = UNIGRAM_PIECES
) -> DataFrame:
    """Count each document's tokens using a unigram model built from a SentencePiece file's pieces and scores."""
    n_tokens = count_tokens("text", Unigrams.read(resolve_tokenizer_path(pieces)))
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", n_tokens.alias("n_tokens")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, ranks: str = BPE_RANKS
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    round_trip = encode_and_decode(
        "text", Vocabulary.read(resolve_tokenizer_path(ranks))
    )
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", round_trip.alias("coded"))
        .select(
            "doc_id",
            size("coded.ids").cast("long").alias("n_tokens"),
            _list_digest(col("coded.ids").cast("array<string>")).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many conversations share each prefix of turns, and the savings from prefix sharing."""
    return build_trie_report(
        build_trie(read_corpus_table(spark, data_dir, "conversations"))
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 42,
    output: str | None = None,
) -> DataFrame:
    """Plan per-document copy counts to match the source weights, and write the resampled corpus to `output` if set.

    `weights` are assigned cyclically to the sources in order. The total target is `share` times the corpus word count.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mixture(
        docs, assign_cyclic_weights(docs, weights), share, max_copies, seed=seed
    )
    if output is not None:
        repeat_documents(docs, plan).write.parquet(output)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_alignment(
    spark: SparkSession, data_dir: str, *, a: str = ALIGNED_A, b: str = ALIGNED_B
) -> DataFrame:
    """Align each document's tokens across two tokenizers, and score the alignment links by corpus frequency."""
    tokenizers = TokenizerPair.read(
        resolve_tokenizer_path(a), resolve_tokenizer_path(b)
    )
    aligned = align_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizers,
        ["sizes", "groups", "pairs"],
    )
    with_digest = aligned.withColumn(
        "groups_sha256", expr("if(n_a > 0, sha2(groups, 256), '')")
    ).drop("groups")
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    return score_links(with_digest).select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def token_translations(
    spark: SparkSession, data_dir: str, *, a: str = ALIGNED_A, b: str = ALIGNED_B
) -> DataFrame:
    """Compute the document frequency of overlapping token id pairs across two tokenizers, and flag the best matches."""
    tokenizers = TokenizerPair.read(
        resolve_tokenizer_path(a), resolve_tokenizer_path(b)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_pairs(align_tokens(docs, tokenizers, ["pairs"])).drop("pair")
