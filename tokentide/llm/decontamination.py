"""Benchmark contamination detection using a prefix-filtered set join (Xiao et al., 2008), in pure Spark SQL.

Each window of a benchmark item is a set of shingles with their offsets. A document span that contains
enough of them must match at least one in any large enough subset, so only the window's prefix is joined:
its shingles that are rarest in the corpus. Very common phrases therefore generate no candidates.
Length and position filters then prune the candidates, and the rest are verified by comparing words.

The corpus is scanned twice, to count and to probe. Its text is never shuffled, except for the words around
a prefix shingle. A benchmark with too many shingles for one broadcast Bloom filter is processed in
blocks, and the corpus is then scanned for each block.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tokentide.llm.common import ascii_lower, document_key, null_to_empty
from tokentide.operators.skew import lookup_join, materialize

# Words are delimited by any ASCII character other than a digit or a lowercase letter.
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A Bloom filter stored as a table: each shingle sets three bits in one of 2**20 rows, regardless of benchmark size.
FILTER_ROW = f"shingle & {2**20 - 1}"
FILTER_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))" for shift in (32, 40, 48)
)

# A filter with this many shingles has a false positive rate below 1%.
FILTER_SHINGLES = 2**22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_words`, `n_hit`, `spans` and `item_ids` for each row of `docs`.

    A window is `window_words` consecutive words of a `benchmark` item (`item_id`, `text`), or the whole
    item if shorter. It matches a document span of equal length that has at least the `containment` fraction
    of its shingles at the same offsets (by default, an exact match). `spans` are the merged ranges of matched
    words (0-based, end-exclusive), `n_hit` is their total length and `item_ids` lists the matched items, sorted.

    Texts are searched in full; a null or empty text has no words. Duplicate item ids are listed once and null
    ids are omitted, though their words still match. Duplicate rows get the same result. Empty `docs` gives
    no rows and an empty `benchmark` gives no matches; other columns are ignored.
    """
    if not (window_words >= 1 and shingle_words >= 1 and 0 < containment <= 1):
        raise ValueError(
            "Windows and shingles need at least one word, and containment must lie in (0, 1]."
        )
    item_windows = materialize(_build_item_windows(benchmark, window_words), "windows")
    windows = (
        item_windows.select("words")
        .distinct()
        .withColumn("width", least(size("words"), lit(shingle_words)))
    )
    widths = sorted(
        width for (width,) in windows.select("width").distinct().collect()
    ) or [shingle_words]
    texts = docs.select(document_key(), _split_words("text").alias("words"))
    corpus = _build_shingles(texts.withColumn("width", explode(lit(widths))), widths)
    prefixes = materialize(
        _select_prefix_shingles(
            _build_shingles(windows, widths).filter("is_whole"), corpus, containment
        ),
        "prefixes",
    )
    probes = _build_probes(corpus, prefixes, window_words, widths)
    matches = materialize(
        _occurrences(probes.filter("context IS NOT NULL"), prefixes), "occurrences"
    )

    matched_items = lookup_join(
        matches.select("key", "words").distinct(),
        item_windows,
        ["words"],
        sized_by=matches,
    )
    item_ids = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    results = (
        probes.filter("opens")
        .select("key", "n_words")
        .join(_merge_spans(matches).join(item_ids, "key"), "key", "left")
    )
    array_cols = [coalesce(name, array()).alias(name) for name in ("spans", "item_ids")]
    return results.select(
        "key.*",
        col("n_words").cast("long"),
        zeroifnull("n_hit").alias("n_hit"),
        *array_cols,
    )


def _split_words(text: str) -> Column:
    return F.filter(
        split(ascii_lower(null_to_empty(text)), WORD_GAP), lambda word: word != ""
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _split_words("text").alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    exploded = items.withColumn("start", explode(starts))
    return exploded.select(
        "item_id", F.slice("words", col("start"), window_words).alias("words")
    ).distinct()


def _build_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Emit a row per `position` in `words`, hashing the `width` words that start there. An empty array gets one row."""
    exploded = texts.withColumn(
        "position", explode(expr("sequence(0, greatest(size(words) - 1, 0))"))
    )
    words = [
        expr(f"if(width > {offset}, get(words, position + {offset}), NULL)")
        for offset in range(max(widths))
    ]
    return exploded.withColumns(
        {
            "shingle": xxhash64(*words),
            "is_whole": expr("position + width <= size(words)"),
        }
    )


def _prefilter_shingles(
    corpus: DataFrame, targets: DataFrame, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Flag corpus shingles as `may_match` using a Bloom filter of `targets`, then apply `reducer` and materialize.

    Shingles are hash-partitioned into enough blocks to keep each filter sparse. Blocks run sequentially,
    so neither the broadcast size nor the false positive rate grows with the benchmark.
    """
    n_blocks = (
        1 + targets.agg(approx_count_distinct("shingle")).first()[0] // FILTER_SHINGLES
    )
    may_match = expr(f"bits IS NOT NULL AND is_whole AND (({FILTER_BITS}) & ~bits) = 0")

    def prefilter_block(block: int) -> DataFrame:
        in_block = (
            pmod(shiftright("shingle", 20), lit(n_blocks)) == block
            if n_blocks > 1
            else lit(True)
        )
        build_side, probe_side = (
            df.filter(in_block).withColumn("row", expr(FILTER_ROW))
            for df in (targets, corpus)
        )
        bloom_filter = build_side.groupBy("row").agg(
            bit_or(expr(FILTER_BITS)).alias("bits")
        )
        flagged = probe_side.join(broadcast(bloom_filter), "row", "left").withColumn(
            "may_match", may_match
        )
        return materialize(reducer(flagged), "screened")

    return reduce(DataFrame.union, map(prefilter_block, range(n_blocks)))


def _select_prefix_shingles(
    tokens: DataFrame, corpus: DataFrame, containment: float
) -> DataFrame:
    """Select each window's rarest shingles, taking one more than a match is allowed to miss."""
    counts = _prefilter_shingles(
        corpus,
        tokens,
        lambda flagged: flagged.filter("may_match").groupBy("shingle").count(),
    )
    rarest_first = Window.partitionBy("words").orderBy(
        asc_nulls_first("count"), "shingle", "position"
    )
    n_shingles = size("words") - col("width") + 1
    min_overlap = ceil(F.round(n_shingles * containment, 9))
    return (
        tokens.join(counts, "shingle", "left")
        .withColumn("rarity", row_number().over(rarest_first))
        .filter((col("rarity") <= n_shingles - min_overlap + 1) & isnotnull("count"))
        .select(
            "shingle",
            "words",
            "width",
            col("position").alias("offset"),
            min_overlap.alias("required"),
        )
    )


def _build_probes(
    corpus: DataFrame, prefixes: DataFrame, window_words: int, widths: Sequence[int]
) -> DataFrame:
    """Return candidate prefix shingles with their `context` words, plus each document's first row (`opens`)."""
    shingles = corpus.withColumns(
        {
            "opens": (col("position") == 0) & (col("width") == widths[0]),
            "context_start": greatest(col("position") - window_words + 1, lit(0)),
        }
    )
    context = when(
        col("may_match"),
        F.slice("words", col("context_start") + 1, 2 * window_words - 1),
    )

    def with_context(flagged: DataFrame) -> DataFrame:
        probes = flagged.filter("may_match OR opens").withColumns(
            {"n_words": size("words"), "context": context}
        )
        return probes.select(
            "key", "n_words", "opens", "shingle", "position", "context_start", "context"
        )

    return _prefilter_shingles(shingles, prefixes, with_context)


def _occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the document key and word range of each verified window match."""
    candidates = lookup_join(probes, prefixes, ["shingle"]).withColumns(
        {
            "start": expr("position - offset"),
            "end": expr("position - offset + size(words)"),
        }
    )
    is_long_enough = expr("n_words >= size(words)")
    is_in_bounds = expr("start >= 0 AND end <= n_words")
    overlap = expr(
        """size(filter(sequence(1, size(words) - width + 1),
        place -> slice(words, place, width) = slice(context, start - context_start + place, width)))"""
    )
    is_match = when(is_long_enough & is_in_bounds, overlap >= col("required"))
    return candidates.filter(is_match).select("key", "words", "start", "end")


def _merge_spans(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = matches.drop("words").withColumn(
        "after_gap", col("start") > previous_max_end
    )
    with_span_ids = gaps.withColumn("span", count_if("after_gap").over(doc_window))
    spans = with_span_ids.groupBy("key", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("key").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )
