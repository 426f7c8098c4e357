"""Align two tokenizations of the same texts for cross-tokenizer distillation.

Token boundaries shared by A and B split a text into groups. A link connects an A token and a B token
whose byte ranges overlap. Link counts over a corpus show which token ids correspond to each other.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tokentide.llm.common import configure_arrow_batch_size, encode_utf8
from tokentide.llm.token_spans import (
    TokenizerPair,
    TokenSpans,
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
)
from tokentide.operators.skew import lookup_join, materialize

# Output schema for each part of an alignment.
PART_SCHEMAS = {
    "sizes": "n_a bigint, n_b bigint, n_groups bigint, n_links bigint",
    "tokens": "a_ids array<int>, a_ends array<int>, b_ids array<int>, b_ends array<int>",
    "links": "link_a array<int>, link_b array<int>",
    "groups": "groups string",
    "pairs": "pairs array<bigint>, pair_links array<int>",
}

# An id pair is packed into one integer, with the B id in this many low bits.
ID_BITS = 20

# Delimiters that follow an id in `groups`: within a side, after side A, after side B and at the end of a text.
SEPARATORS = (",", "|", ";", "")

# Number of most frequent pairs to broadcast, which takes tens of megabytes.
BROADCAST_PAIRS = 2**19


class Alignment:
    """Token alignment for a batch of texts, with one method per key in `PART_SCHEMAS`."""

    def __init__(
        self,
        a: TokenSpans,
        b: TokenSpans,
        text_offsets: np.ndarray,
        id_names: pa.LargeBinaryArray,
    ):
        self._a = a
        self._b = b
        self._text_offsets = text_offsets
        self._id_names = id_names
        # Each span between consecutive token boundaries lies in one A token and one B token, so it is one link.
        boundary_flags = np.zeros(text_offsets[-1] + 1, np.uint8)
        boundary_flags[a.ends] = 1
        boundary_flags[b.ends] += 2
        link_ends = np.flatnonzero(boundary_flags > 0)
        self._ends_a = boundary_flags[link_ends] != 2
        self._ends_b = boundary_flags[link_ends] != 1
        self._closing_links = np.flatnonzero(self._ends_a & self._ends_b)
        self._first_a, self._first_b, self._first_link = (
            np.searchsorted(ends, text_offsets, side="right")
            for ends in (a.ends, b.ends, link_ends)
        )

    @cached_property
    def _linked(self) -> tuple[np.ndarray, np.ndarray]:
        """Batch-level indices of each link's A token and B token."""
        return (
            lengths_to_offsets(self._ends_a)[:-1],
            lengths_to_offsets(self._ends_b)[:-1],
        )

    def sizes(self) -> list[np.ndarray]:
        group_offsets = np.searchsorted(self._closing_links, self._first_link)
        return [
            np.diff(offsets)
            for offsets in (
                self._first_a,
                self._first_b,
                group_offsets,
                self._first_link,
            )
        ]

    def tokens(self) -> list[pa.Array]:
        return [
            pa.ListArray.from_arrays(offsets, values)
            for (ids, ends), offsets in (
                (self._a, self._first_a),
                (self._b, self._first_b),
            )
            for values in (
                ids,
                ends - np.repeat(self._text_offsets[:-1], np.diff(offsets)),
            )
        ]

    def links(self) -> list[pa.Array]:
        return [
            pa.ListArray.from_arrays(
                self._first_link,
                indices - np.repeat(offsets[:-1], np.diff(self._first_link)),
            )
            for indices, offsets in zip(
                self._linked, (self._first_a, self._first_b), strict=True
            )
        ]

    def groups(self) -> list[pa.Array]:
        a_group_ends, b_group_ends = (
            indices[self._closing_links] + 1 for indices in self._linked
        )
        side_lengths = np.diff(
            np.column_stack([a_group_ends, b_group_ends]), axis=0, prepend=0
        ).ravel()
        is_b = np.repeat(np.tile([False, True], len(a_group_ends)), side_lengths)
        name_indices = np.empty(len(is_b), np.int32)
        name_indices[np.flatnonzero(~is_b)], name_indices[np.flatnonzero(is_b)] = (
            self._a.ids,
            self._b.ids,
        )
        name_indices *= len(SEPARATORS)
        side_ends = np.cumsum(side_lengths) - 1
        text_starts = self._first_a + self._first_b
        for ends in (side_ends, side_ends[1::2], np.unique(text_starts)[1:] - 1):
            name_indices[ends] += 1
        serialized, offsets = flatten_binary_array(self._id_names.take(name_indices))
        return [build_binary_array(serialized, offsets[text_starts])]

    def pairs(self) -> list[pa.Array]:
        a_indices, b_indices = self._linked
        text_keys = np.arange(len(self._first_link)) << 2 * ID_BITS
        pairs = (
            self._a.ids[a_indices].astype(np.int64) << ID_BITS | self._b.ids[b_indices]
        )
        unique_keys, link_counts = np.unique(
            np.repeat(text_keys[:-1], np.diff(self._first_link)) | pairs,
            return_counts=True,
        )
        offsets = np.searchsorted(unique_keys, text_keys)
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (unique_keys & 4**ID_BITS - 1, link_counts)
        ]


def align_tokens(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    parts: Sequence[str] = ("tokens", "links"),
) -> DataFrame:
    """Align each document's full text, prefixed with a space, and return its `doc_id` and the requested `parts`.

    - `sizes`: the counts of A tokens, B tokens, groups and links.
    - `tokens`: each side's token ids and end byte offsets.
    - `links`: the zero-based indices of each link's A token and B token.
    - `groups`: the ids serialized by group, as in `a1,a2|b1;a3|b2,b3`.
    - `pairs`: the distinct pairs of linked ids (see `ID_BITS`) and their link counts.

    Special tokens are treated as plain text. A text has no tokens if it is null, empty or invalid
    UTF-8, or if either side's tokens do not reproduce it byte for byte. Duplicate rows get the same result.
    Empty input returns no rows, and other columns are ignored. No shuffle is required.
    """
    if unknown := set(parts) - set(PART_SCHEMAS):
        raise ValueError(
            f"Unknown parts {sorted(unknown)}; choose among {list(PART_SCHEMAS)}."
        )
    schema = StructType(
        [
            docs.schema["doc_id"],
            *StructType.fromDDL(", ".join(PART_SCHEMAS[part] for part in parts)),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    # Python workers reuse broadcast values across tasks, which preserves the tokenizers' word caches.
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_pair = broadcast_tokenizers.value.loaded
        if tokenizer_pair.n_ids > 2**ID_BITS:
            raise ValueError(f"A vocabulary may have at most {2**ID_BITS} entries.")
        id_names = pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(tokenizer_pair.n_ids)
                for sep in SEPARATORS
            ],
            pa.large_binary(),
        )
        for batch in batches:
            alignment = Alignment(
                *tokenizer_pair.tokenize(batch["text"].cast(pa.large_binary())),
                id_names,
            )
            columns = [
                column for part in parts for column in getattr(alignment, part)()
            ]
            yield pa.record_batch([batch["doc_id"], *columns], schema.names).cast(
                arrow_schema
            )

    configure_arrow_batch_size(docs.sparkSession)
    prefixed_text = when(col("text") != "", concat(lit(" "), try_validate_utf8("text")))
    return docs.select("doc_id", encode_utf8(prefixed_text).alias("text")).mapInArrow(
        align_batches, schema
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Count the rows (`n_docs`) linking each `pair` of `a_id` and `b_id`, and flag each A id's top pair as `is_best`.

    All pairs tied for the highest count are flagged. The number of pairs per A id is bounded by B's vocabulary size.
    """
    counts = (
        aligned.select(explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(count("*").alias("n_docs"))
    )
    unpacked = counts.withColumns(
        {"a_id": shiftright("pair", ID_BITS), "b_id": col("pair") % 2**ID_BITS}
    )
    return unpacked.withColumn(
        "is_best", col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    )


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace the `pairs` part of each `align_tokens` row with link scores based on corpus-wide pair frequency.

    `n_best` counts the links whose pair is the best for its A id, and `count_sum` sums all links' pair counts.
    Duplicate rows count as separate documents. Frequent pairs are resolved with a broadcast join, so
    only the links of the remaining pairs are shuffled.
    """
    docs = materialize(
        aligned.withColumn("row", monotonically_increasing_id()), "aligned"
    )
    counts = materialize(
        count_pairs(docs).select("pair", "n_docs", "is_best"), "pair-counts"
    )
    frequent_pairs = counts.orderBy(desc("n_docs"), "pair").limit(BROADCAST_PAIRS)
    links = docs.select("row", inline(arrays_zip("pairs", "pair_links"))).toDF(
        "row", "pair", "links"
    )
    score_exprs = [
        expr("sum(if(is_best, links, 0)) AS n_best"),
        expr("sum(n_docs * links) AS count_sum"),
    ]

    joined = links.join(broadcast(frequent_pairs), "pair", "left")
    unmatched_cols = [
        when(isnull("n_docs"), col(name)).alias(name) for name in ("pair", "links")
    ]
    partial_scores = materialize(
        joined.groupBy("row", *unmatched_cols).agg(*score_exprs), "link-scores"
    )
    rare_links = lookup_join(
        partial_scores.where("pair IS NOT NULL").select(*links.columns),
        counts,
        ["pair"],
    )
    all_scores = (
        partial_scores.where("pair IS NULL")
        .drop("pair", "links")
        .union(rare_links.groupBy("row").agg(*score_exprs))
    )
    totals = all_scores.groupBy("row").agg(
        *[F.sum(name).alias(name) for name in ("n_best", "count_sum")]
    )
    return (
        docs.join(totals, "row", "left")
        .fillna(0, ["n_best", "count_sum"])
        .drop("row", "pairs", "pair_links")
    )
