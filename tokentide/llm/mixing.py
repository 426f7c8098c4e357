"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target gives all its documents the same expected number of copies. Fractional parts are rounded
in pairs: mass is transferred at random until one is 0 or 1, preserving their expectations and size-weighted
total. Each block of documents leaves at most one fraction, and these are merged hierarchically until at most
one remains per source. Unlike independent sampling, this deviates from each target by less than one document.
"""

import random
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tokentide.llm.common import document_key, null_to_empty, deterministic_uniform
from tokentide.operators.ordered import with_running_aggregates
from tokentide.operators.skew import lookup_join, materialize

ROW_BATCH_SIZE = 10_000


class SamplingEntry(NamedTuple):
    """A document in a sampling block. `chance` is the probability that it gets one extra copy."""

    stratum: str
    block: int
    doc_id: object
    text_hash: int
    size: int
    chance: float


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"\S+")).cast("long")


def _stratum_key() -> Column:
    """Encode `source` as a non-null string join key, so that null sources also match."""
    return null_to_empty(concat(lit(":"), col("source").cast("string"))).alias(
        "stratum"
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights` in source order, nulls last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    rank_input = sources.selectExpr(
        "0 AS everything", "source IS NULL AS no_source", "source", "1L AS place"
    )
    ranked = with_running_aggregates(
        rank_input, ["everything"], ["no_source", "source"], place=F.sum
    )
    weight = get(
        lit(list(map(float, weights))), ((col("place") - 1) % len(weights)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def with_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Add a `target` column that allocates a `fraction` of the total `source_size` in proportion to `weight`.

    Targets are capped at `max_copies` times the source size. Any excess is redistributed by weight to
    sources still below their cap.
    """
    cap = col("source_size").cast("double") * max_copies
    weight = col("weight")
    size_per_weight, n_uncapped = 0.0, None
    while True:
        is_uncapped = size_per_weight * weight < cap
        remaining_budget = fraction * F.sum("source_size") - F.sum(
            when(is_uncapped, 0.0).otherwise(cap)
        )
        stats = sources.agg(
            try_divide(remaining_budget, F.sum(when(is_uncapped, weight))),
            count_if(is_uncapped),
        ).first()
        if stats[0] is None or stats[1] == n_uncapped:
            return sources.withColumn("target", least(size_per_weight * weight, cap))
        size_per_weight = max(size_per_weight, stats[0])
        n_uncapped = stats[1]


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 42,
    fan_in: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `source`, `size`, `source_size`, `target` and `copies` for each row of `docs`.

    The mixture is a `fraction` of the total corpus `size` (word count by default), allocated by `weights`
    (`source`, `weight`); see `with_targets`. Blocks hold about `fan_in` entries and depend only on `seed` and
    the documents, so the plan is deterministic regardless of row order, partitioning or task retries.

    Null is treated as a regular source. Sources without a positive weight get no copies, and multiple weights
    for a source are summed. Texts are measured in full; null and blank texts have size 0 and no copies.
    Duplicate rows count as separate documents. Empty input returns no rows; other columns are ignored.
    """
    if fraction < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "A mixture needs a share of 0 or more, at least one copy and blocks of two or more."
        )
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    doc_sizes = docs.select(
        document_key(), "source", _stratum_key(), size.alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.select("key.*", "source", "stratum", "size"), "sizes"
    )
    sources = doc_sizes.groupBy("stratum", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_stratum_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        sources.join(source_weights, "stratum", "left").fillna(0.0, "weight"), "sources"
    )
    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(max_copies)
    )
    sources = with_targets(sources, fraction, max_copies).withColumn("rate", rate)

    entries = lookup_join(
        doc_sizes, sources.select("stratum", "n_docs", "rate"), ["stratum"]
    ).withColumns(
        {
            "block": floor(
                deterministic_uniform(seed, "doc_id", "text_hash") * col("n_docs")
            ),
            "chance": expr("if(size > 0, rate % 1, 0)"),
        }
    )
    rounded = _round_hierarchically(
        entries, sources.agg(F.max("n_docs")).first()[0] or 0, seed, fan_in
    )
    copies = expr("if(size > 0, int(floor(rate) + chance), 0) AS copies")
    plan = lookup_join(rounded, sources, ["stratum"])
    return plan.select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", copies
    )


def _round_hierarchically(
    entries: DataFrame, max_blocks: int, seed: int, fan_in: int
) -> DataFrame:
    """Round every `chance` to 0 or 1, merging blocks `fan_in` at a time. Each source has at most `max_blocks` blocks."""
    is_decided = col("chance").isin(0.0, 1.0)
    entries = entries.select(*SamplingEntry._fields)
    decided = []
    while max_blocks > 1:
        merged = entries.withColumn("block", expr(f"block div {fan_in}"))
        sampled = materialize(
            _sample_blocks(merged, f"{seed}/{len(decided)}"), "pivots"
        )
        decided.append(sampled.where(is_decided))
        entries = sampled.where(~is_decided)
        max_blocks = -(-max_blocks // fan_in)
    final_level = entries.withColumn(
        "chance",
        (deterministic_uniform(seed, "stratum") < col("chance")).cast("double"),
    )
    return reduce(DataFrame.union, decided, final_level)


def _sample_blocks(entries: DataFrame, seed: str) -> DataFrame:
    """Apply `pivotal_sample` to each block. Entries are streamed, so memory use is independent of block size."""
    schema = entries.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            map(SamplingEntry, *batch.to_pydict().values()) for batch in batches
        )
        blocks = groupby(rows, attrgetter("stratum", "block"))
        sampled = chain.from_iterable(
            pivotal_sample(block, random.Random(f"{seed}/{key}"))
            for key, block in blocks
        )
        for chunk in batched(sampled, ROW_BATCH_SIZE):
            yield pa.record_batch(list(zip(*chunk, strict=True)), arrow_schema)

    sort_keys = [
        "stratum",
        "block",
        xxhash64(lit(seed), "doc_id", "text_hash"),
        "size",
        "chance",
    ]
    return (
        entries.repartition("stratum", "block")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(sample_partition, schema)
    )


def pivotal_sample(
    entries: Iterable[SamplingEntry], rng: random.Random
) -> Iterator[SamplingEntry]:
    """Round all but at most one `chance` to 0 or 1, preserving each expectation and the sum of size * chance."""
    undecided: list[SamplingEntry] = []
    for entry in entries:
        outcomes = (
            _pivotal_step(undecided.pop(), entry, rng.random())
            if undecided and 0 < entry.chance < 1
            else [entry]
        )
        for outcome in outcomes:
            if 0 < outcome.chance < 1:
                undecided.append(outcome)
            else:
                yield outcome
    yield from undecided


def _pivotal_step(
    first: SamplingEntry, second: SamplingEntry, draw: float
) -> tuple[SamplingEntry, SamplingEntry]:
    """Transfer the maximum mass in a random direction. The smaller transfer is more likely, to preserve expectations."""

    def get_transfer_limits(
        donor: SamplingEntry, recipient: SamplingEntry
    ) -> tuple[float, float]:
        return donor.chance * donor.size, (1 - recipient.chance) * recipient.size

    forward = min(get_transfer_limits(first, second))
    backward = min(get_transfer_limits(second, first))
    donor, recipient = (
        (first, second) if draw * (forward + backward) < backward else (second, first)
    )
    available, capacity = get_transfer_limits(donor, recipient)
    if available < capacity:
        return donor._replace(chance=0.0), recipient._replace(
            chance=min(recipient.chance + available / recipient.size, 1.0)
        )
    return donor._replace(
        chance=(available - capacity) / donor.size
    ), recipient._replace(chance=1.0)


def repeat_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as planned by `plan_mixture`, keeping its columns and adding a zero-based `copy` index.

    Copy counts of duplicate rows are summed. An existing `copy` column is replaced.
    """
    keyed_plan = plan.where("copies > 0").select(
        struct("doc_id", "text_hash").alias("key"), _stratum_key(), "copies"
    )
    copy_counts = keyed_plan.groupBy("key", "stratum").agg(
        F.sum("copies").alias("copies")
    )
    keyed_docs = docs.select(
        document_key(), _stratum_key(), struct(*docs.drop("copy")).alias("row")
    )
    sampled_docs = keyed_docs.join(copy_counts, ["key", "stratum"]).dropDuplicates(
        ["key", "stratum"]
    )
    return sampled_docs.select(
        "row.*", explode(sequence(lit(0), col("copies") - 1)).alias("copy")
    )
