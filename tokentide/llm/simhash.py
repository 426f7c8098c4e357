"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints within a given Hamming distance share a midpoint that each reaches by flipping at most
half that many bits, rounded up. Each distinct fingerprint therefore emits all variants within that radius,
and near duplicates collide on a variant. Fingerprints are deduplicated first, and only those in a variant's
small Hamming ball can emit it, so collision groups stay bounded regardless of data size.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    from_json,
    isnull,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from tokentide.llm.common import document_key, map_texts
from tokentide.operators.components import connected_components
from tokentide.operators.skew import lookup_join, materialize
from tokentide.session import shuffle_partitions

FINGERPRINT_BITS = 64
SHINGLE_BATCH_SIZE = 2**15


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def simhash(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """Compute a 64-bit SimHash as a long. A bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle; a null text or one without words hashes to zero.
    """
    return map_texts(
        lambda: partial(_fingerprint, shingle_words=shingle_words, seed=seed),
        text,
        "bigint",
    )


def _bit_flip_masks(radius: int) -> Column:
    """Return an array of all masks with at most `radius` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range(radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), num_bits)
    ]
    return from_json(
        lit(str(np.array(masks, np.uint64).view(np.int64).tolist())), "array<bigint>"
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`fingerprint`, `hub`) within `max_distance` bits that transitively connect all such distinct pairs.

    Fingerprints that collide on a variant are linked to the one nearest that variant (the hub), not pairwise.
    The hub is no farther from a pair's true midpoint than the nearer endpoint, so it is within range of both.
    """
    # Repartition explicitly: Spark would size tasks by the small input rather than the exploded variants.
    repartitioned = fingerprints.repartition(
        shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    with_masks = repartitioned.select(
        "fingerprint", explode(_bit_flip_masks((max_distance + 1) // 2)).alias("flips")
    )
    variants = with_masks.selectExpr(
        "fingerprint", "fingerprint ^ flips AS variant"
    ).repartition("variant")
    distance_window = Window.partitionBy("variant").orderBy(
        expr("bit_count(fingerprint ^ variant)"), "fingerprint"
    )
    candidate_edges = variants.select(
        "fingerprint", first("fingerprint").over(distance_window).alias("hub")
    )
    return candidate_edges.filter(
        expr("bit_count(fingerprint ^ hub)").between(1, max_distance)
    ).distinct()


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, seed: int = 42
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` for each row of `docs`.

    Documents whose fingerprints differ in at most `max_distance` bits are linked. Each connected component
    is represented by the document with the smallest id (nulls last), whose id becomes the `component_id`.
    Texts are hashed in full, and null or blank texts are linked like any other. Duplicate rows get the same
    result. Empty input returns no rows; other input columns are ignored.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "Shingles need at least one word, and the distance cannot be negative."
        )
    sort_key = struct(isnull("doc_id").alias("no_id"), document_key()).alias("document")
    doc_fingerprints = materialize(
        docs.select(
            sort_key, simhash("text", shingle_words, seed).alias("fingerprint")
        ),
        "prints",
    )
    nodes = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("document").alias("first")
    )
    components = connected_components(
        find_near_duplicate_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    clustered = nodes.join(components, "fingerprint", "left")
    clustered = materialize(
        clustered.withColumn("component", coalesce("component", "fingerprint")),
        "components",
    )
    representatives = clustered.groupBy("component").agg(F.min("first").alias("first"))
    representative_lookup = lookup_join(
        clustered.drop("first"), representatives, ["component"]
    ).drop("component")
    return lookup_join(doc_fingerprints, representative_lookup, ["fingerprint"]).select(
        "document.key.*",
        "fingerprint",
        col("first.key.doc_id").alias("component_id"),
        (col("document") == col("first")).alias("is_first"),
    )
