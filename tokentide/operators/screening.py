"""Bloom-style pre-filtering to avoid shuffling rows that a join or aggregation cannot affect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, xxhash64

from tokentide.operators.skew import materialize

# Maximum bitmap size in 64-bit words, so it can be broadcast regardless of the number of keys.
SCREEN_WORDS = 2**20


def key_hashes(rows: DataFrame, key: str) -> DataFrame:
    """Return the hash of each row's key, as used by `screen`."""
    return rows.select(xxhash64(key).alias("_hash"))


def duplicate_key_hashes(rows: DataFrame, key: str) -> DataFrame:
    """Return the key hashes that occur more than once."""
    return (
        key_hashes(rows, key).groupBy("_hash").count().filter("count > 1").drop("count")
    )


def screen(
    rows: DataFrame, key: str, target_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches for `target_hashes` and definite non-matches, without shuffling them.

    As in a Bloom filter, each target hash sets one bit. The false positive rate is about 1.5% per million
    hashes, so the possible matches still need an exact check on the keys themselves.
    """
    word_idx = f"pmod(shiftright(_hash, 6), {SCREEN_WORDS})"
    bit_mask = "shiftleft(1L, int(_hash & 63))"
    bitmap = target_hashes.groupBy(expr(word_idx).alias("_word")).agg(
        bit_or(expr(bit_mask)).alias("_bits")
    )
    hashed = rows.withColumn("_hash", xxhash64(key))
    joined = hashed.join(
        broadcast(materialize(bitmap, "screen")), expr(f"{word_idx} = _word"), "left"
    )
    is_set = expr(f"(coalesce(_bits, 0) & {bit_mask}) != 0")
    return joined.filter(is_set).select(*rows.columns), joined.filter(~is_set).select(
        *rows.columns
    )
