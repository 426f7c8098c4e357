"""Byte-level BPE encoding and decoding with a two-tier lookup, in one pass and without a shuffle.

A minimal perfect hash resolves pre-tokens that exactly match a vocabulary entry. The rest are
merged pairwise using a heap over a linked list of their bytes, which takes O(n log n) even for
long pre-tokens. The caller loads the vocabulary once, and it is serialized with the tasks.
"""

import re
from array import array
from base64 import b64decode
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from tokentide.llm.common import WordCache, map_texts
from tokentide.llm.perfect_hash import PerfectHash

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. tiktoken treats them as ordinary symbols.
POST_UNICODE_16_CHARS = (
    r"՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝꟢꟱"
    r"꭬-꭭\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE"
    r"\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F"
    r"\U00012550-\U00012686\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96"
    r"\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED"
    r"\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)

# A single wide range rejects most characters before the long character class is checked.
POST_UNICODE_16_PATTERN = re.compile(rf"[՘-\U0010FFFF](?<=[{POST_UNICODE_16_CHARS}])")

NO_TOKEN = -1


def pre_tokenize(text: bytes, pattern: str) -> list[str]:
    """Return the matches of `pattern` under Unicode 16 rules. Invalid UTF-8 bytes are preserved as symbols."""
    decoded_text = text.decode(errors="surrogateescape")
    masked, n_masked = POST_UNICODE_16_PATTERN.subn(
        "\N{REPLACEMENT CHARACTER}", decoded_text
    )
    if not n_masked:
        # Releasing the GIL for every match would cost a third of the runtime.
        return regex.findall(pattern, decoded_text, concurrent=False)
    return [
        decoded_text[match.start() : match.end()]
        for match in regex.finditer(pattern, masked)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary and its lookup tables. `tokens` is indexed by token id, which is also the merge rank.

    `merges[left][right]` is the id produced by merging two adjacent tokens. Both lists end with a `NO_TOKEN` entry.
    """

    pattern: str
    tokens: list[bytes]
    whole: PerfectHash
    merges: list[dict[int, int]]

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        merges = [{} for _ in tokens]
        for token, rank in ranks.items():
            tokens[rank] = token
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merges[ranks[token[:split]]][ranks[token[split:]]] = rank
        return cls(pattern, tokens, PerfectHash(ranks), merges)

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a local file with a base64 token and its rank on each line."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls.of(
            {b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    def merge(self, ids: list[int]) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first on ties, until no merge applies."""
        merges = self.merges
        ids = [*ids, NO_TOKEN]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (rank, pos)
            for pos in range(len(ids) - 1)
            if (rank := merges[ids[pos]].get(ids[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            merged_id, pos = heappop(heap)
            successor = next_pos[pos]
            # A heap entry is stale if either token has been merged since it was pushed.
            if merges[ids[pos]].get(ids[successor]) != merged_id:
                continue
            ids[pos], ids[successor] = merged_id, NO_TOKEN
            left, right = prev_pos[pos], next_pos[successor]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := merges[ids[left]].get(merged_id)) is not None:
                heappush(heap, (rank, left))
            if (rank := merges[merged_id].get(ids[right])) is not None:
                heappush(heap, (rank, pos))
        return [token_id for token_id in ids if token_id != NO_TOKEN]

    def encoder(self) -> Callable[[bytes], np.ndarray]:
        byte_ids = [self.whole.get(bytes([byte])) for byte in range(256)]

        def encode_pre_token(pre_token: str) -> bytes:
            piece = pre_token.encode(errors="surrogateescape")
            token_id = self.whole.get(piece)
            return array(
                "i",
                (
                    self.merge([byte_ids[byte] for byte in piece])
                    if token_id is None
                    else [token_id]
                ),
            ).tobytes()

        encode_cached = WordCache(encode_pre_token).__getitem__
        return lambda text: np.frombuffer(
            b"".join(map(encode_cached, pre_tokenize(text, self.pattern))), np.int32
        )

    def decoder(self) -> Callable[[np.ndarray], bytes]:
        tokens = pa.array(self.tokens, pa.binary())
        unknown_id = len(tokens) - 1

        def decode_ids(ids: np.ndarray) -> bytes:
            pieces = tokens.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
            return pieces.buffers()[2][: pieces.total_values_length].to_pybytes()

        return decode_ids


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each full text as token ids, without special-token handling. Null or empty text yields an empty array.

    Each match of the vocabulary's pattern is encoded separately, and rows are independent of each other.
    """
    return map_texts(vocabulary.encoder, text, "array<int>")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode each array of ids to bytes. A null array yields empty bytes; a null or unknown id yields U+FFFD."""

    @arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = vocabulary.decoder()
        for batch in batches:
            yield pa.array(
                [
                    decoder(pc.fill_null(row.values, NO_TOKEN).to_numpy())
                    for row in batch
                ],
                pa.binary(),
            )

    return decoded(coalesce(ids, F.array()))


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the `ids` from `encode` and their `decoded` bytes, avoiding a second round trip to Python."""

    def build_round_trip() -> Callable[[bytes], tuple[np.ndarray, bytes]]:
        encoder = vocabulary.encoder()
        decoder = vocabulary.decoder()
        return lambda content: (ids := encoder(content), decoder(ids))

    return map_texts(build_round_trip, text, "struct<ids: array<int>, decoded: binary>")
