import sys
from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import by_hand
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, get_executed_plan
from tests.support import assert_same_rows, to_sorted_rows
from tokentide.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    encode_and_decode,
)
from tokentide.llm.common import WordCache, resolve_tokenizer_path
from tokentide.llm.perfect_hash import PerfectHash
from tokentide.llm.queries import BPE_RANKS, bpe_round_trip
from tokentide.session import create_small_dataframe

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(resolve_tokenizer_path(BPE_RANKS))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(BPE_RANKS)).read_bytes().splitlines()
    )
    return build_tiktoken_encoding(
        {b64decode(token): int(rank) for token, rank in lines}
    ).encode_ordinary


def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, expected_ids
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a" * 30_001),
        (2, "It's <|endoftext|> we'VE   12345 \n\n  东京\x1c\x85 "),
    ]
    encoded_df = documents(spark, rows).select(
        "text", encode("text", vocabulary).alias("ids")
    )
    result = encoded_df.select(
        "*", decode("ids", vocabulary), encode_and_decode("text", vocabulary)
    ).collect()
    assert len(result) == len(rows)
    for text, ids, decoded, round_trip in result:
        assert (
            (ids, decoded)
            == tuple(round_trip)
            == (expected_ids(text or ""), (text or "").encode())
        )


@settings(deadline=None, database=None)
@given(
    st.text(
        st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from("the's 1\n")
    )
)
def test_encoding_matches_tiktoken_on_arbitrary_text(vocabulary, expected_ids, text):
    assert vocabulary.encoder()(text.encode()).tolist() == expected_ids(text)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_merge_ties_and_unreachable_tokens_match_tiktoken(tokens, text):
    ranks = BYTE_RANKS | {token.encode(): 256 + 2 * i for i, token in enumerate(tokens)}
    assert Vocabulary.of(ranks).encoder()(
        text.encode()
    ).tolist() == build_tiktoken_encoding(ranks).encode_ordinary(text)


@pytest.mark.parametrize("before", ["a", "1"])
def test_pretokenization_matches_tiktoken_for_every_character(before):
    # These merges apply only when both characters are in the same pre-token.
    ranks = BYTE_RANKS | {
        before.encode() + bytes([byte]): 256 + byte for byte in range(256)
    }
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    text = "".join(
        f"{before}{character}\n"
        for character in regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", all_chars)
    )
    assert np.array_equal(
        Vocabulary.of(ranks).encoder()(text.encode()),
        build_tiktoken_encoding(ranks).encode_ordinary(text),
    )


def test_invalid_utf8_round_trips(vocabulary):
    assert (
        vocabulary.decoder()(vocabulary.encoder()(b"ok \xff\xc3 then"))
        == b"ok \xff\xc3 then"
    )


def test_null_and_unknown_ids_decode_to_replacement_characters(spark):
    ids_df = create_small_dataframe(
        spark, [(None,), ([],), ([97, None, -1, 256, 2**40],)], "ids array<bigint>"
    )
    assert to_sorted_rows(ids_df.select(decode("ids", Vocabulary.of(BYTE_RANKS)))) == [
        (b"",),
        (b"",),
        (("a" + "�" * 4).encode(),),
    ]


def test_encode_handles_empty_input_and_does_not_shuffle(spark):
    ids = encode("text", Vocabulary.of(BYTE_RANKS))
    assert documents(spark, []).select(ids).collect() == []
    assert "Exchange" not in get_executed_plan(
        spark.range(1).selectExpr("'a' AS text").select(ids)
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.binary(max_size=3), st.integers(), min_size=1),
    st.binary(max_size=3),
)
def test_perfect_hash_is_minimal_and_matches_dict_lookup(entries, lookup_key):
    table = PerfectHash(entries)
    assert sorted(table.keys) == sorted(entries)
    assert all(table.get(key) == entries.get(key) for key in [*entries, lookup_key])


def test_word_cache_stays_bounded(monkeypatch):
    monkeypatch.setattr(WordCache, "MAX_WORDS", 10)
    cache = WordCache(len)
    assert [cache["x" * length] for length in range(100)] == list(range(100))
    assert len(cache) <= 10
    assert max(map(len, cache)) <= WordCache.MAX_LENGTH


def test_round_trip_digests_match_tiktoken_on_sample(spark, small_sample, expected_ids):
    expected = []
    for doc in by_hand.table(small_sample, "documents"):
        ids = expected_ids(doc["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(bpe_round_trip(spark, small_sample), expected)
