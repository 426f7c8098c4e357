import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64

from tests.by_hand import reference_connected_components, table
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, prose
from tests.support import assert_same_rows, to_sorted_rows, force_large_group_path
from tokentide.llm.queries import near_dedup
from tokentide.llm.simhash import find_near_duplicates, find_near_duplicate_edges
from tokentide.session import create_small_dataframe


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if sum(value >> bit & 1 for value in hashes) > len(hashes) / 2
        )
    )


def test_components_match_brute_force(spark):
    base_text = prose(1, 600)
    edited_docs = [
        (doc_id, f"{base_text} {prose(doc_id, doc_id)}") for doc_id in range(2, 40)
    ]
    length_edge_cases = [
        (50, "One"),
        (51, "one"),
        (52, "one two"),
        (53, "one two three four"),
        (54, LONG_TEXT + " more"),
    ]
    rows = [
        (doc_id, text, fingerprint(text))
        for doc_id, text, *_ in [*EDGE_CASE_DOCUMENTS, *edited_docs, *length_edge_cases]
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if distance(rows[i][2], rows[j][2]) <= 2
    ]
    assert {distance(rows[i][2], rows[j][2]) for i, j in edges} == {0, 1, 2}
    canonical_rows = [
        rows[reference_connected_components(edges).get(i, i)] for i in range(len(rows))
    ]
    expected = [
        (row[0], row[2], canonical[0], row == canonical)
        for row, canonical in zip(rows, canonical_rows)
    ]
    with force_large_group_path(spark):
        assert_same_rows(
            find_near_duplicates(documents(spark, [row[:2] for row in rows])).drop(
                "text_hash"
            ),
            expected,
        )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_edges_connect_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for bits in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        for _ in range(8):
            fingerprints.add(to_signed_int64(bits))
            bits ^= sum(
                1 << bit
                for bit in rng.sample(
                    [0, 1, 2, 3, 30, 31, 32, 61, 62, 63], rng.randint(1, 4)
                )
            )
    edges = to_sorted_rows(
        find_near_duplicate_edges(
            create_small_dataframe(
                spark, [(value,) for value in fingerprints], "fingerprint bigint"
            ),
            radius,
        )
    )
    reference_edges = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    assert all(distance(*edge) <= radius for edge in edges)
    assert reference_connected_components(edges) == reference_connected_components(
        reference_edges
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_near_dedup_matches_brute_force_on_sample(spark, small_sample):
    fingerprints = {
        doc["doc_id"]: fingerprint(doc["text"])
        for doc in table(small_sample, "documents")
    }
    component_ids = reference_connected_components(
        [
            pair
            for pair in combinations(fingerprints, 2)
            if distance(*map(fingerprints.get, pair)) <= 2
        ]
    )
    expected = [
        (doc_id, f"{bits % 2**64:016x}", component_ids.get(doc_id, doc_id))
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows(near_dedup(spark, small_sample), expected)
