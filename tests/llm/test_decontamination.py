import math
import re

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows, force_large_group_path
from tokentide.llm import decontamination
from tokentide.llm.decontamination import find_contamination
from tokentide.session import create_small_dataframe

QUESTION = " ".join(f"w{i}" for i in range(25))

BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, "Lonely"),
    (3, "two words"),
    (4, "Ünï four more words"),
    (5, "the " * 14),
    (10, QUESTION[:60]),
    (10, QUESTION[:60]),
    (6, LONG_TEXT[-150:]),
    (None, "an item that has no id"),
    (7, None),
    (8, "?!"),
]

ROWS = [
    (1, f"{prose(1, 30)} {QUESTION.upper().replace(' ', ',\n')} {prose(2, 30)}"),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[15:])),
    (4, QUESTION.replace("w12", "other")),
    (5, " ".join(reversed(QUESTION.split()))),
    (6, "lonely"),
    (7, "lonely_two-words lonelyness, two, LONELY words"),
    (8, "ünï four more words; Ünï FOUR more words"),
    (9, "the " * 50),
    (10, "the " * 9),
    (11, "so, an item that has no id"),
    (12, " ".join(QUESTION.split()[:9]) + " changed"),
    (13, "two words"),
    (13, "two words"),
    (13, "other words"),
    (None, "lonely"),
]


def words(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def meets_containment(
    window: list[str], candidate: list[str], containment: float
) -> bool:
    shingle_size = min(3, len(window))
    matches = [
        window[i : i + shingle_size] == candidate[i : i + shingle_size]
        for i in range(len(window) - shingle_size + 1)
    ]
    return sum(matches) >= math.ceil(containment * len(matches))


def reference_contamination(rows: list[tuple], containment: float = 1.0) -> list[tuple]:
    items = [(item_id, words(text)) for item_id, text in BENCHMARK_ITEMS if words(text)]
    windows = [
        (item_id, item_words[i : i + 10])
        for item_id, item_words in items
        for i in range(max(len(item_words) - 9, 1))
    ]
    expected = []
    for doc_id, text, *_ in rows:
        doc_words = words(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, window in windows:
            for start in range(len(doc_words) - len(window) + 1):
                candidate = doc_words[start : start + len(window)]
                if (
                    candidate == window
                    or containment < 1
                    and meets_containment(window, candidate, containment)
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        expected.append(
            (
                doc_id,
                len(doc_words),
                len(hit_positions),
                sorted(hit_positions),
                sorted(matched_ids - {None}),
            )
        )
    return expected


def run_contamination_check(
    spark, rows: list[tuple], items: list[tuple] = BENCHMARK_ITEMS, **options
):
    benchmark_df = with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id bigint, text string")
    )
    return find_contamination(documents(spark, rows), benchmark_df, **options)


def collect_hit_positions(result_df) -> list[tuple]:
    return [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            [pos for span in row.spans for pos in range(*span)],
            row.item_ids,
        )
        for row in result_df.collect()
    ]


def test_hits_match_sliding_window_reference(spark, assert_plain_sql):
    result_df = run_contamination_check(spark, [*ROWS, *EDGE_CASE_DOCUMENTS])
    assert_plain_sql(result_df)
    assert_same_rows(
        collect_hit_positions(result_df),
        reference_contamination([*ROWS, *EDGE_CASE_DOCUMENTS]),
    )


def test_partial_containment_with_skewed_shingles_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "FILTER_ROW", "shingle & 1")
    assert reference_contamination(ROWS, 0.6) != reference_contamination(ROWS)
    with force_large_group_path(spark):
        assert_same_rows(
            collect_hit_positions(
                run_contamination_check(spark, ROWS, containment=0.6)
            ),
            reference_contamination(ROWS, 0.6),
        )


@pytest.fixture
def probed(monkeypatch) -> list[int]:
    """Record the number of probes (corpus shingles whose context was stored) in each search."""
    probe_counts = []
    original_occurrences = decontamination._occurrences

    def count_probes(probes, prefixes):
        probe_counts.append(probes.count())
        return original_occurrences(probes, prefixes)

    monkeypatch.setattr(decontamination, "_occurrences", count_probes)
    return probe_counts


def test_prefilters_in_blocks_when_benchmark_saturates_filter(
    spark, monkeypatch, probed
):
    monkeypatch.setattr(decontamination, "FILTER_ROW", "shingle & 0")
    rows = [
        *ROWS,
        (20, None),
        (21, ""),
        (22, " ".join(f"clean{i}" for i in range(2000))),
    ]
    run_contamination_check(spark, rows)
    monkeypatch.setattr(decontamination, "FILTER_SHINGLES", 5)
    assert_same_rows(
        collect_hit_positions(run_contamination_check(spark, rows)),
        reference_contamination(rows),
    )
    single_block_probes, multi_block_probes = probed
    assert multi_block_probes < 0.75 * single_block_probes


def test_frequent_shingle_generates_no_candidates(spark, probed):
    rows = [(doc_id, "one of the many " * 5) for doc_id in range(50)] + [
        (50, "one of the few")
    ]
    result_df = run_contamination_check(spark, rows, [(1, "one of the few")])
    assert to_sorted_rows(result_df.filter("n_hit > 0").select("doc_id", "n_hit")) == [
        (50, 4)
    ]
    assert probed == [1]


def test_empty_tables(spark):
    assert run_contamination_check(spark, []).collect() == []
    assert collect_hit_positions(
        run_contamination_check(spark, [(1, "two words")], [])
    ) == [(1, 2, 0, [], [])]
