"""Test token alignment against both tokenizer libraries run on full texts. The edge-case texts are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

from tests import by_hand
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, get_executed_plan
from tests.support import assert_same_rows, to_sorted_rows
from tokentide.llm import queries
from tokentide.llm.alignment import align_tokens
from tokentide.llm.common import resolve_tokenizer_path
from tokentide.llm.token_spans import TokenizerPair

TOKENIZER_FILES = resolve_tokenizer_path(queries.ALIGNED_A), resolve_tokenizer_path(
    queries.ALIGNED_B
)
TEXT_FRAGMENTS = [*" \n\t\r\x00\x85\xa0\u2003\u3000.,'_-!7é中ß😀𓀀²", "  "]
TEXT_FRAGMENTS += "'s 'll the word x привет 한국어 ก".split()
SPECIAL_TEXTS = [
    "<|endoftext|>",
    "<s>a</s><unk><0x0A>",
    " ",
    "a▁b",
    "fine ▁ after",
    "a" * 5000,
    "\ufffd\ufeff",
]


def generate_edge_case_texts() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(1500)
    ]
    return list(enumerate([*SPECIAL_TEXTS, *texts]))


@cache
def libraries() -> tuple:
    a_tokenizer = Tokenizer.from_file(TOKENIZER_FILES[0])
    a_tokenizer.encode_special_tokens = True
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("TIKTOKEN_CACHE_DIR", "")
        ranks = load_tiktoken_bpe(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return (
        a_tokenizer,
        {rank: token for token, rank in ranks.items()},
        SentencePieceProcessor(model_file=TOKENIZER_FILES[1]),
    )


def reference_alignment(text: str | None) -> tuple[list, ...]:
    """Align byte by byte and return each tokenizer's IDs and end offsets, then the token indices of each link."""
    a_tokenizer, a_bytes, b_tokenizer = libraries()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text or "")
    token_bytes = [
        [a_bytes[token] for token in a_ids],
        [
            (
                bytes([int(piece[1:-1], 16)])
                if b_tokenizer.is_byte(token)
                else piece.replace("▁", " ").encode()
            )
            for token, piece in zip(b_ids, b_tokenizer.id_to_piece(b_ids))
        ],
    ]
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        return ([],) * 6
    a_ends, b_ends = (list(accumulate(map(len, tokens))) for tokens in token_bytes)
    links = sorted(
        set(
            zip(
                *(
                    [i for i, token in enumerate(tokens) for _ in token]
                    for tokens in token_bytes
                )
            )
        )
    )
    return a_ids, a_ends, b_ids, b_ends, *map(list, zip(*links))


def reference_report(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    alignments = [reference_alignment(row[1]) for row in rows]
    pairs = [
        [(a_ids[i], b_ids[j]) for i, j in zip(*links)]
        for a_ids, _, b_ids, _, *links in alignments
    ]
    counts = Counter(pair for doc_pairs in pairs for pair in set(doc_pairs))
    max_counts = defaultdict(int)
    report = []
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, *_), (a_ids, a_ends, b_ids, b_ends, *_), doc_pairs in zip(
        rows, alignments, pairs
    ):
        shared_boundaries = set(a_ends) & set(b_ends)
        a_groups, b_groups = (
            "".join(
                f"{token}{' ' if end in shared_boundaries else ','}"
                for token, end in zip(*side)
            ).split()
            for side in ((a_ids, a_ends), (b_ids, b_ends))
        )
        groups = ";".join(map("|".join, zip(a_groups, b_groups)))
        scores = sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs), sum(
            counts[pair] for pair in doc_pairs
        )
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        report.append(
            (
                doc_id,
                len(a_ids),
                len(b_ids),
                len(shared_boundaries),
                len(doc_pairs),
                *scores,
                digest,
            )
        )
    return report, [
        (count, *pair, count == max_counts[pair[0]]) for pair, count in counts.items()
    ]


def test_spans_and_links_match_reference_on_edge_cases(spark):
    aligned_df = align_tokens(
        documents(spark, generate_edge_case_texts()),
        TokenizerPair.read(*TOKENIZER_FILES),
    )
    assert_same_rows(
        aligned_df,
        [
            (doc_id, *reference_alignment(text))
            for doc_id, text in generate_edge_case_texts()
        ],
    )


def test_character_split_by_both_tokenizers_aligns_at_byte_level(spark):
    aligned_df = align_tokens(
        spark.sql("SELECT 1 AS doc_id, 'a𓀀' AS text"),
        TokenizerPair.read(*TOKENIZER_FILES),
    )
    assert to_sorted_rows(aligned_df.select("a_ends", "b_ends")) == [
        ([2, 3, 4, 5, 6],) * 2
    ]
    assert "Exchange" not in get_executed_plan(aligned_df)


def test_edge_cases_match_reference_with_small_broadcast_and_cache_limits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tokentide.llm.alignment.BROADCAST_PAIRS", 20)
    monkeypatch.setattr("tokentide.llm.token_spans.MEMO_WORDS", 50)
    rows = [*EDGE_CASE_DOCUMENTS, *generate_edge_case_texts()[:200]]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        queries.token_alignment(spark, str(tmp_path)), reference_report(rows)[0]
    )


def test_queries_match_reference_on_sample(spark, small_sample):
    report, counts = reference_report(
        [
            (doc["doc_id"], doc["text"])
            for doc in by_hand.table(small_sample, "documents")
        ]
    )
    assert_same_rows(queries.token_alignment(spark, small_sample), report)
    assert_same_rows(queries.token_translations(spark, small_sample), counts)


@pytest.mark.parametrize("n_rows", [0, 2])
def test_handles_input_with_no_tokens(spark, tmp_path, n_rows):
    docs = spark.range(n_rows).selectExpr(
        "id AS doc_id", "if(id = 0, NULL, string(x'ff')) AS text"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_rows(queries.token_alignment(spark, str(tmp_path))) == [
        (doc_id, *[0] * 6, "") for doc_id in range(n_rows)
    ]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.read(
            resolve_tokenizer_path("word_bpe_49k.json"), TOKENIZER_FILES[1]
        )
