"""Tests for chat formatting and example expansion. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.corpus import LONG_TEXT, get_executed_plan, with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_rows
from tokentide.llm.chat import ChatTemplate, expand_examples
from tokentide.llm.chat_audit import audit_examples
from tokentide.session import create_small_dataframe


def turns(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def generate_edge_case_turns() -> list[tuple]:
    rng = random.Random(5)
    fragments = [
        "<s>",
        "</s>",
        "<|sep|>",
        "[INST]",
        "[/INST]",
        "<",
        "s>",
        "/",
        "\\",
        "\n",
        "😀",
        "$1",
        "<|im_end|>",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "</s>"]
    random_turns = [
        (
            conv_id,
            rng.choice([None, *range(12)]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(7))),
        )
        for conv_id in [None, *range(12)]
        for _ in range(rng.randint(1, 14))
    ]
    duplicate_turns = [
        (20, 0, "user", None),
        *[(20, 1, "assistant", "same")] * 5,
        (20, 2, "assistant", None),
    ]
    return [
        *random_turns,
        *duplicate_turns,
        (21, 0, "user", "unanswered"),
        (22, 0, "assistant", LONG_TEXT),
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_assistant_turn_yields_example_with_prior_context(spark):
    messages = [
        ("user", "hi </s>"),
        ("assistant", "é[INST]"),
        ("user", "a\\b"),
        ("assistant", "bye"),
        ("user", "wait"),
    ]
    examples_df = expand_examples(
        turns(spark, [(1, turn, *row) for turn, row in enumerate(messages)][::-1])
    )
    first_text = "<s>user<|sep|>hi <\\/s></s><s>assistant<|sep|>é[\\INST]</s>"
    second_text = first_text + "<s>user<|sep|>a\\\\b</s><s>assistant<|sep|>bye</s>"
    actual = [
        (*row[:4], row[3][row[4] : row[5]]) for row in to_sorted_rows(examples_df)
    ]
    assert actual == [(1, 0, 2, first_text, "é[\\INST]"), (1, 1, 2, second_text, "bye")]
    assert get_executed_plan(audit_examples(examples_df)).count("Exchange") == 1


@pytest.mark.parametrize(
    ("template", "long_turns"),
    [
        (ChatTemplate(), 1024),
        (ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>"), 3),
    ],
)
def test_edge_case_conversations_round_trip(spark, template, long_turns):
    conversations, expected = defaultdict(list), []
    for conv_id, turn, role, text in generate_edge_case_turns():
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        target_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(rows),
                sha256(transcript),
                len(target_text),
                sha256(target_text),
            )
        )
    examples_df = expand_examples(
        turns(spark, generate_edge_case_turns()), template, True, long_turns
    )
    assert_same_rows(
        audit_examples(examples_df, template).drop("formatted_chars"), expected
    )


def test_long_conversations_yield_one_row_per_example_with_full_context(spark):
    messages = [(("user", "assistant")[turn % 2], str(turn)) for turn in range(1026)]
    rendered = [f"<s>{role}<|sep|>{text}</s>" for role, text in messages]
    rows = [
        (length, turn, *messages[turn])
        for length in (1024, 1026)
        for turn in range(length)
    ]
    expected = [
        (length, turn // 2, "".join(rendered[: turn + 1]), text)
        for length, turn, _, text in rows
        if turn % 2
    ]
    target_expr = "substr(text, loss_start + 1, loss_end - loss_start)"
    assert_same_rows(
        expand_examples(turns(spark, rows)).selectExpr(
            "conv_id", "example", "text", target_expr
        ),
        expected,
    )


@pytest.mark.parametrize("marker", ["###", "<a<b>", "<s>", ""])
def test_rejects_ambiguous_template(marker):
    with pytest.raises(ValueError, match="ontrol string"):
        ChatTemplate(turn_end=marker)


def test_empty_input_returns_no_rows(spark):
    assert audit_examples(expand_examples(turns(spark, []))).collect() == []
