"""Build chat training examples by prefix-target expansion.

Each assistant turn becomes one example: all preceding turns as context, followed by the reply, which is
the only part included in the loss. Output size therefore grows quadratically with conversation length.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    expr,
    get,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tokentide.llm.common import null_to_empty
from tokentide.operators.skew import route_by_group_size
from tokentide.session import shuffle_partitions

TURN_ORDER = ["no_turn", "turn", "role", "text"]

# Long conversations are replicated across tasks, once per batch of this many examples.
EXAMPLE_BATCH_SIZE = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start`, role, `role_end`, text and `turn_end`.

    To prevent turn injection, roles and texts are escaped: backslashes are doubled, and these markers
    and the `reserved` strings get a backslash after their first character. Each control string is enclosed
    in a single pair of brackets, so it cannot overlap another one or straddle a text boundary.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        if len(set(self.controls)) < len(self.controls):
            raise ValueError("Control strings must differ from each other.")
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", control)
            for control in self.controls
        ):
            raise ValueError("A control string must look like <name> or [name].")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        for control in ("\\", *self.controls):
            text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turn: Column) -> Column:
        role = self.escape(turn["role"])
        text = self.escape(turn["text"])
        return concat(
            lit(self.turn_start), role, lit(self.role_end), text, lit(self.turn_end)
        )

    def parse(self, formatted: Column | str) -> Column:
        """Parse rendered text back into an array of (`role`, `text`) turns."""

        def parse_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(self.turn_start) + 1))
            role, text = (
                self.unescape(substring_index(body, self.role_end, side))
                for side in (1, -1)
            )
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, rf"\Q{self.turn_end}\E"), ""), parse_turn
        )


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    skew_threshold: int = 1024,
) -> DataFrame:
    """Expand `turns` (`conv_id`, `turn`, `role`, `text`) into training examples with loss spans.

    Returns `conv_id`, a zero-based `example`, the conversation's `n_examples`, `text`, and `loss_start` and
    `loss_end` as code point offsets into `text`. Each example is one row with its full context, so a
    conversation must fit in a row. Conversations with over `skew_threshold` turns are expanded across multiple tasks.
    Turns after the last reply are not trained on; `keep_unanswered` keeps them in an extra example with an empty span.

    Null roles and texts become empty strings, and texts are never truncated. Rows are ordered by turn (nulls last),
    role and text; duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation.
    Empty input returns no rows, and other columns are ignored.
    """
    normalized_turns = turns.select(
        "conv_id",
        isnull("turn").alias("no_turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )

    def expand_short_conversations(df: DataFrame) -> DataFrame:
        full_range = {"first": lit(0), "last": col("n_examples") - 1}
        return _build_examples(
            _render_conversations(df, template, keep_unanswered).withColumns(
                full_range
            ),
            template,
        )

    def expand_long_conversations(df: DataFrame) -> DataFrame:
        batch_start = explode(
            expr(f"sequence(0, n_examples - 1, {EXAMPLE_BATCH_SIZE})")
        )
        batches = _render_conversations(df, template, keep_unanswered).withColumn(
            "first", batch_start
        )
        batches = batches.repartition(
            shuffle_partitions(df.sparkSession), "conv_id", "first"
        )
        batch_end = least(col("first") + EXAMPLE_BATCH_SIZE, "n_examples") - 1
        return _build_examples(batches.withColumn("last", batch_end), template)

    return route_by_group_size(
        normalized_turns,
        ["conv_id"],
        expand_short_conversations,
        expand_long_conversations,
        limit=skew_threshold,
    )


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Return one row per conversation that has examples, with its `rendered` turns and one-based reply positions."""
    sorted_turns = sort_array(collect_list(struct(*TURN_ORDER))).alias("turns")
    reply_ends = transform(
        "turns",
        lambda turn, index: when(turn["role"] == template.trained_role, index + 1),
    )
    is_unanswered = element_at("turns", -1)["role"] != template.trained_role
    reply_count = count_if(col("role") == template.trained_role).alias("replies")
    return (
        turns.repartition("conv_id")
        .groupBy("conv_id")
        .agg(sorted_turns, reply_count)
        .select(
            "conv_id",
            transform("turns", template.render).alias("rendered"),
            array_compact(reply_ends).alias("reply_ends"),
            (col("replies") + (is_unanswered & keep_unanswered).cast("long")).alias(
                "n_examples"
            ),
        )
        .filter("n_examples > 0")
    )


def _build_examples(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Build examples `first` through `last` (inclusive) for each rendered conversation."""
    reply_end = get("reply_ends", col("example").cast("int"))
    reply = substring_index(get("rendered", reply_end - 1), template.role_end, -1)
    examples = conversations.withColumn(
        "example", explode(sequence("first", "last"))
    ).withColumns(
        {
            "text": array_join(
                F.slice("rendered", 1, coalesce(reply_end, size("rendered"))), ""
            ),
            "tail": length(reply),
        }
    )
    return examples.select(
        "conv_id",
        "example",
        "n_examples",
        "text",
        expr("coalesce(length(text) - tail, 0)").alias("loss_start"),
        expr(f"nvl2(tail, length(text) - {len(template.turn_end)}, 0)").alias(
            "loss_end"
        ),
    )
