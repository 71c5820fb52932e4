"""Test reply tree formatting against a Python tree traversal. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import make_long_text
from tests.support import assert_rows, make_df, plan
from tillhouse.llm.chat_template import ChatTemplate
from tillhouse.llm.reply_trees import format_reply_trees, turns_to_reply_trees

MESSAGE_SCHEMA = "tree_id int, message_id long, parent_id long, role string, text string, score double"
TEMPLATE = ChatTemplate()
TEXT_FRAGMENTS = [
    *TEMPLATE.controls,
    "<",
    "[",
    "\\",
    "/s>",
    "s>",
    "INST]",
    "|says|>",
    "$0",
    "\n",
    "📦",
]


def make_adversarial_text(rng: random.Random) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 8)))


def parse_conversations(conversations_df):
    formatted = col("formatted")
    return conversations_df.withColumns(
        {
            "turns": TEMPLATE.read_turns(formatted),
            "trained": TEMPLATE.read_loss_text(formatted, col("loss_spans")),
        }
    )


def test_escaping_round_trips_and_leaves_no_control_tokens(spark):
    rng = random.Random(1)
    df = make_df(
        spark, [(make_adversarial_text(rng),) for _ in range(3000)], "text string"
    )
    escaped_col = TEMPLATE.escape(col("text"))
    for text, escaped, restored in df.select(
        "text", escaped_col, TEMPLATE.unescape(escaped_col)
    ).collect():
        assert restored == text
        assert not any(token in escaped for token in TEMPLATE.controls)
    with pytest.raises(ValueError):
        ChatTemplate(opening="<<s>")


@pytest.mark.parametrize("branches", [2, None])
def test_top_scoring_branches_round_trip_through_template(spark, branches):
    rng = random.Random(2)
    messages = {}
    for tree_id, size in enumerate([1, 2, 9, 40]):
        for message_id in range(size):
            parent_id = (
                rng.randint(max(message_id - 3, 0), message_id - 1)
                if message_id
                else None
            )
            role = rng.choice(["user", "assistant", "assistant", "</s>"])
            messages[tree_id, message_id] = (
                parent_id,
                role,
                make_adversarial_text(rng),
                float(rng.randint(0, 2)),
            )

    all_branches = []
    for tree_id, leaf_id in messages.keys() - {
        (key[0], value[0]) for key, value in messages.items()
    }:
        path = [messages[tree_id, leaf_id]]
        while path[0][0] is not None:
            path.insert(0, messages[tree_id, path[0][0]])
        loss_text = "".join(text for _, role, text, _ in path if role == "assistant")
        score = sum(message[3] for message in path) / len(path)
        all_branches.append(
            (tree_id, -score, leaf_id, [message[1:3] for message in path], loss_text)
        )
    expected = [
        (tree_id, rank, *branch[2:])
        for tree_id, ranked in groupby(
            sorted(all_branches), key=lambda branch: branch[0]
        )
        for rank, branch in enumerate(list(ranked)[:branches], start=1)
    ]

    df = make_df(
        spark, [(*key, *value) for key, value in messages.items()], MESSAGE_SCHEMA
    )
    conversations_df = format_reply_trees(
        df.selectExpr("*", "1 AS depth", "2 AS branch"), branches
    )
    result_df = parse_conversations(conversations_df).select(
        "tree_id", "branch", "leaf_id", "turns", "trained"
    )
    assert sorted(result_df.collect()) == expected
    assert "Python" not in plan(conversations_df) and "MapInArrow" not in plan(
        conversations_df
    )


def test_handles_nulls_orphans_cycles_and_duplicate_ids(spark):
    rows = [
        (1, 1, 99, None, None, None),
        (1, 2, 1, "assistant", "kept", 4.0),
        (1, 2, 1, "assistant", "outscored", 1.0),
        *(
            (2, message_id, message_id % 3 + 1, "user", "round", 9.0)
            for message_id in (1, 2, 3, 4)
        ),
        (None, 1, None, "user", "no tree", 1.0),
        (3, None, None, "user", "no id", 1.0),
    ]
    (conversation,) = format_reply_trees(make_df(spark, rows, MESSAGE_SCHEMA)).collect()
    assert conversation.formatted == "<s><|says|></s><s>assistant<|says|>kept</s>"
    assert (conversation.score, conversation.n_turns) == (2, 2)
    assert [
        conversation.formatted[start:end] for start, end in conversation.loss_spans
    ] == ["kept"]


def test_turn_conversion_preserves_ties_duplicates_and_long_texts(spark):
    long_text = make_long_text()
    turns = [(None, "user", "last"), (1, "user", "b"), (1, "user", None)]
    turns += [(5, "assistant", long_text)] * 2
    df = make_df(spark, turns, "turn int, role string, text string").withColumn(
        "conv_id", lit(7)
    )
    conversations_df = parse_conversations(format_reply_trees(turns_to_reply_trees(df)))
    (texts, loss_text), *extra_rows = conversations_df.select(
        "turns.text", "trained"
    ).collect()
    assert (texts, loss_text, extra_rows) == (
        ["", "b", long_text, long_text, "last"],
        long_text * 2,
        [],
    )


def test_extracts_full_loss_text_from_very_long_conversation(spark):
    text, num_turns = "\ufeffé📦", 200_000
    turn = f"<s>assistant<|says|>{text}</s>"
    start_sql = f"n * {len(turn)}L + {turn.index(text)}"
    span_sql = f"struct({start_sql} AS start, {start_sql} + {len(text)} AS end)"
    conversation_df = make_df(spark, [(turn * num_turns,)], "formatted string")
    spans = expr(f"transform(sequence(0, {num_turns - 1}), n -> {span_sql})")
    (loss_text,) = conversation_df.select(
        TEMPLATE.read_loss_text(col("formatted"), spans)
    ).first()
    assert loss_text == text * num_turns


def test_handles_empty_input(spark):
    assert_rows(format_reply_trees(make_df(spark, [], MESSAGE_SCHEMA)), [])
