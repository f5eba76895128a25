"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.made_up import run_sql
from tests.support import (
    LARGE_DATA_CONF,
    get_executed_plan,
    largest_task_share,
    rows,
    settings,
)
from vitrine.llm.chat import (
    TEMPLATE_TOKENS,
    WindowBudget,
    escape,
    format_conversations,
    parse_windows,
    unescape,
)
from vitrine.llm.tables import read_text_table


def reconstruct_conversations(windows_df):
    """Return the parsed turns and loss-mask target texts, each keyed by conversation ID."""
    turns = defaultdict(list)
    targets = defaultdict(list)
    for row in parse_windows(windows_df).orderBy("first_turn").collect():
        turns[row.conv_id] += map(tuple, row.turns)
        targets[row.conv_id] += row.targets
    return turns, targets


def build_reference_windows(turns, budget):
    """Pack turns sequentially and return (repeated positions, new positions) for each window."""

    def count_tokens(positions):
        return sum(len(turns[position][1]) + TEMPLATE_TOKENS for position in positions)

    windows = []
    for position in range(len(turns)):
        segment_offset = position % budget.segment_turns
        if (
            segment_offset
            and count_tokens([*sum(windows[-1], []), position]) <= budget.max_tokens
        ):
            windows[-1][1].append(position)
            continue
        system = [0] if position and turns[0][0] == "system" else []
        history = list(
            range(max(position - budget.history_turns, len(system)), position)
        )
        history_budget = min(
            budget.history_tokens, budget.max_tokens - count_tokens([*system, position])
        )
        while history and count_tokens(history) > history_budget:
            history.pop(0)
        windows.append((system + history, [position]))
    return windows


def test_formats_example_conversation_into_expected_windows(table):
    messages = zip(
        ["system", *["user", "assistant"] * 2],
        ["S", "U1", "A1", "U2", "A2"],
        strict=True,
    )
    turns_df = table(
        "conversations", [(1, 10 * n, *turn) for n, turn in enumerate(messages)]
    )
    windows_df = format_conversations(
        turns_df, WindowBudget(max_tokens=20), tokens=lit(1)
    )
    system = "<|system|>\nS</s>\n"
    overlap = "<|assistant|>\nA1</s>\n<|user|>\nU2</s>\n"
    assert rows(windows_df) == [
        (1, 0, 0, 20, f"{system}<|user|>\nU1</s>\n{overlap}", [(47, 49)]),
        (1, 4, 3, 20, f"{system}{overlap}<|assistant|>\nA2</s>\n", [(68, 70)]),
    ]
    with_eos_df = format_conversations(turns_df, WindowBudget(learn_to_stop=True))
    assert reconstruct_conversations(with_eos_df)[1] == {1: ["A1</s>", "A2</s>"]}


def test_windows_match_sequential_packing(table):
    rng = random.Random(4)
    budget = WindowBudget(90, history_turns=3, history_tokens=40, segment_turns=16)
    roles = ["system", "user", "user", "assistant", "assistant"]
    chats = [
        [
            (rng.choice(roles), "é" * rng.choice([0, 3, 9, 20, 99]))
            for _ in range(length)
        ]
        for length in range(1, 60)
    ]
    turn_rows = [
        (conv_id, n, *turn)
        for conv_id, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    windows_df = format_conversations(
        table("conversations", turn_rows[::-1]), budget, F.length("text")
    )
    assert rows(windows_df, "conv_id", "first_turn", "n_repeated", "text") == [
        (
            conv_id,
            new[0],
            len(repeated),
            "".join("<|%s|>\n%s</s>\n" % chat[n] for n in repeated + new),
        )
        for conv_id, chat in enumerate(chats)
        for repeated, new in build_reference_windows(chat, budget)
    ]
    answers = [[text for role, text in chat if role == "assistant"] for chat in chats]
    assert reconstruct_conversations(windows_df) == (
        dict(enumerate(chats)),
        dict(enumerate(answers)),
    )


def test_control_token_escaping_round_trips(table):
    rng = random.Random(5)
    control_tokens = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|",
        "|>",
    ]
    fragments = [
        *control_tokens,
        *"<>|&[\n\\$",
        "&lt;",
        "&amp;",
        "amp;",
        "&#91;",
        "&#124;",
        "/s>",
    ]
    texts = ["".join(rng.choices(fragments, k=6)) for _ in range(1_000)]
    turns_df = table(
        "conversations", [(1, n, text[:4], text) for n, text in enumerate(texts)]
    )
    escaped_col = escape(col("text"))
    for text, escaped, restored in rows(
        turns_df.select("text", escaped_col, unescape(escaped_col))
    ):
        assert restored == text and not any(
            token in escaped for token in control_tokens
        )
    assert reconstruct_conversations(format_conversations(turns_df))[0] == {
        1: [(text[:4], text) for text in texts]
    }


def test_all_turns_round_trip_in_order(spark, text_dir):
    expected = defaultdict(list)
    for conv_id, *turn in run_sql(
        """SELECT conv_id, coalesce(role, ''), coalesce(text, '') FROM conversations
        ORDER BY turn NULLS LAST, 2, 3""",
        text_dir,
    ):
        expected[conv_id].append(tuple(turn))
    conflicting_cols = dict.fromkeys(
        ["position", "tokens", "range", "system", "turns"], lit("x")
    )
    turns_df = read_text_table(spark, text_dir, "conversations").withColumns(
        conflicting_cols
    )
    assert reconstruct_conversations(format_conversations(turns_df))[0] == expected


def test_large_conversation_avoids_skew_and_python_udfs(spark):
    turns_df = spark.range(30_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' role", "'a' text"
    )
    with settings(spark, LARGE_DATA_CONF):
        windows_df = format_conversations(turns_df)
        assert largest_task_share(windows_df) < 0.2
        assert not any(
            keyword in get_executed_plan(windows_df)
            for keyword in ("Python", "Arrow", "Pandas")
        )
