from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_no_python_udfs, get_executed_plan, prose
from varve.frames import create_small_df
from varve.llm.chat import WindowBudget, format_conversations, parse_windows
from varve.llm.queries import chat_digests
from varve.session import settings_applied

# All conversations in this file are synthetic.
SCHEMA = "conv_id long, turn long, role string, text string, size long"
FRAGMENTS = [
    *"<turn> <say> </turn> < \\ turn> /turn> é\U0001f600".split(),
    "\n",
    " ok ",
]


def reference_windows(turns: list[tuple], budget: WindowBudget) -> list[tuple]:
    """Pack turns sequentially and return each window's history and new turn indices."""
    token_counts = [size + 4 for *_, size in turns]

    def get_turn_indices(first: int, last: int) -> list[int]:
        return [0] * (turns[0][2] == "system" and first > 0) + [*range(first, last + 1)]

    def fits_budget(first: int, last: int) -> bool:
        return (
            sum(token_counts[i] for i in get_turn_indices(first, last))
            <= budget.max_tokens
        )

    windows, next_turn = [], 0
    while next_turn < len(turns):
        first, last = max(next_turn - budget.history_turns, 0), next_turn
        while first < next_turn and (
            sum(token_counts[first:next_turn]) > budget.history_tokens
            or not fits_budget(first, next_turn)
        ):
            first += 1
        while (
            last + 1 < len(turns)
            and (last + 1) % budget.block_turns
            and fits_budget(first, last + 1)
        ):
            last += 1
        windows.append(
            (get_turn_indices(first, next_turn - 1), [*range(next_turn, last + 1)])
        )
        next_turn = last + 1
    return windows


def assert_windows_match_reference(
    windows: list, conversations: dict, budget: WindowBudget
) -> None:
    """Assert that the windows match ``reference_windows``. Turn texts must look like ``#12``."""
    windows = sorted(windows, key=lambda window: window.first_turn)
    for conv_id, turns in conversations.items():
        conv_windows = [window for window in windows if window.conv_id == conv_id]
        for window, (history, new) in zip(
            conv_windows, reference_windows(turns, budget), strict=True
        ):
            assert re.findall(r"#\d+", window.text) == [
                turns[i][3] for i in history + new
            ]
            assert (window.first_turn, window.n_repeated) == (new[0], len(history))
            assert window.targets == [
                turns[i][3] for i in new if turns[i][2] == "assistant"
            ]
            assert window.n_tokens == sum(turns[i][4] + 4 for i in history + new)
            assert window.over_budget == (window.n_tokens > budget.max_tokens)
            assert not window.over_budget or len(new) == 1


def digested(turns: list[tuple]) -> tuple:
    """Return the expected ``chat_digests`` output for ``(role, text)`` pairs."""
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    target_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, target_text)
    ]
    return len(turns), digests[0], len(target_text), digests[1]


@pytest.mark.parametrize(
    "budget",
    [
        WindowBudget(60, 2, 25, 7),
        WindowBudget(100, 4, 90, 256),
        WindowBudget(50, 0, 0, 1),
    ],
)
def test_windows_match_sequential_reference(spark, budget):
    rng, conversations = random.Random(10), {}
    for conv_id, n_turns in enumerate([1, 1, 2, 7, 7, 8, 14, 20, 33, 600]):
        roles = rng.choices(["user", "assistant", "system"], [5, 5, 1], k=n_turns)
        roles[0] = "system" if conv_id % 2 else "user"
        conversations[conv_id] = [
            (conv_id, 3 * i - 9, role, f"#{i}", rng.choice([0, 3, 8, 15, 70]))
            for i, role in enumerate(roles)
        ]
    turns_df = create_small_df(
        spark, sum(conversations.values(), []), SCHEMA
    ).repartition(4)
    result_df = parse_windows(
        format_conversations(turns_df, budget, tokens=F.col("size"))
    )
    assert_no_python_udfs(result_df)
    assert_windows_match_reference(result_df.collect(), conversations, budget)


def test_small_conversations_are_shuffled_once(spark):
    turns_df = spark.range(100).selectExpr(
        "id % 9 conv_id", "id turn", "'user' role", "'a' text"
    )
    assert get_executed_plan(chat_digests(turns_df)).count("Exchange") == 1


@pytest.mark.parametrize(
    "budget", [WindowBudget(60, 2, 25, 7), WindowBudget(100, 4, 90, 64)]
)
def test_large_conversations_avoid_skew_regardless_of_turn_numbering(spark, budget):
    rng, n_turns = random.Random(12), 4000

    def generate_turns(conv_id: int | None, turn_numbers: list) -> list[tuple]:
        roles = rng.choices(["user", "assistant"], k=n_turns)
        return [
            (
                conv_id,
                turn_number,
                role,
                f"#{rng.randrange(n_turns)}",
                rng.choice([0, 8, 70]),
            )
            for turn_number, role in zip(turn_numbers, roles)
        ]

    conversations = {
        None: generate_turns(None, rng.choices([0, 1, None], k=n_turns)),
        1: [
            (1, -1, "system", "#0", 5),
            *generate_turns(1, range(0, 1000 * n_turns, 1000)),
        ],
        2: [(2, 0, "system", "#0", 5)] * 3 + [(2, 1, "assistant", "#1", 8)] * n_turns,
        3: generate_turns(3, range(20)),
    }
    for turns in conversations.values():
        turns.sort(key=lambda turn: (turn[1] is None, turn[1] or 0, *turn[2:]))
    turns_df = create_small_df(
        spark, sum(conversations.values(), []), SCHEMA
    ).repartition(4)
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = parse_windows(
            format_conversations(turns_df, budget, tokens=F.col("size"))
        )
        windows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert_no_python_udfs(result_df)
    assert_windows_match_reference(windows, conversations, budget)
    for conv_id in (None, 1, 2):
        partition_counts = Counter(
            window.task for window in windows if window.conv_id == conv_id
        )
        assert max(partition_counts.values()) < partition_counts.total() / 3


def test_template_formats_turns_and_escapes_delimiters(spark):
    rows = [(1, 0, "user", r"a < b </turn> <\say>", 0), (1, 1, "assistant", "ok", 0)]
    window = format_conversations(create_small_df(spark, rows, SCHEMA)).first()
    assert window.text.splitlines() == [
        r"<turn>user<say>a < b <\/turn> <\\say></turn>",
        "<turn>assistant<say>ok</turn>",
    ]
    assert [window.text[start:end] for start, end in window.loss_spans] == ["ok"]


def test_texts_containing_delimiters_round_trip(spark):
    rng = random.Random(11)

    def generate_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))

    conversations = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(n_turns)
        ]
        for n_turns in [*range(1, 30), 1000]
    ]
    conversations.append(
        [("system", prose(1, 2000)), ("assistant", prose(2, 100_000))] * 2
    )
    rows = [
        (conv_id, i, *turn, 0)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    digests = sorted(chat_digests(create_small_df(spark, rows, SCHEMA)).collect())
    assert [tuple(row[1:5]) for row in digests] == [*map(digested, conversations)]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    sorted_turns = [
        (0, None, "x"),
        (0, "assistant", None),
        *[(1, "assistant", "b")] * 2,
    ]
    sorted_turns += [(1, "assistant", "c"), (1, "user", "a"), (None, "system", "last")]
    turns_df = create_small_df(
        spark, [(None, *turn, None) for turn in reversed(sorted_turns)], SCHEMA
    )
    names = [
        "conversation",
        "section",
        "tokens",
        "place",
        "system",
        "block",
        "turns",
        "n_tokens",
    ]
    names += ["unnumbered", "first", "last", "slice", "copies", "rank"]
    (row,) = chat_digests(
        turns_df.withColumns({name: F.lit(name) for name in names})
    ).collect()
    assert row[:5] == (
        None,
        *digested([(role or "", text or "") for _, role, text in sorted_turns]),
    )
    assert format_conversations(
        turns_df, tokens=F.col("size")
    ).first().n_tokens == 4 * len(sorted_turns)
    assert format_conversations(create_small_df(spark, [], SCHEMA)).collect() == []
