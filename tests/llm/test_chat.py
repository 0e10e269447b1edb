import random
from collections import defaultdict
from functools import cache
from itertools import product

import pytest

from tests.helpers import LARGE_INPUT_CONFIG
from tests.llm.support import collect_by_key, create_df
from tillwatch.llm.chat import format_conversations
from tillwatch.llm.role_automaton import ROLE_TRANSITIONS, ROLES

# All chat turns in this file are synthetic test data.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@cache
def least_cost(roles, state="start", may_insert=2):
    """Return the minimum repair cost by exhaustive search over edit sequences."""
    costs = [0 if not roles and state == "assistant" else float("inf")]
    if may_insert:
        costs += [
            4 + least_cost(roles, role, may_insert - 1)
            for role in ROLE_TRANSITIONS[state]
        ]
    for role in ROLES if roles else ():
        if role == state or role in ROLE_TRANSITIONS[state]:
            relabel_cost = 0 if role == roles[0] else 5 if roles[0] else 1
            costs.append(
                relabel_cost + 3 * (role == state) + least_cost(roles[1:], role)
            )
    return min(costs)


def render_chatml(*messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def test_turns_are_merged_relabelled_and_inserted(spark):
    rows = [
        *[(1, 0, "user", "a"), (1, 0, "user", "a"), (1, 7, " Bot", "b")],
        *[
            (2, 0, "user", "a"),
            (2, 1, "user", "b"),
            (2, 2, "user", "c"),
            (2, 3, "assistant", None),
        ],
        (3, 0, "assistant", "<|im_end|>" + "é" * 100_000),
        *[(4, None, "user", ""), (4, 1, None, "b")],
        (None, 0, "user", "lost"),
    ]
    result = collect_by_key(
        "conv_id", format_conversations(create_df(spark, rows, TURNS_SCHEMA))
    )
    assert {conv_id: row.text for conv_id, row in result.items()} == {
        1: render_chatml(("user", "a\n\na"), ("assistant", "b")),
        2: render_chatml(
            ("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "")
        ),
        3: render_chatml(("user", ""), ("assistant", "< |im_end|>" + "é" * 100_000)),
        4: render_chatml(("user", ""), ("assistant", "b")),
    }
    edits = [
        (r.n_merged, r.n_relabelled, r.n_inserted, r.cost)
        for _, r in sorted(result.items())
    ]
    assert edits == [(1, 0, 0, 3), (0, 1, 0, 5), (0, 0, 1, 4), (0, 1, 0, 1)]
    assert [result[2].text[start:end] for start, end in result[2].assistant_spans] == [
        "b"
    ]


@pytest.mark.parametrize("turns_per_part", [3, 256])
def test_repairs_are_valid_and_minimum_cost_for_any_part_size(
    spark, configure, turns_per_part
):
    configure(LARGE_INPUT_CONFIG)
    choices = (*ROLES, None)
    conversations = [
        roles for size in (1, 2, 4) for roles in product(choices, repeat=size)
    ][::5]
    conversations.append(tuple(random.Random(0).choices(choices, k=80)))
    rows = [
        (conv_id, turn, role, f"[{turn}]")
        for conv_id, roles in enumerate(conversations)
        for turn, role in enumerate(roles)
    ]
    result_df = format_conversations(
        create_df(spark, rows, TURNS_SCHEMA), turns_per_part=turns_per_part
    )
    parts = defaultdict(list)
    for row in sorted(result_df.collect(), key=lambda row: row.part):
        parts[row.conv_id].append(row)

    for conv_id, input_roles in enumerate(conversations):
        roles = [role for part in parts[conv_id] for role in part.roles]
        text = "".join(part.text for part in parts[conv_id])
        assert sum(part.cost for part in parts[conv_id]) == least_cost(input_roles)
        assert all(
            role in ROLE_TRANSITIONS[state]
            for state, role in zip(["start", *roles], roles)
        )
        assert roles[-1] == "assistant" and text.count("<|im_end|>") == len(roles)
        turn_offsets = [text.index(f"[{n}]") for n in range(len(input_roles))]
        assert turn_offsets == sorted(turn_offsets)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(create_df(spark, [], TURNS_SCHEMA)).isEmpty()
