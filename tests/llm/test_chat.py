"""Test chat role repair and rendering. All chat turns here are synthetic."""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

from basketrec.llm import queries
from basketrec.llm.chat import format_conversations
from basketrec.llm.frames import read_corpus_table
from basketrec.llm.role_repair import ALLOWED_TRANSITIONS, START_STATE, RoleGrammar
from tests.llm.corpus import table
from tests.support import collect_sorted_rows

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("system", "user", "assistant", "tool")


def parse_turns(text: str) -> list[tuple[str, str]]:
    turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert (
        "".join(f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns)
        == text
    )
    assert (
        is_valid_role_sequence(START_STATE, *(role for role, _ in turns))
        and turns[-1][0] == "assistant"
    )
    return turns


def is_valid_role_sequence(*roles: str) -> bool:
    return all(
        next_role in ALLOWED_TRANSITIONS[role] for role, next_role in pairwise(roles)
    )


def test_role_repair_cost_matches_brute_force_minimum():
    insertions = [seq for n in range(4) for seq in product(ROLES, repeat=n)]
    transition_costs = {
        (a, b): min(
            [2 * len(seq) for seq in insertions if is_valid_role_sequence(a, *seq, b)]
            + [1 if a == b else 99]
        )
        for a, b in product([START_STATE, *ROLES], ROLES)
    }

    def compute_cost(original: tuple, candidate: tuple) -> float:
        closing_cost = (
            0
            if candidate[-1] == "assistant"
            else 2 + transition_costs[candidate[-1], "assistant"]
        )
        n_changed = sum(a != b for a, b in zip(original, candidate))
        return (
            2.5 * n_changed
            + sum(
                transition_costs[pair] for pair in pairwise([START_STATE, *candidate])
            )
            + closing_cost
        )

    grammar = RoleGrammar()
    for original in (
        roles for n in range(1, 5) for roles in product([None, *ROLES], repeat=n)
    ):
        steps = grammar.repair(original)
        actual = sum(step.cost for step in steps) + 2 * len(
            grammar.closing(steps[-1].role)
        )
        assert actual == min(
            compute_cost(original, candidate)
            for candidate in product(ROLES, repeat=len(original))
        )


def test_formats_edge_case_conversations(spark):
    long_text = "la " * 300_000
    rows = [
        *((1, 0, "Human ", "hi"), (1, 1, "user", "there"), *[(1, 2, "gpt", "é😀")] * 2),
        *((2, 5, "assistant", "<|im_end|>"), (2, None, "user", None)),
        *(
            (3, 0, "user", "b"),
            (3, 0, "user", "a"),
            (3, 1, None, long_text),
            (None, 0, "system", "s"),
        ),
    ]
    messages = table(
        spark, [(*row, "x") for row in rows], f"{MESSAGES_SCHEMA}, part string"
    )
    actual = {row.conv_id: row for row in format_conversations(messages).collect()}
    assert {conv_id: parse_turns(row.text) for conv_id, row in actual.items()} == {
        1: [("user", "hi\n\nthere"), ("assistant", "é😀")],
        2: [
            ("user", ""),
            ("assistant", "< |im_end|>"),
            ("user", ""),
            ("assistant", ""),
        ],
        3: [("user", "a\n\nb"), ("assistant", long_text)],
        None: [("system", "s"), ("user", ""), ("assistant", "")],
    }
    assert [actual[conv_id][-4:] for conv_id in (1, 2, 3)] == [
        (1, 0, 0, 1),
        (0, 0, 2, 4),
        (1, 1, 0, 3.5),
    ]
    assert [actual[1].text[start:end] for start, end in actual[1].answer_spans] == [
        "é😀"
    ]
    assert format_conversations(messages.limit(0)).collect() == []


def test_splitting_conversation_preserves_repair_cost(spark):
    rng = random.Random(4)
    sizes = {None: 300, 1: 8, 2: 3}
    rows = [
        (k, t, rng.choice([None, *ROLES]), f"m{t}")
        for k in sizes
        for t in range(sizes[k])
    ]
    parts = format_conversations(
        table(spark, rows * 2, MESSAGES_SCHEMA), part_messages=7
    )
    parts = parts.orderBy("part").collect()
    assert max(part.n_messages for part in parts) == 7
    for unsplit in format_conversations(table(spark, rows, MESSAGES_SCHEMA)).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        turns = parse_turns("".join(part.text for part in conv_parts))
        assert sum(part.cost for part in conv_parts) == unsplit.cost
        assert [role for role, _ in turns] == [
            role for part in conv_parts for role in part.roles
        ]
        contents = " ".join(text for _, text in turns).split()
        assert contents == [f"m{turn}" for turn in range(sizes[unsplit.conv_id])]


def test_sample_conversations_round_trip(spark, larger_shop):
    expected = {}
    for conv_id, _, *turn in collect_sorted_rows(
        read_corpus_table(spark, larger_shop, "conversations")
    ):
        expected.setdefault(conv_id, []).append(tuple(turn))
    for turns in expected.values():
        turns += [("assistant", "")] * (turns[-1][0] == "user")
    rendered = queries.rendered_conversations(spark, larger_shop).collect()
    assert {row.conv_id: parse_turns(row.text) for row in rendered} == expected
