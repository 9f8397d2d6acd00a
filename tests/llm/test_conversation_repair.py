"""Tests for conversation repair. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise, product

import hypothesis
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatloom.llm import turn_edits
from seatloom.llm.branch_and_bound import Search
from seatloom.llm.conversation_repair import repair_conversations, build_repair_report
from seatloom.llm.turn_edits import EditCosts, best_repair, build_edit_steps
from seatloom.session import create_small_dataframe
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_rows_equal, collect_tuples

WHITESPACE = " \t\n\x0b\x0c\r"
TARGET_ROLES = ("user", "assistant")


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def enumerate_repairs(pattern: str, costs: EditCosts):
    """Return (cost, audit) for each edit sequence with at most two consecutive inserts that yields a valid role order."""
    inserts = [
        (n * costs.insert, n * "I", "".join(roles))
        for n in range(3)
        for roles in product("ua", repeat=n)
    ]
    candidates = inserts
    for symbol in pattern:
        edits, truncation_penalty = [
            (costs.delete, "D", "")
        ], costs.truncated * symbol.isupper()
        if symbol != "x":
            edits += [
                (truncation_penalty, "K", symbol.lower()),
                *((truncation_penalty + costs.rerole, "R", role) for role in "ua"),
            ]
        candidates = [
            tuple(a + b + c for a, b, c in zip(*combination))
            for combination in product(candidates, edits, inserts)
        ]
        candidates = [
            candidate
            for candidate in candidates
            if re.fullmatch("s?(ua)*u?", candidate[2])
        ]
    return [
        (cost, audit)
        for cost, audit, roles in candidates
        if re.fullmatch("(s?(ua)+)?", roles)
    ]


def expected_repair(rows: list[tuple[str, str, str | None]]) -> tuple:
    """Return the optimal repair's (cost, audit, turns) for (role, text, defect) rows, using memoized recursion."""

    @cache
    def repair_suffix(index: int, prev_role: str, n_inserted: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if index == len(rows) and prev_role in "^a"
            else [(10**9, "", ())]
        )
        edits = [(2, "I", role, "", 0) for role in TARGET_ROLES if n_inserted < 2]
        if index < len(rows):
            role, text, defect = rows[index]
            cost, audit, turns = repair_suffix(index + 1, prev_role, 0)
            candidates.append((cost + 3, "D" + audit, turns))
            if defect in (None, "truncated"):
                edits += [
                    (bool(defect), "K", role, text, 1),
                    *((2 + bool(defect), "R", r, text, 1) for r in TARGET_ROLES),
                ]
        for edit_cost, edit, role, text, step in edits:
            if prev_role + role[:1] in ("^s", "^u", "su", "ua", "au"):
                cost, audit, turns = repair_suffix(
                    index + step, role[0], 0 if step else n_inserted + 1
                )
                candidates.append(
                    (cost + edit_cost, edit + audit, ((role, text), *turns))
                )
        return min(candidates)

    for index, prev_role in product(reversed(range(len(rows))), "^sua"):
        repair_suffix(index, prev_role, 0)
    return repair_suffix(0, "^", 0)


def expected_report(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        classified_turns, seen = [], set()
        for *_, role, text in sorted(conv_rows):
            defect_flags = {
                "blank": not text.strip(WHITESPACE),
                "duplicate": (role, text) in seen,
            }
            defect_flags["truncated"] = not text.rstrip(WHITESPACE).endswith(
                (".", "!", "?")
            )
            classified_turns.append(
                (
                    role,
                    text,
                    next((name for name in defect_flags if defect_flags[name]), None),
                )
            )
            seen.add((role, text))
        turn_numbers = {
            turn for has_turn_number, turn, *_ in conv_rows if has_turn_number
        }
        n_missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        defect_counts = (
            sum(defect == name for *_, defect in classified_turns)
            for name in ("blank", "duplicate", "truncated")
        )
        n_invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(classified_turns)
        )
        cost, audit, turns = expected_repair(classified_turns)
        digest = sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        yield conv_id, (
            n_missing_turns if n_missing_turns < 2**63 else None
        ), *defect_counts, n_invalid_transitions, cost, audit, digest


def make_edge_case_rows() -> list[tuple]:
    rng, rows = random.Random(0), []
    for conv_id, n_turns in enumerate(
        [300, 70, *(rng.randrange(1, 12) for _ in range(120))]
    ):
        for turn in range(n_turns):
            role = rng.choice(
                [TARGET_ROLES[turn % 2]] * 8
                + ["system", "user", "tool", "Assistant", "sage", "", None]
            )
            text = rng.choice(
                [f"Turn {turn}{suffix}" for suffix in (".", "?\n", "!", "", ". ")]
                + ["Hi.", WHITESPACE, None]
            )
            rows += [
                (conv_id, rng.choice([turn] * 9 + [None, 3]), role, text)
            ] * rng.choice([0, 1, 1, 1, 1, 1, 2])
    rows += [(-1, 0, "user", "Again.")] * 200 + [
        (-2, turn, "user", " ") for turn in range(40)
    ]
    rows += [
        (-2, 40, "system", "Late."),
        (-3, -(2**63), "user", "Ä 漢."),
        (-3, 2**63 - 1, "assistant", "🙂"),
    ]
    return [
        *rows,
        (None, None, None, None),
        (None, 1, "user", "Who?"),
        (-4, 0, "user", "word " * 2_000_000),
    ]


@given(
    st.text("suaoSUAOx", max_size=4),
    st.builds(EditCosts, *[st.integers(1, 4)] * 3, st.integers(0, 3)),
)
@hypothesis.settings(deadline=None)
def test_search_finds_minimum_cost_edit_sequence(pattern, costs):
    assert best_repair(pattern + turn_edits.END_SYMBOL, costs)[:2] == min(
        enumerate_repairs(pattern, costs)
    )


def test_bound_and_dominance_pruning_limit_expanded_nodes():
    def count_expanded_nodes(pattern: str) -> int:
        search = Search(
            build_edit_steps(pattern + turn_edits.END_SYMBOL, EditCosts()),
            turn_edits.CLOSED,
        )
        search.cheapest(turn_edits.EMPTY)
        return search.n_expanded

    assert count_expanded_nodes("s" + "ua" * 64) <= 130
    assert (
        count_expanded_nodes("".join(random.Random(1).choices("suaoSUAOx", k=128)))
        < 128**2
    )


@pytest.mark.parametrize("rows_per_part", [10_000, 128, 7])
def test_report_matches_brute_force_across_part_sizes(spark, settings, rows_per_part):
    rows = make_edge_case_rows()
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1" if rows_per_part == 7 else "10m"}
    ):
        parts_df = repair_conversations(
            create_turns_df(spark, rows), rows_per_part=rows_per_part
        )
        assert_rows_equal(build_repair_report(parts_df), expected_report(rows))


def test_repaired_turns_are_returned_in_parts_of_bounded_size(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "assistant", "Hello."),
        (1, 3, "user", "Well"),
        (1, 4, "user", " "),
    ]
    rows += [(2, turn, TARGET_ROLES[turn % 2], f"{turn}.") for turn in range(20)]
    parts = sorted(
        collect_tuples(
            repair_conversations(create_turns_df(spark, rows), rows_per_part=8).select(
                "conv_id", "part", "turns"
            )
        )
    )
    turns_by_part = [[tuple(turn.values()) for turn in turns] for *_, turns in parts]
    assert turns_by_part[0] == [
        ("system", "Be kind."),
        ("user", ""),
        ("assistant", "Hello."),
    ]
    assert turns_by_part[1:] == [
        [row[2:] for row in rows[start : start + 8]] for start in (4, 12, 20)
    ]


def test_empty_input_returns_empty_report(spark):
    assert build_repair_report(
        repair_conversations(create_turns_df(spark, []))
    ).isEmpty()
