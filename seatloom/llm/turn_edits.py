"""Edit operations that repair a conversation's turn structure, expressed as steps for the branch-and-bound search.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs. The search does
not need message text: a conversation is encoded as a pattern with one symbol per row, giving its role and status.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

from seatloom.llm.branch_and_bound import (
    Transition,
    Search,
    Step,
    compose_steps,
    replay_path,
)

STATES = EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, CLOSED = range(5)
# Role initials (? for any other role), followed by the corresponding pattern symbols for each row status.
ROLE_INITIALS = "sua?"
SOUND = "suao"
TRUNCATED = "SUAO"
UNUSABLE = "xxxx"
# Sentinel that follows the last row of a conversation.
END_SYMBOL = "$"
_TRANSITIONS = {
    (EMPTY, "s"): AFTER_SYSTEM,
    (EMPTY, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_TURNS_TO_CLOSE = {EMPTY: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation, plus the penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and no cost may be negative"
            )


class Repair(NamedTuple):
    """Result of repairing a conversation.

    Each entry in `turns` is a pair of the zero-based source row (None if inserted) and new role (None if unchanged).
    """

    cost: int
    audit: str
    turns: list[tuple[int | None, str | None]]


@lru_cache(maxsize=16_384)
def best_repair(
    pattern: str, costs: EditCosts, start: int = EMPTY, goal: int = CLOSED
) -> Repair:
    """Return the minimum-cost repair of `pattern` from state `start` to state `goal`."""
    steps = build_edit_steps(pattern, costs)
    path = Search(steps, goal).cheapest(start)
    turns = []
    for row_index, transition in enumerate(replay_path(steps, start, path.audit)):
        state = transition.entry
        for edit in transition.label.replace("D", ""):
            turns.append(
                (
                    None if edit == "I" else row_index,
                    None if edit == "K" else _expected_role(state),
                )
            )
            state = _state_after_expected_role(state)
    return Repair(*path, turns)


@lru_cache(maxsize=1_024)
def part_moves(pattern: str, costs: EditCosts) -> Step:
    """Return a single step with the minimum-cost repairs of a conversation segment between every pair of states."""
    return compose_steps(build_edit_steps(pattern, costs), STATES)


def build_edit_steps(pattern: str, costs: EditCosts) -> list[Step]:
    steps = _steps_by_symbol(costs)
    return [steps[symbol] for symbol in pattern]


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _state_after_expected_role(state: int) -> int:
    return _TRANSITIONS[state, _expected_role(state)[0]]


@cache
def _steps_by_symbol(costs: EditCosts) -> dict[str, Step]:
    """Map each pattern symbol to its possible transitions.

    Two consecutive inserts return to the same expected role, so at most one insert is needed before a row.
    """

    def iter_retain_transitions(initial: str, penalty: int) -> Iterator[Transition]:
        for entry in _TURNS_TO_CLOSE:
            for state, cost, label in (entry, penalty, ""), (
                _state_after_expected_role(entry),
                penalty + costs.insert,
                "I",
            ):
                if (state, initial) in _TRANSITIONS:
                    yield Transition(
                        entry, _TRANSITIONS[state, initial], cost, label + "K"
                    )
                if initial != _expected_role(state)[0]:
                    yield Transition(
                        entry,
                        _state_after_expected_role(state),
                        cost + costs.rerole,
                        label + "R",
                    )

    delete_step = tuple(
        Transition(state, state, costs.delete, "D") for state in _TURNS_TO_CLOSE
    )
    close_step = tuple(
        Transition(state, CLOSED, n * costs.insert, n * "I")
        for state, n in _TURNS_TO_CLOSE.items()
    )
    steps = dict.fromkeys(UNUSABLE, delete_step) | {END_SYMBOL: close_step}
    for symbols, penalty in (SOUND, 0), (TRUNCATED, costs.truncated):
        steps |= {
            symbol: (*delete_step, *iter_retain_transitions(initial, penalty))
            for symbol, initial in zip(symbols, ROLE_INITIALS)
        }
    return steps
