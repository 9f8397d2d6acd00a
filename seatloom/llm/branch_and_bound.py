"""Minimum-cost path search through a sequence of steps, using depth-first branch and bound.

A step is a set of state transitions, each with a cost and a label. Within a step, labels leaving the same state must
be prefix-free. A path's `audit` is its concatenated labels; cost ties go to the lexicographically smallest `audit`.
"""

import math
from collections.abc import Collection, Sequence
from functools import lru_cache
from typing import NamedTuple


class Transition(NamedTuple):
    entry: int
    exit: int
    cost: int
    label: str


class Path(NamedTuple):
    cost: int
    audit: str


type Step = tuple[Transition, ...]


class Search:
    """Search for paths through `steps` that end in the state `goal`. `n_expanded` counts node expansions."""

    def __init__(self, steps: Sequence[Step], goal: int):
        self._steps = _prune_dead_ends(steps, goal)
        self._bounds = _suffix_bounds(self._steps)
        self._goal = goal
        self.n_expanded = 0

    def cheapest(self, start: int) -> Path | None:
        """Return the minimum-cost path from the state `start`, or None if the goal is unreachable."""
        incumbent = self._greedy(start)
        if incumbent is None:
            return None
        # Track the best prefix per node for dominance pruning: extending a worse prefix gives a worse path.
        best_prefixes: list[dict[int, tuple[int, str]]] = [{} for _ in self._steps]
        stack = [(0, start, 0, "")]
        while stack:
            depth, state, cost, audit = stack.pop()
            if (cost + self._bounds[depth], audit) >= incumbent:
                continue
            if depth == len(self._steps):
                incumbent = Path(cost, audit)
            elif (cost, audit) < best_prefixes[depth].get(state, (math.inf,)):
                best_prefixes[depth][state] = cost, audit
                self.n_expanded += 1
                # Visit the smallest label first, so a node is only re-expanded at a lower cost.
                for transition in reversed(
                    _transitions_from(self._steps[depth], state)
                ):
                    stack.append(
                        (
                            depth + 1,
                            transition.exit,
                            cost + transition.cost,
                            audit + transition.label,
                        )
                    )
        return incumbent

    def _greedy(self, state: int) -> Path | None:
        cost, labels = 0, []
        for step in self._steps:
            transition = min(
                _transitions_from(step, state), key=lambda t: t.cost, default=None
            )
            if transition is None:
                return None
            state = transition.exit
            cost = cost + transition.cost
            labels.append(transition.label)
        return Path(cost, "".join(labels)) if state == self._goal else None


def replay_path(steps: Sequence[Step], start: int, audit: str) -> list[Transition]:
    """Decode `audit` into the transition taken at each step."""
    transitions, state, offset = [], start, 0
    for step in steps:
        transitions.append(
            next(
                t
                for t in _transitions_from(step, state)
                if audit.startswith(t.label, offset)
            )
        )
        state, offset = transitions[-1].exit, offset + len(transitions[-1].label)
    return transitions


def compose_steps(steps: Sequence[Step], states: Collection[int]) -> Step:
    """Compose `steps` into a single step, with one transition for the best path between each pair of `states`.

    Its labels are single characters that preserve the sort order of those paths' `audit` strings, so the best path
    through composed steps visits the same states as the best path through the original steps.
    """
    searches = {goal: Search(steps, goal) for goal in states}
    paths = {
        (start, goal): path
        for start in states
        for goal in states
        if (path := searches[goal].cheapest(start))
    }
    ranked = sorted(paths, key=lambda endpoints: paths[endpoints].audit)
    return tuple(
        Transition(*endpoints, paths[endpoints].cost, chr(ord("a") + rank))
        for rank, endpoints in enumerate(ranked)
    )


@lru_cache(maxsize=4096)
def _transitions_from(step: Step, state: int) -> list[Transition]:
    return sorted((t for t in step if t.entry == state), key=lambda t: t.label)


def _prune_dead_ends(steps: Sequence[Step], goal: int) -> list[Step]:
    """Return `steps` without the transitions that cannot lead to `goal`."""
    pruned_steps, live_states = [], {goal}
    for step in reversed(steps):
        pruned_steps.append(tuple(t for t in step if t.exit in live_states))
        live_states = {t.entry for t in pruned_steps[-1]}
    return pruned_steps[::-1]


def _suffix_bounds(steps: Sequence[Step]) -> list[float]:
    """Compute a lower bound on the remaining cost at each depth from the minimum costs of one- and two-step blocks."""
    bounds = [0] * (len(steps) + 2)
    for depth in reversed(range(len(steps))):
        single_cost = _min_two_step_cost(*steps[depth : depth + 1])
        pair_cost = _min_two_step_cost(*steps[depth : depth + 2])
        bounds[depth] = max(
            single_cost + bounds[depth + 1], pair_cost + bounds[depth + 2]
        )
    return bounds


@lru_cache(maxsize=4096)
def _min_two_step_cost(step: Step, following: Step | None = None) -> float:
    if following is None:
        return min((t.cost for t in step), default=math.inf)
    return min(
        (
            t.cost + next_t.cost
            for t in step
            for next_t in _transitions_from(following, t.exit)
        ),
        default=math.inf,
    )
