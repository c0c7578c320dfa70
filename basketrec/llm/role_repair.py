"""Minimum-cost repair of role sequences using dynamic programming over a finite automaton.

The automaton state is the role of the last turn. Each message is either merged into that turn or
starts a new one. It may be relabelled, and empty turns are inserted before it as needed to keep
the transitions valid.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

START_STATE = ""
# Map dataset-specific role names to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}
ALLOWED_TRANSITIONS = {
    START_STATE: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}


class RepairStep(NamedTuple):
    """Repair for one message: the empty turns inserted before it, its role, and edit flags."""

    cost: float
    inserted: tuple[str, ...]
    role: str
    merged: bool
    relabelled: bool


@dataclass(frozen=True)
class RoleGrammar:
    """Allowed role transitions, valid final roles, and the cost of each repair operation.

    A message with a null or unknown role always counts as relabelled.
    """

    may_follow: Mapping[str, Sequence[str]] = field(
        default_factory=ALLOWED_TRANSITIONS.copy
    )
    final: tuple[str, ...] = ("assistant",)
    merge_cost: float = 1.0
    insert_cost: float = 2.0
    relabel_cost: float = 2.5

    def __post_init__(self) -> None:
        if min(self.merge_cost, self.insert_cost, self.relabel_cost) < 0:
            raise ValueError("costs must not be negative")
        if not all(
            {state, *self._routes[state]} & set(self.final) for state in self.may_follow
        ):
            raise ValueError("every role must lead to a final role")

    def known_role(self, role: str | None) -> str | None:
        """Return the canonical role, ignoring case and outer whitespace, or None if unknown."""
        name = (role or "").strip().lower()
        name = name if name in self.may_follow else ROLE_ALIASES.get(name)
        return name if name and name in self.may_follow else None

    def closing(self, state: str) -> tuple[str, ...]:
        """Return the shortest sequence of empty turns from ``state`` to a final role."""
        paths = self._routes[state]
        final_paths = (paths[role] for role in self.final if role in paths)
        return () if state in self.final else min(final_paths, key=len)

    def costs(self, roles: Sequence[str | None]) -> dict[str, dict[str, float]]:
        """Return the minimum repair cost from each start state to each reachable end state."""
        trellis = self._choices(roles)
        return {start: _run_viterbi(start, trellis)[0] for start in self.may_follow}

    def repair(
        self,
        roles: Sequence[str | None],
        start: str = START_STATE,
        end: str | None = None,
    ) -> list[RepairStep]:
        """Return the minimum-cost repair steps from ``start`` to ``end``.

        If ``end`` is None, use the end state with the lowest cost including its closing turns.
        """
        return [step for _, step in self._best_path(start, self._choices(roles), end)]

    def route(
        self, segment_costs: Sequence[Mapping[str, Mapping[str, float]]]
    ) -> list[tuple[str, str]]:
        """Return the optimal start and end state of each segment, given their :meth:`costs`."""
        trellis = [
            {
                start: [(end, cost, end) for end, cost in ends.items()]
                for start, ends in segment.items()
            }
            for segment in segment_costs
        ]
        return self._best_path(START_STATE, trellis, None)

    def _best_path(
        self, start: str, trellis: Sequence[Mapping], end: str | None
    ) -> list[tuple]:
        costs, backpointers = _run_viterbi(start, trellis)
        if end is None:
            end = min(
                costs,
                key=lambda state: costs[state]
                + self.insert_cost * len(self.closing(state)),
            )
        path = []
        for predecessors in reversed(backpointers):
            path.append(predecessors[end])
            end = predecessors[end][0]
        return path[::-1]

    def _choices(self, roles: Sequence[str | None]) -> list[Mapping]:
        return [self._moves[self.known_role(role)] for role in roles]

    @cached_property
    def _moves(
        self,
    ) -> dict[str | None, dict[str, list[tuple[str, float, RepairStep]]]]:
        """Transition table of ``(next state, cost, step)``, keyed by input role and state."""

        def build_transitions(
            input_role: str | None, state: str
        ) -> list[tuple[str, float, RepairStep]]:
            candidates = [
                (path[:-1], role, False) for role, path in self._routes[state].items()
            ]
            transitions = []
            for inserted, role, merged in candidates + [((), state, True)] * (
                state != START_STATE
            ):
                cost = self.insert_cost * len(inserted) + self.merge_cost * merged
                cost += self.relabel_cost * (role != input_role)
                transitions.append(
                    (
                        role,
                        cost,
                        RepairStep(cost, inserted, role, merged, role != input_role),
                    )
                )
            return transitions

        input_roles = [role or None for role in self.may_follow]
        return {
            role: {state: build_transitions(role, state) for state in self.may_follow}
            for role in input_roles
        }

    @cached_property
    def _routes(self) -> dict[str, dict[str, tuple[str, ...]]]:
        """Shortest valid turn sequence from each state to each reachable role, found by BFS."""
        paths = {}
        for state in self.may_follow:
            paths[state], queue = {}, [(role,) for role in self.may_follow[state]]
            for path in queue:
                if paths[state].setdefault(path[-1], path) is path:
                    queue += [(*path, role) for role in self.may_follow[path[-1]]]
        return paths


def _run_viterbi(
    start: str, trellis: Sequence[Mapping]
) -> tuple[dict[str, float], list[dict]]:
    """Return the minimum cost of each end state and the Viterbi backpointers for each stage."""
    costs, backpointers = {start: 0.0}, []
    for transitions in trellis:
        next_costs, predecessors = {}, {}
        for state, path_cost in costs.items():
            for next_state, cost, label in transitions[state]:
                if path_cost + cost < next_costs.get(next_state, math.inf):
                    next_costs[next_state], predecessors[next_state] = (
                        path_cost + cost,
                        (state, label),
                    )
        costs = next_costs
        backpointers.append(predecessors)
    return costs, backpointers
