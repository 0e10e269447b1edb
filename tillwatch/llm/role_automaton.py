"""A state machine for valid chat role sequences, and the minimum-cost edits that satisfy it.

A state is the role of the current message. Each turn is a matrix of the costs of moving between
states by consuming that turn, so a sequence of turns is the min-plus product of its matrices.
That product is associative, which lets a long conversation be solved in chunks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np

# The roles that may follow each state. A conversation must end with an assistant message.
ROLE_TRANSITIONS = {
    "start": ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
STATES = tuple(ROLE_TRANSITIONS)
ROLES = STATES[1:]
START = STATES.index("start")
FINAL = STATES.index("assistant")


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation. ``assign`` applies to turns whose role is unknown."""

    merge: int = 3
    insert: int = 4
    relabel: int = 5
    assign: int = 1


class Edit(NamedTuple):
    """A repair: add the ``inserted`` empty turns, then start a new message unless ``merged``."""

    cost: float
    merged: bool = False
    inserted: tuple[str, ...] = ()


class RoleAutomaton:
    """``edits[role][source][target]`` is a turn's minimum-cost edit for that state transition."""

    def __init__(self, costs: RepairCosts):
        self.edits = {
            role: [
                [_find_min_cost_edit(role, source, target, costs) for target in STATES]
                for source in STATES
            ]
            for role in (*ROLES, None)
        }
        self.endings = [
            () if s == STATES[FINAL] else _find_shortest_role_path(s, STATES[FINAL])
            for s in STATES
        ]
        self._closing = np.full((len(STATES), len(STATES)), np.inf)
        self._closing[:, FINAL] = [
            costs.insert * len(ending) for ending in self.endings
        ]
        self._matrices = {
            role: np.array([[edit.cost for edit in row] for row in edits])
            for role, edits in self.edits.items()
        }

    def matrices(self, roles: Sequence[str | None], closes: bool) -> list[np.ndarray]:
        """Return a cost matrix per turn, plus a closing matrix if the turns end the conversation."""
        return [self._matrices[role] for role in roles] + [self._closing] * closes


def min_plus_product(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum cost from each state before the first matrix to each after the last."""
    return reduce(lambda left, right: (left[:, :, None] + right).min(axis=1), matrices)


def find_min_cost_path(
    matrices: Sequence[np.ndarray], start_state: int, end_state: int
) -> tuple[list[int], int]:
    """Return the Viterbi path (the states before, between and after the matrices) and its cost."""
    costs, backpointers = matrices[0][start_state], []
    for matrix in matrices[1:]:
        candidate_costs = costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        costs = candidate_costs.min(axis=0)
    path = [end_state]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return [start_state, *reversed(path)], int(costs[end_state])


def _find_min_cost_edit(
    role: str | None, source: str, target: str, costs: RepairCosts
) -> Edit:
    label_cost = (
        0 if role == target else costs.assign if role is None else costs.relabel
    )
    candidates = [Edit(np.inf)]
    if source == target and target in ROLES:
        candidates.append(Edit(label_cost + costs.merge, merged=True))
    if path := _find_shortest_role_path(source, target):
        candidates.append(
            Edit(label_cost + costs.insert * (len(path) - 1), inserted=path[:-1])
        )
    return min(candidates)


def _find_shortest_role_path(source: str, target: str) -> tuple[str, ...]:
    """Return the shortest non-empty role sequence between two states, or ``()`` if unreachable."""
    for n_intermediate in range(len(ROLES)):
        for intermediate in product(ROLES, repeat=n_intermediate):
            path = (*intermediate, target)
            if all(
                role in ROLE_TRANSITIONS[state]
                for state, role in zip((source, *intermediate), path)
            ):
                return path
    return ()
