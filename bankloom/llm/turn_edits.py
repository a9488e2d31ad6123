"""Find the minimum-cost edits that make turns alternate, by dynamic programming over run-length encoded symbols.

Each row is encoded as one symbol: the initial of its role (``s``, ``u``, ``a``, or ``o`` for any other), uppercase
if the row is truncated, or ``x`` if it must be deleted. A four-state automaton accepts ``(s?(ua)+)?``. Each symbol
has a min-plus transition matrix over those states, and a run of n equal symbols is its n-th power, computed by
exponentiation by squaring with cached powers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
INVALID_SYMBOL = "x"

# Indexed by state: the next expected role, the state it leads to, and the insertions needed to end the conversation.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_CLOSING_INSERTIONS = (0, 2, 1, 0)


class Edit(NamedTuple):
    """A single edit operation.

    ``letter`` is the initial of Keep, Rerole, Delete or Insert, ``place`` the row index, and ``role`` the assigned role.
    """

    letter: str
    place: int | None
    role: str | None
    cost: int


class _Transition(NamedTuple):
    """A transition that consumes one row: any insertions, followed by the edit to the row itself."""

    edits: tuple[Edit, ...]
    cost: int
    state: int


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a row is free, but retaining a truncated row adds the ``truncated`` penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("Every edit must cost something.")

    @property
    def closing(self) -> tuple[float, ...]:
        """The cost of ending the conversation in each state."""
        return tuple(float(n * self.insert) for n in _CLOSING_INSERTIONS)

    def transfer(self, symbols: str) -> np.ndarray:
        """Return the minimum cost of consuming ``symbols`` from each state (rows) to each state (columns)."""
        costs = np.where(np.eye(len(STATES)), 0.0, np.inf)
        for symbol, length in reversed(_run_length_encode(symbols)):
            costs = _propagate_costs(self, symbol, length, costs)
        return costs


def min_plus(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    return (first[:, :, None] + then[None]).min(axis=1)


@lru_cache(maxsize=256)
def cheapest_edits(
    costs: EditCosts,
    symbols: str,
    state: int = START,
    onward: tuple[float, ...] | None = None,
) -> tuple[Sequence[Edit], int]:
    """Return the minimum-cost edits for ``symbols`` starting in ``state``, and the final state.

    ``onward`` is the cost of the rest of the conversation from each state; if omitted, the conversation ends here.
    The backward pass stores one cost vector per run. The forward pass picks each row's optimal transition,
    breaking ties by edit letters. This gives the lexicographically smallest audit trail, because no transition's
    letters are a prefix of another's.
    """
    runs = _run_length_encode(symbols)
    suffix_costs = [np.array(onward or costs.closing)[:, None]]
    for symbol, length in reversed(runs[1:]):
        suffix_costs.append(_propagate_costs(costs, symbol, length, suffix_costs[-1]))

    edits, row_index = [], 0
    for (symbol, length), suffix_cost in zip(runs, reversed(suffix_costs)):
        for n_remaining in reversed(range(length)):
            cost_to_go = (
                _propagate_costs(costs, symbol, n_remaining, suffix_cost)
                .ravel()
                .tolist()
            )
            transitions = _list_transitions(costs, symbol, state)
            (*insertions, row_edit), _, state = min(
                transitions, key=lambda t: t.cost + cost_to_go[t.state]
            )
            edits += [*insertions, row_edit._replace(place=row_index)]
            row_index += 1
    if onward is None:
        insertions, state = _build_insertions(costs, state, _CLOSING_INSERTIONS[state])
        edits += insertions
    return tuple(edits), state


def _run_length_encode(symbols: str) -> list[tuple[str, int]]:
    return [(symbol, len(list(run))) for symbol, run in groupby(symbols)]


def _propagate_costs(
    costs: EditCosts, symbol: str, length: int, after: np.ndarray
) -> np.ndarray:
    """Compute the costs before a run from those ``after`` it, with one min-plus product per set bit of ``length``."""
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            after = min_plus(_transition_matrix_power(costs, symbol, bit), after)
    return after


@cache
def _transition_matrix_power(costs: EditCosts, symbol: str, bit: int) -> np.ndarray:
    if bit:
        half_power = _transition_matrix_power(costs, symbol, bit - 1)
        return min_plus(half_power, half_power)
    matrix = np.full((len(STATES), len(STATES)), np.inf)
    for state in STATES:
        for transition in _list_transitions(costs, symbol, state):
            matrix[state, transition.state] = min(
                matrix[state, transition.state], transition.cost
            )
    return matrix


@cache
def _list_transitions(costs: EditCosts, symbol: str, start: int) -> list[_Transition]:
    """Return the candidate transitions, sorted by their edit letters.

    At most two insertions are considered, because a third would reach the same state as the first.
    """
    transitions = []
    penalty = costs.truncated * symbol.isupper()
    for n_insertions in range(3):
        insertions, state = _build_insertions(costs, start, n_insertions)
        options = [(Edit("D", None, None, costs.delete), state)]
        if symbol != INVALID_SYMBOL:
            options.append(
                (
                    Edit("R", None, _EXPECTED_ROLE[state], costs.rerole + penalty),
                    _STATE_AFTER_EXPECTED_ROLE[state],
                )
            )
        if symbol.lower() == _EXPECTED_ROLE[state][0]:
            options.append(
                (Edit("K", None, None, penalty), _STATE_AFTER_EXPECTED_ROLE[state])
            )
        elif symbol.lower() == "s" and state == START:
            options.append((Edit("K", None, None, penalty), AFTER_SYSTEM))
        transitions += [
            _Transition(
                (*insertions, row_edit),
                n_insertions * costs.insert + row_edit.cost,
                end,
            )
            for row_edit, end in options
        ]
    return sorted(transitions, key=lambda t: [edit.letter for edit in t.edits])


def _build_insertions(costs: EditCosts, state: int, n: int) -> tuple[list[Edit], int]:
    edits = []
    for _ in range(n):
        edits.append(Edit("I", None, _EXPECTED_ROLE[state], costs.insert))
        state = _STATE_AFTER_EXPECTED_ROLE[state]
    return edits, state
