"""Find the minimum-cost edits that give a conversation a valid role order: optional system, then user/assistant pairs.

Runs the Viterbi algorithm over the four states of that pattern. Only a *frontier* is carried between rows: the states
that can still be on an optimal path, each with its cost relative to the best, sorted lexicographically by edit
sequence. Each row produces one byte of backpointers, two bits per state.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import cache

import numpy as np

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Indexed by state: the initial of the next expected role, and the number of turns missing if the conversation ends.
_EXPECTED_ROLES = "uuau"
MISSING_TURNS = np.array([0, 2, 1, 0])

# A row's kind is the index of its role's initial here (0 for other roles), plus TRUNCATED if the row is truncated.
# Rows that must be deleted have kind DOOMED instead.
ROLE_INITIALS = "?sua"
TRUNCATED, DOOMED = 4, 8

# Sentinel used as the final state for every row except the last of its conversation.
CONTINUES = -1

Frontier = tuple[tuple[int, int], ...]
_INITIAL_FRONTIER: Frontier = ((START, 0),)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a truncated row. Keeping a row is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "No cost may be negative, and inserting must cost something."
            )


class Aligner:
    """Streaming aligner that processes the rows of consecutive conversations in batches of any size.

    Attributes:
        inserts, letters, prices: Lookup tables indexed by row kind, previous state and next state. They hold whether a
            turn is inserted before the row, the row's own one-letter edit code, and the cost of that edit.
    """

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self._frontier = _INITIAL_FRONTIER
        self._moves = [
            [_moves(kind, state, costs) for state in STATES]
            for kind in range(DOOMED + 1)
        ]
        # Any state can match any other with two insertions and one more edit, so states with a larger cost gap can be
        # pruned. That leaves only a few hundred distinct frontiers, so each row takes one cache lookup.
        self._greatest_lead = 2 * costs.insert + max(costs.insert, costs.delete)
        self._advance, self._close = cache(self._advance), cache(self._close)

        shape = (DOOMED + 1, len(STATES), len(STATES))
        self.inserts = np.zeros(shape, int)
        self.letters = np.full(shape, "D")
        self.prices = np.zeros(shape, int)
        for kind, prev_state, next_state in np.ndindex(shape):
            cost, edits = self._moves[kind][prev_state].get(next_state, (0, "D"))
            transition = kind, prev_state, next_state
            self.inserts[transition], self.letters[transition] = (
                len(edits) - 1,
                edits[-1],
            )
            self.prices[transition] = cost - costs.insert * self.inserts[transition]

    def forward(
        self, kinds: np.ndarray, is_last: np.ndarray
    ) -> tuple[bytes, np.ndarray]:
        """Return each row's backpointers and final state, which is ``CONTINUES`` unless the row ends a conversation."""
        backpointers = bytearray()
        final_states = np.full(len(kinds), CONTINUES)
        frontier = self._frontier
        for row, (kind, is_last_row) in enumerate(
            zip(kinds.tolist(), is_last.tolist())
        ):
            frontier, backpointer = self._advance(frontier, kind)
            backpointers.append(backpointer)
            if is_last_row:
                final_states[row], frontier = self._close(frontier), _INITIAL_FRONTIER
        self._frontier = frontier
        return bytes(backpointers), final_states

    def _advance(self, frontier: Frontier, kind: int) -> tuple[Frontier, int]:
        best = {}
        for rank, (prev_state, cost) in enumerate(frontier):
            for next_state, (edit_cost, edits) in self._moves[kind][prev_state].items():
                candidate = cost + edit_cost, (rank, edits), prev_state
                best[next_state] = min(best.get(next_state, candidate), candidate)
        min_cost = min(cost for cost, _, _ in best.values())
        cost_gaps = [
            (state, best[state][0] - min_cost)
            for state in sorted(best, key=lambda state: best[state][1])
        ]
        backpointer = sum(
            prev_state << 2 * next_state
            for next_state, (_, _, prev_state) in best.items()
        )
        return (
            tuple(
                (state, gap) for state, gap in cost_gaps if gap <= self._greatest_lead
            ),
            backpointer,
        )

    def _close(self, frontier: Frontier) -> int:
        return min(
            frontier,
            key=lambda entry: entry[1] + self.costs.insert * MISSING_TURNS[entry[0]],
        )[0]


def trace_back(
    backpointers: bytes, final_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the states before and after each row. ``final_states`` must include the state after the last row."""
    path, state = [], CONTINUES
    for backpointer, final_state in zip(
        reversed(backpointers), reversed(final_states.tolist())
    ):
        next_state = state if final_state == CONTINUES else final_state
        state = backpointer >> 2 * next_state & 3
        path.append((state, next_state))
    return tuple(np.array(path[::-1]).T)


def _moves(kind: int, state: int, costs: EditCosts) -> dict[int, tuple[int, str]]:
    """Map each state reachable in one row to its minimum cost and edits. Consecutive insertions are never optimal."""
    candidates = [(state, costs.delete, "D")]
    if kind != DOOMED:
        role_initial = ROLE_INITIALS[kind % TRUNCATED]
        penalty = costs.truncated * (kind >= TRUNCATED)
        if state == START and role_initial == "s":
            candidates.append((AFTER_SYSTEM, penalty, "K"))
        for from_state, cost, edits in (
            (state, penalty, ""),
            (_next_expected_state(state), penalty + costs.insert, "I"),
        ):
            role_matches = role_initial == _EXPECTED_ROLES[from_state]
            candidates.append(
                (
                    _next_expected_state(from_state),
                    cost + (0 if role_matches else costs.rerole),
                    edits + ("K" if role_matches else "R"),
                )
            )
    return {
        next_state: (cost, edits)
        for next_state, cost, edits in sorted(candidates, reverse=True)
    }


def _next_expected_state(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
