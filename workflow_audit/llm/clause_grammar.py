"""A weighted finite-state grammar for abusive clauses, composed from five small transducers.

The lexicon maps each word to a symbol. The transducers rewrite the symbols in sequence, and each may multiply the arc
weight. Their composition is compiled into a single transition table. A clause's score is the total weight of the arcs
that emit ``MATCH`` on its path, so "you are an idiot" scores 2, "what an idiot" 1, "he said you are an idiot" 0.5,
"you are not an idiot" 0.2 and "kill the process" 0. A match with a weight below 1 is *muted*: negated or reported speech.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum, auto
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Symbol(IntEnum):
    WORD = 0
    INSULT = auto()
    INTENSIFIER = auto()
    HARM = auto()
    PERISH = auto()
    INTENT = auto()
    TARGET = auto()
    OTHER = auto()
    QUANTIFIER = auto()
    SPEAKER = auto()
    NEGATOR = auto()
    REPORT = auto()
    OPEN = auto()
    CLOSE = auto()
    PAUSE = auto()
    STOP = auto()
    BREAK = auto()
    # Emitted only by transducers.
    ABUSE = auto()
    MENACE = auto()
    CURSE = auto()
    MATCH = auto()


# STOP ends a clause; BREAK ends a paragraph.
CLAUSE_BOUNDARIES = (Symbol.STOP, Symbol.BREAK)
INPUT_SYMBOLS = [symbol for symbol in Symbol if symbol <= Symbol.BREAK]


class Arc(NamedTuple):
    state: Hashable
    output: Symbol
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer that emits one output symbol per input symbol."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which consumes this transducer's output. States are paired and weights multiplied."""

        def arc(states: tuple[Hashable, Hashable], symbol: Symbol) -> Arc:
            first = self.arc(states[0], symbol)
            second = other.arc(states[1], first.output)
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer((self.start, other.start), arc)

    def restarted_by(self, *reset_symbols: Symbol) -> Transducer:
        def arc(state: Hashable, symbol: Symbol) -> Arc:
            return (
                Arc(self.start, symbol)
                if symbol in reset_symbols
                else self.arc(state, symbol)
            )

        return Transducer(self.start, arc)


def _insult_transition(is_intensified: bool, symbol: Symbol) -> Arc:
    """Rewrite ``INSULT`` as ``ABUSE``, with a higher weight directly after an intensifier or another insult."""
    if symbol is Symbol.INSULT:
        return Arc(True, Symbol.ABUSE, 1.5 if is_intensified else 1.0)
    return Arc(symbol is Symbol.INTENSIFIER, symbol)


def _threat_transition(reach: int, symbol: Symbol) -> Arc:
    """Rewrite ``HARM`` as ``MENACE`` and ``PERISH`` as ``CURSE`` within three words after ``INTENT``."""
    if symbol in (Symbol.HARM, Symbol.PERISH) and reach:
        return Arc(0, Symbol.MENACE if symbol is Symbol.HARM else Symbol.CURSE)
    return Arc(3 if symbol is Symbol.INTENT else max(reach - 1, 0), symbol)


def _target_transition(state: tuple[int, float], symbol: Symbol) -> Arc:
    """Emit ``MATCH`` for abuse, doubling its score if a target is up to four words before it or directly after it.

    ``HARM`` requires a following target and ``CURSE`` a preceding one. ``MENACE`` accepts either, as well as third
    parties, as in "kill all of them". The state holds the number of words left in the previous target's scope and the
    weight that the next target would add.
    """
    reach, pending_weight = state
    next_reach = max(reach - 1, 0)
    has_pending_threat = pending_weight >= 2
    if symbol is Symbol.TARGET:
        return (
            Arc((4, 0.0), Symbol.MATCH, pending_weight)
            if pending_weight
            else Arc((4, 0.0), symbol)
        )
    if symbol is Symbol.OTHER and has_pending_threat:
        return Arc((next_reach, 0.0), Symbol.MATCH, pending_weight)
    if symbol is Symbol.QUANTIFIER and has_pending_threat:
        return Arc((next_reach, pending_weight), symbol)
    if symbol is Symbol.ABUSE:
        return (
            Arc((reach, 0.0), Symbol.MATCH, 2.0)
            if reach
            else Arc((0, 1.0), Symbol.MATCH)
        )
    if symbol is Symbol.CURSE and reach:
        return Arc((next_reach, 0.0), Symbol.MATCH)
    if symbol is Symbol.MENACE and reach:
        return Arc((next_reach, 2.0), Symbol.MATCH)
    return Arc(
        (next_reach, {Symbol.MENACE: 3.0, Symbol.HARM: 1.5}.get(symbol, 0.0)), symbol
    )


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    """Scale matches by 0.1 within four words after a negator. A pause or a second negator ends the scope early."""
    if symbol in (Symbol.NEGATOR, Symbol.PAUSE):
        return Arc(4 if symbol is Symbol.NEGATOR and not reach else 0, symbol)
    if symbol is Symbol.MATCH and reach:
        return Arc(reach, symbol, 0.1)
    return Arc(max(reach - 1, 0), symbol)


def _reported_speech_transition(state: Symbol | None, symbol: Symbol) -> Arc:
    """Scale matches by 0.25 inside a quotation, which may span clauses, or after another person's reporting verb."""
    if symbol in (Symbol.OPEN, Symbol.CLOSE):
        return Arc(symbol if symbol is Symbol.OPEN else None, symbol)
    if state is Symbol.OPEN or (state is Symbol.REPORT and symbol is not Symbol.STOP):
        return Arc(state, symbol, 0.25 if symbol is Symbol.MATCH else 1.0)
    is_next_state = symbol is Symbol.SPEAKER or (
        symbol is Symbol.REPORT and state is not Symbol.SPEAKER
    )
    return Arc(symbol if is_next_state else None, symbol)


CASCADE = (
    Transducer(False, _insult_transition).restarted_by(*CLAUSE_BOUNDARIES),
    Transducer(0, _threat_transition).restarted_by(*CLAUSE_BOUNDARIES),
    Transducer((0, 0.0), _target_transition).restarted_by(*CLAUSE_BOUNDARIES),
    Transducer(0, _negation_transition).restarted_by(*CLAUSE_BOUNDARIES),
    Transducer(None, _reported_speech_transition).restarted_by(Symbol.BREAK),
)


class ClauseGrammar:
    """The composed cascade, compiled into a transition table over its reachable states."""

    def __init__(self, cascade: tuple[Transducer, ...] = CASCADE):
        composed = reduce(Transducer.then, cascade)
        states = [composed.start]
        state_ids = {composed.start: 0}
        self._next_states: list[list[int]] = []
        weights = []
        for state in states:
            arcs = [composed.arc(state, symbol) for symbol in INPUT_SYMBOLS]
            for arc in arcs:
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            self._next_states.append([state_ids[arc.state] for arc in arcs])
            weights.append([arc.weight * (arc.output is Symbol.MATCH) for arc in arcs])
        self._weights = np.array(weights)

    def match_weights(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight each symbol adds to its clause. Texts may be concatenated with ``BREAK`` as a separator."""
        transitions = self._next_states
        states = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        return self._weights[np.fromiter(states, np.int64, len(symbols)), symbols]
