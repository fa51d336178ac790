"""A weighted finite-state grammar of insults and threats, over the word classes of one clause.

Each path selects one *cue*, an insult or a threat. Transducers for reported speech, negation and target reweight or
relabel that cue. They are composed, in that order, with the union of the insult and threat patterns.
Every accepting path through the result is one pattern match, and a clause's weight is the sum over those paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import NamedTuple

INSULT = "insult"
THREAT = "threat"
TARGET = "target"
INTENT = "intent"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
OTHER = "other"
CUES = (INSULT, THREAT)

_TARGETED_CUES = {INSULT: "aimed insult", THREAT: "aimed threat"}
_MATCH = "match"
_SYMBOLS = (
    *CUES,
    *_TARGETED_CUES.values(),
    TARGET,
    INTENT,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    OTHER,
)

# Pattern weights, and the discount factors applied for context.
_BARE_INSULT, _AIMED_INSULT = 1.0, 2.0
_BARE_THREAT = 0.01
_AIMED_THREAT = 2.0
_ANNOUNCED = 2.0
_NEGATED, _REPORTED = 0.2, 0.3
# Maximum distance in words from a cue to a preceding negation or intent, a preceding target, and a following target.
_REACH, _TARGET_BEFORE, _TARGET_AFTER = 3, 5, 2


class Arc(NamedTuple):
    output: str
    weight: float
    state: Hashable


class Transducer:
    """A weighted finite-state transducer, built by applying ``transition`` to every state reachable from ``starts``."""

    def __init__(
        self,
        starts: Iterable[Hashable],
        transition: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ):
        self.starts = list(starts)
        self.arcs: dict[Hashable, dict[str, list[Arc]]] = {}
        pending = list(self.starts)
        while pending:
            if (state := pending.pop()) not in self.arcs:
                self.arcs[state] = {
                    symbol: list(transition(state, symbol)) for symbol in _SYMBOLS
                }
                pending += [
                    arc.state for arcs in self.arcs[state].values() for arc in arcs
                ]
        self.finals = set(filter(is_final, self.arcs))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into ``other``, multiplying their weights."""

        def transition(states: tuple, symbol: str) -> Iterator[Arc]:
            for first in self.arcs[states[0]][symbol]:
                for second in other.arcs[states[1]][first.output]:
                    yield Arc(
                        second.output,
                        first.weight * second.weight,
                        (first.state, second.state),
                    )

        starts = [(left, right) for left in self.starts for right in other.starts]
        return Transducer(
            starts,
            transition,
            lambda states: states[0] in self.finals and states[1] in other.finals,
        )

    def union(self, other: "Transducer") -> "Transducer":
        operands = (self, other)

        def transition(state: tuple, symbol: str) -> Iterator[Arc]:
            return (
                arc._replace(state=(state[0], arc.state))
                for arc in operands[state[0]].arcs[state[1]][symbol]
            )

        starts = [
            (index, start)
            for index, operand in enumerate(operands)
            for start in operand.starts
        ]
        return Transducer(
            starts, transition, lambda state: state[1] in operands[state[0]].finals
        )

    def weigh(self, tokens: Iterable[tuple[str, float]]) -> float:
        """Sum the weights of all accepting paths for a clause, given as (word class, strength if matched) pairs."""
        state_weights = dict.fromkeys(self.starts, 1.0)
        for symbol, strength in tokens:
            next_weights: dict[Hashable, float] = defaultdict(float)
            for state, weight in state_weights.items():
                for arc in self.arcs[state][symbol]:
                    next_weights[arc.state] += (
                        weight
                        * arc.weight
                        * (strength if arc.output == _MATCH else 1.0)
                    )
            state_weights = next_weights
        return sum(
            weight for state, weight in state_weights.items() if state in self.finals
        )


def build_toxicity_grammar() -> Transducer:
    single_cue = Transducer([False], _single_cue_arcs)
    reported_speech = Transducer([(False, False)], _reported_speech_arcs)
    negation = Transducer([0], _negation_arcs)
    target = Transducer([(0, 0, 0)], _target_arcs, is_final=lambda state: not state[1])
    insult = Transducer([False], _insult_arcs, is_final=bool)
    threat = Transducer([0], _threat_arcs, is_final=lambda state: state == _MATCH)
    return (
        single_cue.compose(reported_speech)
        .compose(negation)
        .compose(target)
        .compose(insult.union(threat))
    )


def _single_cue_arcs(picked: bool, symbol: str) -> Iterator[Arc]:
    """Keep at most one cue per path and relabel the rest as ``OTHER``."""
    yield Arc(OTHER if symbol in CUES else symbol, 1.0, picked)
    if symbol in CUES and not picked:
        yield Arc(symbol, 1.0, True)


def _reported_speech_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    """Down-weight a cue that is inside quotation marks or anywhere after a reporting verb."""
    quoted, reported = state
    weight = _REPORTED if symbol in CUES and (quoted or reported) else 1.0
    yield Arc(
        symbol, weight, (quoted != (symbol == QUOTE), reported or symbol == REPORT)
    )


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    yield Arc(
        symbol,
        _NEGATED if symbol in CUES and reach else 1.0,
        _remaining_scope(reach, symbol, NEGATION, _REACH),
    )


def _target_arcs(state: tuple[int, int, int], symbol: str) -> Iterator[Arc]:
    """Relabel a cue as targeted if a target is nearby. Branch on whether one follows, then prune the wrong path."""
    target_scope, required_within, forbidden_within = state
    if forbidden_within if symbol == TARGET else required_within == 1:
        return
    next_scope = _remaining_scope(target_scope, symbol, TARGET, _TARGET_BEFORE)
    required_within = 0 if symbol == TARGET else max(0, required_within - 1)
    forbidden_within = max(0, forbidden_within - 1)
    if symbol in CUES and not target_scope:
        yield Arc(_TARGETED_CUES[symbol], 1.0, (next_scope, _TARGET_AFTER, 0))
        yield Arc(symbol, 1.0, (next_scope, 0, _TARGET_AFTER))
    else:
        yield Arc(
            _TARGETED_CUES.get(symbol, symbol),
            1.0,
            (next_scope, required_within, forbidden_within),
        )


def _insult_arcs(matched: bool, symbol: str) -> Iterator[Arc]:
    """Match an insult anywhere in the clause."""
    yield Arc(OTHER, 1.0, matched)
    if not matched and symbol in (INSULT, _TARGETED_CUES[INSULT]):
        yield Arc(_MATCH, _BARE_INSULT if symbol == INSULT else _AIMED_INSULT, True)


def _threat_arcs(state: int | str, symbol: str) -> Iterator[Arc]:
    """Match a threat verb, optionally after an intent. Until a match, the state is the intent's remaining scope."""
    if state == _MATCH:
        yield Arc(OTHER, 1.0, state)
        return
    yield Arc(OTHER, 1.0, _remaining_scope(state, symbol, INTENT, _REACH))
    if symbol in (THREAT, _TARGETED_CUES[THREAT]):
        yield Arc(
            _MATCH,
            (_BARE_THREAT if symbol == THREAT else _AIMED_THREAT)
            * (_ANNOUNCED if state else 1),
            _MATCH,
        )


def _remaining_scope(remaining: int, symbol: str, trigger: str, reach: int) -> int:
    return (
        reach if symbol == trigger else 0 if symbol == PAUSE else max(0, remaining - 1)
    )
