"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps words to symbols. Five small transducers then process a clause in sequence: two
detect insults and threats, and three reweight them for targeting, negation and reported speech.
They are composed into a single transducer that needs one table lookup per word.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce
from itertools import accumulate

import numpy as np


class Symbol(IntEnum):
    WORD = 0
    INSULT = 1
    INTENSIFIER = 2
    INTENT = 3
    KILL = 4
    HARM = 5
    PERSON = 6
    OBJECT = 7
    REFLEXIVE = 8
    NEGATION = 9
    REPORT = 10
    QUOTE = 11
    PAUSE = 12
    END = 13
    # Emitted only by transducers, never by the lexicon.
    ABUSE = 14
    THREAT = 15


# The built-in lexicon for English, German, French and Spanish. An OBJECT is a pronoun that can
# precede its verb.
GRAMMAR_WORDS = {
    Symbol.INTENSIFIER: "such so complete total utter absolute damn fucking verdammter maldito",
    Symbol.INTENT: "will ll gonna going shall werde werden vais allons voy vamos",
    Symbol.KILL: "kill murder hang shoot stab strangle töten umbringen tuer matar",
    Symbol.HARM: "hurt beat punch rape destroy schlagen verletzen frapper golpear",
    Symbol.PERSON: "you your u he she they him her them du tu toi tú eres usted",
    Symbol.OBJECT: "dich euch te vous",
    Symbol.REFLEXIVE: "yourself yourselves",
    Symbol.NEGATION: "not no never nobody hardly nicht kein keine niemals pas jamais nunca",
    Symbol.REPORT: "said says wrote called calls claimed told shouted sagte nannte dit traité dijo",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : ( ) but however aber sondern mais pero",
    Symbol.END: ". ! ? ; … 。 ！ ？",
}

# Seed lexicon of common insults. The mild ones also have benign uses.
STRONG_INSULTS = (
    "idiot idiots moron morons imbecile cretin scumbag asshole bastard bitch dumbass"
    " arschloch dummkopf trottel connard abruti imbécile crétin idiota imbécil gilipollas"
)
MILD_INSULTS = (
    "stupid dumb fool loser losers pathetic worthless useless disgusting ugly scum trash garbage"
    " clown pig jerk creep dumm blöd stupide débile estúpido tonto"
)
INSULTS = dict.fromkeys(STRONG_INSULTS.split(), 1.0) | dict.fromkeys(
    MILD_INSULTS.split(), 0.4
)

# Number of words in the scope of a pronoun or negation.
_SCOPE_LENGTH = 5

Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer. ``arc`` returns the next state, output and weight."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which consumes this transducer's output. Weights multiply."""

        def composed_arc(states: tuple, symbol: Symbol) -> Arc:
            left_state, intermediate, left_weight = self.arc(states[0], symbol)
            right_state, output, right_weight = other.arc(states[1], intermediate)
            return (left_state, right_state), output, left_weight * right_weight

        return Transducer((self.start, other.start), composed_arc)


class ClauseGrammar:
    """The five composed transducers, compiled to lookup tables over the reachable states."""

    def __init__(self):
        fst = reduce(Transducer.then, TRANSDUCERS)
        states, state_ids = [fst.start], {fst.start: 0}
        self._next_state, weights = [], []
        for state in states:
            arcs = [fst.arc(state, symbol) for symbol in Symbol if symbol <= Symbol.END]
            for target, _, _ in arcs:
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
            self._next_state.append([state_ids[target] for target, _, _ in arcs])
            weights.append([weight * _is_attack(output) for _, output, weight in arcs])
        self._weights = np.array(weights)

    def weigh(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of the insult or threat that each symbol completes, or 0 if none."""
        state_path = accumulate(
            symbols.tolist(),
            lambda state, symbol: self._next_state[state][symbol],
            initial=0,
        )
        return self._weights[np.fromiter(state_path, np.int64, len(symbols)), symbols]


def _is_attack(symbol: Symbol) -> bool:
    return symbol in (Symbol.ABUSE, Symbol.THREAT)


def _ends_scope(symbol: Symbol) -> bool:
    return symbol in (Symbol.PAUSE, Symbol.END)


def _insult_transition(intensified: bool, symbol: Symbol) -> Arc:
    """Emit ABUSE for an insult, with a higher weight directly after an intensifier."""
    if symbol == Symbol.INSULT:
        return False, Symbol.ABUSE, 1.25 if intensified else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def _threat_transition(state: tuple, symbol: Symbol) -> Arc:
    """Emit THREAT for a combination of intent, a violent verb and a victim.

    Examples are "I will hurt you" and "je vais te tuer". Also matches "kill yourself".
    """
    has_intent, has_object, prev_verb = state
    is_violent = symbol in (Symbol.KILL, Symbol.HARM)
    is_victim = prev_verb is not None and symbol in (Symbol.PERSON, Symbol.OBJECT)
    urges_suicide = prev_verb == Symbol.KILL and symbol == Symbol.REFLEXIVE
    if urges_suicide or has_intent and (is_victim or has_object and is_violent):
        return (False, False, None), Symbol.THREAT, 3.0
    if _ends_scope(symbol):
        return (False, False, None), symbol, 1.0
    has_intent |= symbol == Symbol.INTENT
    has_object |= symbol == Symbol.OBJECT
    return (has_intent, has_object, symbol if is_violent else None), symbol, 1.0


def _target_transition(reach: int, symbol: Symbol) -> Arc:
    """Upweight abuse within the scope of a pronoun, since it targets a person."""
    if symbol in (Symbol.PERSON, Symbol.OBJECT):
        return _SCOPE_LENGTH, symbol, 1.0
    weight = 2.5 if reach and symbol == Symbol.ABUSE else 1.0
    return 0 if _ends_scope(symbol) else max(reach - 1, 0), symbol, weight


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    """Downweight an attack within the scope of a negation."""
    if symbol == Symbol.NEGATION:
        return _SCOPE_LENGTH, symbol, 1.0
    weight = 0.1 if reach and _is_attack(symbol) else 1.0
    return 0 if _ends_scope(symbol) else max(reach - 1, 0), symbol, weight


def _reported_speech_transition(state: tuple, symbol: Symbol) -> Arc:
    """Downweight an attack in quotes or after a reporting verb, as it is not the author's own."""
    is_reported, is_quoted = state
    if symbol == Symbol.END:
        return (False, False), symbol, 1.0
    if symbol == Symbol.QUOTE:
        return (False, not is_quoted), symbol, 1.0
    weight = 0.15 if (is_reported or is_quoted) and _is_attack(symbol) else 1.0
    return (
        (symbol == Symbol.REPORT or is_reported and symbol != Symbol.PAUSE, is_quoted),
        symbol,
        weight,
    )


# Listed in composition order. Each resets to its start state at the end of a clause.
TRANSDUCERS = (
    Transducer(False, _insult_transition),
    Transducer((False, False, None), _threat_transition),
    Transducer(0, _target_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)
