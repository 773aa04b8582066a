"""Pattern grammar for toxic speech, built by composing weighted finite-state transducers.

Each transducer reads a sentence's token classes, may rewrite them for the next transducer, and assigns a weight to
every arc. Weights multiply along a path. Emitting ``ATTACK`` starts a match, which later arcs keep scaling until the
next match starts. A sentence's score is the sum of its matches. For example, "you are an idiot" scores higher than
"idiot", which scores higher than "she said you are an idiot" and "you are not an idiot".
"""

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import reduce

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT CURSE HARM INTENT TARGET SELF NEGATION REPORT QUOTE PAUSE STOP ATTACK",
    start=0,
)
Step = Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]

HOSTILE_SYMBOLS = (Symbol.INSULT, Symbol.CURSE, Symbol.HARM)
# Weights of a harm verb in a threat and in ordinary usage, respectively.
MEANT_HARM, IDLE_HARM = 0.7, 0.05


class Transducer:
    """A deterministic transducer: ``arcs[state][symbol]`` holds the next state, output symbol and weight."""

    def __init__(self, transition: Step, start: Hashable = 0):
        """Build the transition table for all states reachable from ``start``, which becomes state 0."""
        states, state_ids = [start], {start: 0}
        self.arcs: list[list[tuple[int, int, float]]] = []
        for state in states:
            state_arcs = [transition(state, symbol) for symbol in Symbol]
            for next_state, _, _ in state_arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            self.arcs.append(
                [
                    (state_ids[next_state], int(output), weight)
                    for next_state, output, weight in state_arcs
                ]
            )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a single transducer equivalent to applying ``other`` to this transducer's output."""

        def transition(
            state: tuple[int, int], symbol: Symbol
        ) -> tuple[tuple[int, int], Symbol, float]:
            self_state, intermediate, self_weight = self.arcs[state[0]][symbol]
            other_state, output, other_weight = other.arcs[state[1]][intermediate]
            return (self_state, other_state), Symbol(output), self_weight * other_weight

        return Transducer(transition, (0, 0))

    def score(self, symbols: Iterable[int], severities: Iterable[float]) -> float:
        """Sum a sentence's match scores. Each match is initialized with the severity of its first word."""
        state = 0
        total = 0.0
        match_score = 0.0
        attack = int(Symbol.ATTACK)
        for symbol, severity in zip(symbols, severities):
            state, output, weight = self.arcs[state][symbol]
            if output == attack:
                total, match_score = total + match_score, severity
            match_score *= weight
        return total + match_score


def _remaining_scope(
    left: int, symbol: Symbol, trigger: Symbol, window_size: int
) -> int:
    """Return the number of tokens left in the window after the last ``trigger`` in the current clause."""
    return (
        window_size
        if symbol == trigger
        else 0 if symbol == Symbol.PAUSE else max(left - 1, 0)
    )


def negation(left: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Downweight hostile words that closely follow a negation."""
    return (
        _remaining_scope(left, symbol, Symbol.NEGATION, 3),
        symbol,
        0.1 if left and symbol in HOSTILE_SYMBOLS else 1.0,
    )


def reported_speech(mode: str, symbol: Symbol) -> tuple[str, Symbol, float]:
    """Downweight hostile words inside quotes or between a reporting verb and the end of its clause."""
    weight = 0.2 if mode != "direct" and symbol in HOSTILE_SYMBOLS else 1.0
    if symbol == Symbol.QUOTE:
        mode = "direct" if mode == "quoted" else "quoted"
    elif mode != "quoted":
        mode = {Symbol.REPORT: "reported", Symbol.PAUSE: "direct"}.get(symbol, mode)
    return mode, symbol, weight


def incitement(place: str, symbol: Symbol) -> tuple[str, Symbol, float]:
    """Treat a clause starting with a harm verb and "yourself" as a command, which needs no intent word."""
    if symbol == Symbol.SELF:
        return (
            "inside",
            Symbol.TARGET,
            MEANT_HARM / IDLE_HARM if place == "command" else 1.0,
        )
    if symbol == Symbol.PAUSE:
        return "opening", symbol, 1.0
    return (
        "command" if (place, symbol) == ("opening", Symbol.HARM) else "inside",
        symbol,
        1.0,
    )


def insult(left: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Emit ``ATTACK`` for an insult or, with less weight, a curse. Upweight one that directly follows another."""
    if weight := {Symbol.INSULT: 1.0, Symbol.CURSE: 0.3}.get(symbol):
        return 1, Symbol.ATTACK, 1.5 * weight if left else weight
    return 0, symbol, 1.0


def threat(left: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Emit ``ATTACK`` for a harm verb, with negligible weight unless it closely follows an intent word."""
    next_state = _remaining_scope(left, symbol, Symbol.INTENT, 4)
    if symbol == Symbol.HARM:
        return next_state, Symbol.ATTACK, MEANT_HARM if left else IDLE_HARM
    return next_state, symbol, 1.0


def target(
    state: tuple[int, int], symbol: Symbol
) -> tuple[tuple[int, int], Symbol, float]:
    """Triple an attack's weight, at most once, if a target appears shortly before or right after it."""
    target_scope, attack_scope = state
    is_targeted = (symbol == Symbol.ATTACK and target_scope) or (
        symbol == Symbol.TARGET and attack_scope
    )
    next_attack_scope = (
        0 if is_targeted else _remaining_scope(attack_scope, symbol, Symbol.ATTACK, 2)
    )
    return (
        (_remaining_scope(target_scope, symbol, Symbol.TARGET, 4), next_attack_scope),
        symbol,
        3.0 if is_targeted else 1.0,
    )


def build_toxicity_grammar() -> Transducer:
    start_states = {
        negation: 0,
        reported_speech: "direct",
        incitement: "opening",
        insult: 0,
        threat: 0,
        target: (0, 0),
    }
    return reduce(
        Transducer.compose,
        (Transducer(transition, start) for transition, start in start_states.items()),
    )
