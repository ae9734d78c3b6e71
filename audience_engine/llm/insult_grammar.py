"""A weighted finite-state grammar of insulting and threatening clauses.

Small transducers each follow one concern through a text: a threat that waits
for its object, whom the clause addresses, whether a negation or someone's
reported speech is in force. Their composition follows all at once, and its arcs carry the
verdicts: the arc of an insult, or of the word that completes a threat, names the
kind of clause part found and adds its weight. So "you idiot", "not an idiot" and
"they said idiot" are told apart, and so are two insults in one clause.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass

# Symbols that words and marks become.
INSULT, THREAT, TARGET, OBJECT, NEGATION, REPORT, CONTRAST, COMMA, STOP, OTHER = "ivtonrb,.-"
SYMBOLS = (INSULT, THREAT, TARGET, OBJECT, NEGATION, REPORT, CONTRAST, COMMA, STOP, OTHER)

INSULTS = (
    "idiot", "idiots", "moron", "morons", "stupid", "loser", "losers", "scum", "trash", "clown", "pathetic",
    "worthless", "disgusting", "dumb", "fool", "imbecile",
    "dummkopf", "trottel", "abschaum", "widerlich", "erbärmlich", "wertlos",
    "imbécile", "crétin", "débile", "ordure", "abruti", "minable",
    "imbécil", "estúpido", "estúpida", "basura", "escoria", "patético", "inútil", "idiota",
)
THREATS = (
    "kill", "hurt", "beat", "destroy", "shoot", "stab", "strangle", "töten", "umbringen", "verprügeln",
    "tuer", "frapper", "détruire", "matar", "golpear", "destruir",
)
TARGETS = (
    "you", "your", "he", "she", "they", "him", "her", "them", "du", "ihr", "sie", "er",
    "tu", "toi", "il", "elle", "ils", "tú", "ti", "usted", "ustedes", "él", "ella", "ellos",
)
# Objects that may come before their verb.
OBJECTS = ("dich", "dir", "euch", "te", "vous")
CONTRASTS = ("but", "sondern", "aber", "mais", "sino", "pero")
NEGATIONS = ("not", "no", "never", "cannot", "nicht", "kein", "keine", "nie", "ne", "pas", "jamais", "nunca", "jamás")
REPORTS = (
    "said", "says", "wrote", "called", "claimed", "quoted", "sagte", "schrieb", "nannte", "dit", "écrit", "appelé",
    "dijo", "escribió", "llamó",
)

KNOWN = {
    word: symbol
    for words, symbol in (
        (TARGETS, TARGET), (OBJECTS, OBJECT), (CONTRASTS, CONTRAST), (NEGATIONS, NEGATION), (REPORTS, REPORT), (THREATS, THREAT), (INSULTS, INSULT),
    )
    for word in words
}
KNOWN |= dict.fromkeys(",;:", COMMA) | dict.fromkeys(".!?\n", STOP)
# Weight of a threat, and of an insult that the labels say nothing about.
DEFAULT_WEIGHT = 2.0

# "aren't" and the "n'" of "n'est" negate.
TOKEN = re.compile(r"\w+n['’]t\b|\bn['’]|\w+|[.,;:!?\n]")
NEGATED_ENDS = ("n't", "n’t", "n'", "n’")

KINDS = (
    "addressed_insult", "insult", "addressed_threat", "negated_insult", "reported_insult", "negated_threat",
    "reported_threat",
)
ADDRESSED, PLAIN, THREATENED, NEGATED, REPORTED, NEGATED_THREAT, REPORTED_THREAT = range(len(KINDS))


@dataclass(frozen=True)
class Transducer:
    """Arcs ``(state, symbol) -> state`` from state 0; without an arc the state stays, or becomes ``otherwise``."""

    arcs: dict[tuple[int, str], int]
    otherwise: int | None = None

    def next(self, state: int, symbol: str) -> int:
        return self.arcs.get((state, symbol), state if self.otherwise is None else self.otherwise)


MACHINES = (
    # A threat waits for its object, which must be the next word.
    Transducer({(0, THREAT): 1, (1, THREAT): 1}, otherwise=0),
    Transducer({(0, OBJECT): 1, (1, COMMA): 0, (1, STOP): 0}),
    Transducer({(0, TARGET): 1, (0, OBJECT): 1, (1, COMMA): 0, (1, STOP): 0}),
    # A negation lasts to the next comma or "but".
    Transducer({(0, NEGATION): 1, (1, COMMA): 0, (1, STOP): 0, (1, CONTRAST): 0}),
    # Reported speech lasts from the verb to the end of the sentence.
    Transducer({(0, REPORT): 1, (1, STOP): 0}),
)


def _verdict(states: tuple[int, ...], symbol: str) -> int | None:
    """The kind of insult or threat that is complete with this symbol, if any."""
    waiting, object_before, _, negated, reported = states
    if symbol == INSULT:
        return NEGATED if negated else REPORTED if reported else PLAIN
    if (symbol == THREAT and object_before) or (symbol in (TARGET, OBJECT) and waiting and not object_before):
        return NEGATED_THREAT if negated else REPORTED_THREAT if reported else THREATENED
    return None


def compose(machines: tuple[Transducer, ...]) -> tuple[list[dict[str, tuple[int, int | None]]], list[bool]]:
    """One machine that runs all of ``machines``.

    Its arcs lead from a symbol to the next state and the verdict on the way;
    the second list tells in which states the clause has a target.
    """
    states = [(0,) * len(machines)]
    number = {states[0]: 0}
    arcs: list[dict[str, tuple[int, int | None]]] = []
    waiting = deque(states)
    while waiting:
        here = waiting.popleft()
        arcs.append({})
        for symbol in SYMBOLS:
            after = tuple(m.next(s, symbol) for m, s in zip(machines, here, strict=True))
            if after not in number:
                number[after] = len(states)
                states.append(after)
                waiting.append(after)
            arcs[-1][symbol] = number[after], _verdict(here, symbol)
    return arcs, [bool(state[2]) for state in states]


ARCS, HAS_TARGET = compose(MACHINES)


class Lexicon(dict):
    """From a word to its symbol and weight; words are looked up once.

    ``learnt`` maps whole words, or stems ending in ``*``, to weights.
    """

    def __init__(self, learnt: dict[str, float], cached: int = 200_000):
        super().__init__()
        self.learnt, self.cached = learnt, cached
        self.stems = sorted({len(term) - 1 for term in learnt if term.endswith("*")})

    def __missing__(self, word: str) -> tuple[str, float]:
        if len(self) >= self.cached:
            self.clear()
        terms = [word, *(word[:size] + "*" for size in self.stems if len(word) >= size)]
        weight = max((self.learnt[term] for term in terms if term in self.learnt), default=None)
        if weight is not None:
            found = (INSULT, weight)
        else:
            symbol = NEGATION if word.endswith(NEGATED_ENDS) else KNOWN.get(word, OTHER)
            found = (symbol, DEFAULT_WEIGHT if symbol in (INSULT, THREAT) else 0.0)
        self[word] = found
        return found


def clause_weights(text: str, lexicon: Lexicon) -> list[float]:
    """The weight of all insults and threats of each of ``KINDS`` in a text."""
    total = [0.0] * len(KINDS)
    found = list(map(lexicon.__getitem__, TOKEN.findall(text.lower())))
    if not any(weight for _, weight in found):
        return total
    state, plain = 0, 0.0
    for symbol, weight in (*found, (STOP, 0.0)):
        if plain and symbol in (COMMA, STOP):
            # The target may stand behind the insult, so it is settled at the end of the clause.
            total[ADDRESSED if HAS_TARGET[state] else PLAIN] += plain
            plain = 0.0
        state, verdict = ARCS[state][symbol]
        if verdict == PLAIN:
            plain += weight
        elif verdict is not None:
            total[verdict] += weight if symbol == INSULT else DEFAULT_WEIGHT
    return total
