"""Probabilistic automata inferred from example strings (the ALERGIA method).

The examples form a prefix tree whose states count how often each character class
follows and how often a string ends. States whose frequencies agree within the
Hoeffding bound, all the way down, are merged. The automaton that remains
generalises the examples and gives any string a likelihood.
"""

from __future__ import annotations

import math
from collections import deque
from dataclasses import dataclass, field

CLASSES = {**dict.fromkeys("0123456789", 0), **dict.fromkeys("abcdef", 1), **dict.fromkeys("ghijklmnopqrstuvwxyz", 2),
           **dict.fromkeys("ABCDEF", 3), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", 4)}
SYMBOL_CLASS = 5
CLASS_SHARE = (10 / 68, 6 / 68, 20 / 68, 6 / 68, 20 / 68, 6 / 68)


@dataclass
class State:
    """How often strings passed here, ended here, and went on with each class."""
    total: int = 0
    ends: int = 0
    counts: dict[int, int] = field(default_factory=dict)
    next: dict[int, State] = field(default_factory=dict)


def classes(text: str) -> list[int]:
    return [CLASSES.get(c, SYMBOL_CLASS) for c in text]


def prefix_tree(examples: list[str]) -> State:
    root = State()
    for example in examples:
        state = root
        state.total += 1
        for symbol in classes(example):
            state.counts[symbol] = state.counts.get(symbol, 0) + 1
            state = state.next.setdefault(symbol, State())
            state.total += 1
        state.ends += 1
    return root


def compatible(a: State, b: State, alpha: float) -> bool:
    """Whether two states, and those below them, have frequencies that may come
    from one distribution."""
    bound = math.sqrt(0.5 * math.log(2 / alpha))
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        limit = bound * (a.total ** -0.5 + b.total ** -0.5)
        if abs(a.ends / a.total - b.ends / b.total) > limit:
            return False
        for symbol in a.counts.keys() | b.counts.keys():
            if abs(a.counts.get(symbol, 0) / a.total - b.counts.get(symbol, 0) / b.total) > limit:
                return False
            if symbol in a.next and symbol in b.next:
                todo.append((a.next[symbol], b.next[symbol]))
    return True


def fold(a: State, b: State) -> None:
    """Adds the tree under `b` to the automaton at `a`."""
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        a.total += b.total
        a.ends += b.ends
        for symbol, count in b.counts.items():
            a.counts[symbol] = a.counts.get(symbol, 0) + count
            if symbol in a.next:
                todo.append((a.next[symbol], b.next[symbol]))
            else:
                a.next[symbol] = b.next[symbol]


def infer(examples: list[str], alpha: float = 0.05) -> State:
    """The automaton of the examples. States are visited breadth first; each is
    merged into the first settled state that it is compatible with, or settles."""
    root = prefix_tree(examples)
    settled, known = [root], {id(root)}
    todo = deque((root, symbol) for symbol in sorted(root.next))
    while todo:
        parent, symbol = todo.popleft()
        state = parent.next[symbol]
        if id(state) in known:
            continue
        match = next((s for s in settled if compatible(s, state, alpha)), None)
        if match is None:
            settled.append(state)
            known.add(id(state))
            todo.extend((state, s) for s in sorted(state.next))
        else:
            parent.next[symbol] = match
            fold(match, state)
            todo.extend((s, x) for s in settled for x in sorted(s.next) if id(s.next[x]) not in known)
    return root


def likelihood(automaton: State, text: str) -> float:
    """Mean log2 likelihood ratio per character against random characters: above
    0, the text fits the format better than chance. An unseen step counts as half
    an occurrence and starts again at the first state."""
    state, score = automaton, 0.0
    for symbol in classes(text):
        chance = max(state.counts.get(symbol, 0), 0.5) / max(state.total, 1)
        score += math.log2(chance / CLASS_SHARE[symbol])
        state = state.next.get(symbol, automaton)
    return score / max(1, len(text))
