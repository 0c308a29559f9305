"""Acyclic automata that map runs of one to three words to their counts.

Every run is a path of three arcs: its words, then ``END`` where it is shorter. They are built from
sorted runs: all arcs of a state follow one another, so each state is complete when its last run
has come, and one with the arcs of an earlier state becomes that state. Counts are kept in the
order of the paths. The paths below each arc tell how many come before a walk's end, and with
that which count is its own. Words are 64-bit keys and states are told apart by 64-bit hashes.
"""

from __future__ import annotations

import pickle
from typing import NamedTuple

import numpy as np

from fraudscope.llm.arrays import GOLDEN, mix, within

#: Key, and code, of the end of a run.
END = 0
#: About how many runs are summed at a time.
RANGE_RUNS = 500_000


class Automaton(NamedTuple):
    """``words``: keys of the arcs in order; arcs name them by place. ``first``, ``to``: arcs of the start
    state and the states they reach. ``size2``, ``second``, ``to2``: how many arcs each of those states
    has, the arcs, and the states they reach. ``size3``, ``third``: arcs of the last states."""
    words: np.ndarray
    first: np.ndarray
    to: np.ndarray
    size2: np.ndarray
    second: np.ndarray
    to2: np.ndarray
    size3: np.ndarray
    third: np.ndarray
    counts: np.ndarray


def summed(runs: np.ndarray, counts: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of ``runs`` (three rows of word codes) in order, with their summed counts, if
    these are ``least`` or more. One range of first words is summed at a time, which bounds the memory."""
    if not len(counts):
        return runs, counts
    width, done = int(runs.max()) + 1, []
    edges = np.linspace(0, width, 2 + len(counts) // RANGE_RUNS).astype(np.int64)
    for low, high in zip(edges[:-1], edges[1:]):
        mine = np.flatnonzero((runs[0] >= low) & (runs[0] < high))
        if len(mine):
            kept, sums = _summed(runs[:, mine].astype(np.int64), counts[mine], width)
            done.append((kept[:, sums >= least].astype(np.int32), sums[sums >= least]))
    return np.concatenate([d[0] for d in done], axis=1), np.concatenate([d[1] for d in done])


def _summed(runs: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    pairs, pair = np.unique(runs[0] * width + runs[1], return_inverse=True)
    key = pair * width + runs[2]
    order = np.argsort(key)
    key = key[order]
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    pair, third = pairs[key[start] // width], key[start] % width
    return np.stack([pair // width, pair % width, third]), np.add.reduceat(counts[order], start)


def _registered(start: np.ndarray, *arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """States whose arcs begin at ``start``, those with equal arcs as one: the state that each
    becomes, the number of arcs of every state left, and these arcs."""
    sign = np.zeros(len(arcs[0]), np.uint64)
    for column in arcs:
        sign = mix(sign + column.astype(np.uint64) + GOLDEN)
    size = np.diff(np.r_[start, len(sign)])
    _, example, state = np.unique(mix(np.add.reduceat(sign, start) + size.astype(np.uint64)),
                                  return_index=True, return_inverse=True)
    at = np.repeat(start[example], size[example]) + within(size[example])
    return state, size[example], [column[at] for column in arcs]


def build(words: np.ndarray, runs: np.ndarray, counts: np.ndarray) -> Automaton:
    """The automaton of sorted distinct ``runs``, whose codes are places in the sorted ``words``."""
    used, codes = np.unique(runs, return_inverse=True)
    a, b, c = codes.reshape(3, -1)
    pair = np.flatnonzero(np.diff(a, prepend=-1) | np.diff(b, prepend=-1))
    to2, size3, (third,) = _registered(pair, c)
    a, b = a[pair], b[pair]
    head = np.flatnonzero(np.diff(a, prepend=-1))
    to, size2, (second, to2) = _registered(head, b, to2)
    return Automaton(words[used], a[head], to, size2, second, to2, size3, third, counts)


def listed(automaton: Automaton) -> np.ndarray:
    """All runs in order, as three rows of codes."""
    size = automaton.size2[automaton.to]
    arc = np.repeat((np.cumsum(automaton.size2) - automaton.size2)[automaton.to], size) + within(size)
    a, b, state = np.repeat(automaton.first, size), automaton.second[arc], automaton.to2[arc]
    size = automaton.size3[state]
    last = np.repeat((np.cumsum(automaton.size3) - automaton.size3)[state], size) + within(size)
    return np.stack([np.repeat(a, size), np.repeat(b, size), automaton.third[last]])


def union(automata: list[bytes], least: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, runs and summed counts of several stored automata, for runs that occur ``least`` times."""
    words = np.unique(np.concatenate([stored_words(a) for a in automata]))
    runs, counts = [], []
    for automaton in map(load, automata):
        runs.append(np.searchsorted(words, automaton.words).astype(np.int32)[listed(automaton)])
        counts.append(automaton.counts.astype(np.int32))
    joined = np.concatenate(runs, axis=1)
    runs.clear()
    return words, *summed(joined, np.concatenate(counts).astype(np.int64), least)


def compose(keys: np.ndarray, automaton: Automaton) -> np.ndarray:
    """The counts of runs given by the keys of their words (three rows); 0 for unknown ones."""
    known = np.ones(keys.shape[1], bool)

    def find(sorted_: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(sorted_, wanted), len(sorted_) - 1)
        known[:] &= sorted_[at] == wanted
        return at

    width, states2, states3 = len(automaton.words), len(automaton.size2), len(automaton.size3)
    a, b, c = (find(automaton.words, k) for k in keys)
    below = automaton.size3[automaton.to2]
    before = np.cumsum(below) - below
    start = np.cumsum(automaton.size2) - automaton.size2
    paths = np.add.reduceat(below, start)[automaton.to]
    root = find(automaton.first, a)
    state = automaton.to[root]
    arc = find(np.repeat(np.arange(states2), automaton.size2) * width + automaton.second, state * width + b)
    last_state = automaton.to2[arc]
    last = find(np.repeat(np.arange(states3), automaton.size3) * width + automaton.third, last_state * width + c)
    place = ((np.cumsum(paths) - paths)[root] + before[arc] - before[start[state]]
             + last - (np.cumsum(automaton.size3) - automaton.size3)[last_state])
    return np.where(known, automaton.counts[np.where(known, place, 0)], 0)


def dump(automaton: Automaton) -> bytes:
    """The automaton as bytes, each part in the narrowest type that holds it."""
    return pickle.dumps([part.astype(np.min_scalar_type(part.max())) for part in automaton], protocol=5)


def load(data: bytes) -> Automaton:
    words, *rest = pickle.loads(data)
    return Automaton(words.astype(np.uint64), *(part.astype(np.int64) for part in rest))


def stored_words(data: bytes) -> np.ndarray:
    """The words of a stored automaton."""
    return pickle.loads(data)[0].astype(np.uint64)


def singles(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the runs of one word in a stored automaton, in order."""
    automaton = load(data)
    runs = listed(automaton)
    alone = automaton.words[runs[1]] == END
    return automaton.words[runs[0, alone]], automaton.counts[alone]
