"""A word list as a minimal acyclic transducer in one memory-mapped file.

Words with equal endings share states.  Each transition carries how many words of the list come
before those that go through it; their sum along a word is its place in the list, where its token
ids are.  Many words walk the automaton at once, a byte each per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def minimal_automaton(words: list[bytes]) -> tuple[list[dict[int, int]], list[bool]]:
    """Transitions and finality of every state for ascending distinct words; state 0 is the start."""
    edges: list[dict[int, int]] = [{}]
    final = [False]
    known: dict[tuple, int] = {}
    path = [0]  # states of the last word, not yet merged with equal ones
    last = b""

    def merge(keep: int) -> None:
        while len(path) > keep + 1:
            state = path.pop()
            same = known.setdefault((final[state], *edges[state].items()), state)
            edges[path[-1]][last[len(path) - 1]] = same

    for word in words:
        common = 0
        while common < min(len(word), len(last)) and word[common] == last[common]:
            common += 1
        merge(common)
        for byte in word[common:]:
            edges.append({})
            final.append(False)
            edges[path[-1]][byte] = len(edges) - 1
            path.append(len(edges) - 1)
        final[path[-1]] = True
        last = word
    merge(0)
    return edges, final


def compile_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The transducer for words and their token ids, as one array of int32 to write to a file."""
    words = sorted(w for w in entries if w)
    edges, final = minimal_automaton(words)
    reached, number = [0], {0: 1}  # merged states are left out; 0 means no transition
    for state in reached:
        for to in edges[state].values():
            if to not in number:
                number[to] = len(number) + 1
                reached.append(to)
    letters = sorted({b for e in edges for b in e})
    letter = np.full(256, len(letters), np.int32)
    letter[letters] = np.arange(len(letters))
    width = len(letters) + 1
    step, skip = np.zeros((len(reached) + 1, width), np.int32), np.zeros((len(reached) + 1, width), np.int32)
    below: dict[int, int] = {}
    waiting = [0]
    while waiting:  # words below each state, the deepest first
        state = waiting[-1]
        missing = [to for to in edges[state].values() if to not in below]
        if missing:
            waiting += missing
            continue
        waiting.pop()
        total = int(final[state])
        for byte, to in sorted(edges[state].items()):
            step[number[state], letter[byte]], skip[number[state], letter[byte]] = number[to], total
            total += below[to]
        below[state] = total
    ends = np.zeros(len(reached) + 1, np.int32)
    ends[[number[s] for s in reached]] = [final[s] for s in reached]
    ids = [entries[w] for w in words]
    bound = np.cumsum([0, *map(len, ids)])
    head = [len(ends), width, len(words)]
    return np.concatenate([head, letter, step.ravel(), skip.ravel(), ends, bound, *ids]).astype(np.int32)


@dataclass
class Lexicon:
    letter: np.ndarray
    step: np.ndarray
    skip: np.ndarray
    ends: np.ndarray
    bound: np.ndarray
    ids: np.ndarray

    @classmethod
    def open(cls, path: str) -> Lexicon:
        raw = np.memmap(path, np.int32, "r")
        states, width, words = raw[:3]
        sizes = [256, states * width, states * width, states, words + 1]
        letter, step, skip, ends, bound, ids = np.split(raw[3:], np.cumsum(sizes))
        return cls(letter, step.reshape(states, width), skip.reshape(states, width), ends, bound, ids)

    def places(self, words: list[bytes]) -> np.ndarray:
        """Place of each word in the list, or -1."""
        size = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        start = np.cumsum(size) - size
        state, place = np.ones(len(words), np.int64), np.zeros(len(words), np.int64)
        going = np.flatnonzero(size)
        at = 0
        while len(going):
            letter = self.letter[data[start[going] + at]]
            place[going] += self.skip[state[going], letter]
            state[going] = self.step[state[going], letter]
            at += 1
            going = going[(size[going] > at) & (state[going] > 0)]
        return np.where(self.ends[state].astype(bool) & (size > 0), place, -1)
