"""Minimal acyclic transducers: sorted terms to their ordinals, and back.

States with equal continuations are one state, so common beginnings and endings
are stored once. Every arc knows how many terms sort before those that go
through it; the sum along a term's path is the term's ordinal.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    """Arc ``i`` leaves state ``arcs[i] >> 8`` by byte ``arcs[i] & 255`` for state ``targets[i] >> 1``.

    The lowest bit of a target tells whether a term may end there; ``skips`` counts the terms passed over.
    """

    arcs: np.ndarray
    targets: np.ndarray
    skips: np.ndarray

    def to_bytes(self) -> bytes:
        return np.concatenate([self.arcs, self.targets, self.skips]).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        return cls(*np.frombuffer(data, np.int64).reshape(3, -1))

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Ordinal of each term ``data[start:end]``, or -1 if it is not in the vocabulary."""
        found = np.full(len(starts), -1, np.int64)
        left, at = np.arange(len(starts)), starts.astype(np.int64)
        state = np.full(len(starts), self.arcs[-1] >> 8)
        ordinal = np.zeros(len(starts), np.int64)
        while len(left):
            wanted = state << 8 | data[at]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            alive = self.arcs[arc] == wanted
            left, at, ordinal, arc = left[alive], at[alive] + 1, ordinal[alive], arc[alive]
            ordinal += self.skips[arc]
            target = self.targets[arc]
            ended = at == ends[left]
            ends_here = ended & (target & 1 == 1)
            found[left[ends_here]] = ordinal[ends_here]
            left, at, ordinal, state = left[~ended], at[~ended], ordinal[~ended], target[~ended] >> 1
        return found

    def term(self, ordinal: int) -> bytes:
        """The term with this ordinal."""
        out, state = bytearray(), int(self.arcs[-1] >> 8)
        while True:
            begin, end = np.searchsorted(self.arcs, [state << 8, (state + 1) << 8])
            arc = begin + np.searchsorted(self.skips[begin:end], ordinal, "right") - 1
            ordinal -= int(self.skips[arc])
            out.append(int(self.arcs[arc]) & 255)
            state = int(self.targets[arc]) >> 1
            if ordinal == 0 and self.targets[arc] & 1:
                return bytes(out)


def build_transducer(terms: Iterable[bytes]) -> Transducer:
    """Build from distinct, non-empty terms in ascending order, one term at a time."""
    states: dict[tuple, int] = {}
    sizes: list[int] = []
    open_states: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    last = b""

    def close(depth: int) -> None:
        while len(open_states) > depth:
            final, arcs = open_states.pop()
            state = states.setdefault((final, *arcs), len(sizes))
            if state == len(sizes):
                sizes.append(final + sum(sizes[target >> 1] for _, target in arcs))
            if open_states:
                open_states[-1][1].append((last[len(open_states) - 1], state << 1 | final))

    for term in terms:
        shared = 0
        while shared < len(last) and shared < len(term) and last[shared] == term[shared]:
            shared += 1
        close(shared + 1)
        open_states.extend((False, []) for _ in range(len(term) - shared))
        open_states[-1] = (True, open_states[-1][1])
        last = term
    close(0)
    arcs, targets, skips = [], [], []
    for state, (final, *own) in enumerate(states):
        before = int(final)
        for byte, target in own:
            arcs.append(state << 8 | byte)
            targets.append(target)
            skips.append(before)
            before += sizes[target >> 1]
    return Transducer(*(np.array(x, np.int64) for x in (arcs, targets, skips)))
