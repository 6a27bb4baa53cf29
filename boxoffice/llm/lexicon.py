"""Minimal acyclic transducer: words with integer outputs in one shared-suffix automaton.

Every transition carries a number; the sum along a word's path is the word's output.
Outputs are pushed towards the start, so equal endings share their states. The tables are
plain arrays that can be saved and memory-mapped, and many words are looked up in step.
"""

from __future__ import annotations

import io
import os
import tempfile
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

#: Longer words are left out of the automaton, so that a lookup takes a bounded number of steps.
LONGEST = 32

#: Low bits of a transition that hold the next state's place; its output lies above them.
STATE_BITS = 36
STATE_MASK = (1 << STATE_BITS) - 1


@dataclass(frozen=True)
class Transducer:
    """Row s of `arcs` holds state s's transitions by symbol; state 0 accepts nothing.

    A transition is its output shifted by STATE_BITS plus the place of the next state's row.
    `symbols` numbers the bytes that occur in words; `final` is the output added when a word
    ends in a state, -1 where none ends.
    """

    symbols: np.ndarray
    arcs: np.ndarray
    final: np.ndarray
    start: int

    def outputs(self, data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Output of each word data[at:at + size], or -1 where the automaton has no such word."""
        found = np.full(len(at), -1, np.int64)
        coded = self.symbols[data]
        width, arcs = self.arcs.shape[1], self.arcs.reshape(-1)
        order = np.flatnonzero((size > 0) & (size <= LONGEST))
        length = size[order].astype(np.int8)
        order = order[np.argsort(-length, kind="stable")]
        longer = np.cumsum(np.bincount(length, minlength=LONGEST + 1)[::-1])[::-1]
        place = at[order].astype(np.int32)
        state = np.full(len(order), self.start * width, np.int64)
        total = np.zeros(len(order), np.int64)
        for k in range(LONGEST):
            # Words are ordered by length, so those with a byte k come first.
            n = longer[k + 1]
            if not n:
                break
            arc = arcs.take(state[:n] + coded.take(place[:n] + k))
            np.bitwise_and(arc, STATE_MASK, out=state[:n])
            arc >>= STATE_BITS
            total[:n] += arc
        ends = self.final[state // width]
        found[order] = np.where(ends >= 0, total + ends, -1)
        return found

    def to_bytes(self) -> dict[str, bytes]:
        """The tables in NumPy's file format, to be sent to executors."""
        packed = {}
        for name in ("symbols", "arcs", "final"):
            np.save(out := io.BytesIO(), getattr(self, name))
            packed[name] = out.getvalue()
        return packed | {"start": self.start}

    @staticmethod
    def mapped(packed: dict) -> Transducer:
        """Map the tables from an unnamed temporary file, so the page cache holds them, not the heap."""
        tables = {}
        for name in ("symbols", "arcs", "final"):
            handle, path = tempfile.mkstemp(suffix=".npy")
            try:
                with os.fdopen(handle, "wb") as out:
                    out.write(packed[name])
                tables[name] = np.load(path, mmap_mode="r")
            finally:
                os.unlink(path)
        return Transducer(**{k: v.view(np.ndarray) for k, v in tables.items()}, start=packed["start"])


def compile_words(outputs: Mapping[bytes, int]) -> Transducer:
    """Compile words with outputs of 0 or more into the minimal transducer."""
    words = sorted((w, n) for w, n in outputs.items() if 0 < len(w) <= LONGEST)
    used = sorted({b for w, _ in words for b in w})
    symbols = np.zeros(256, np.int16)
    symbols[used] = np.arange(1, len(used) + 1)
    known: dict[tuple, int] = {}

    def state_of(low: int, high: int, depth: int) -> tuple[int, int]:
        """State for the words low..high after `depth` bytes, and the output it hands to its caller."""
        ends, arcs = None, []
        if len(words[low][0]) == depth:
            ends, low = words[low][1], low + 1
        while low < high:
            byte, to = words[low][0][depth], low + 1
            while to < high and words[to][0][depth] == byte:
                to += 1
            arcs.append((byte, *state_of(low, to, depth + 1)))
            low = to
        least = min([n for *_, n in arcs] + ([ends] if ends is not None else []))
        key = (None if ends is None else ends - least, *((b, s, n - least) for b, s, n in arcs))
        return known.setdefault(key, len(known) + 1), least

    start, first = state_of(0, len(words), 0) if words else (0, 0)
    width = len(used) + 1
    arcs_by_state = np.zeros((len(known) + 1, width), np.int64)
    final = np.full(len(known) + 1, -1, np.int32)
    for (ends, *arcs), state in known.items():
        final[state] = -1 if ends is None else ends
        for byte, to, n in arcs:
            total = n + (first if state == start else 0)
            arcs_by_state[state, symbols[byte]] = total << STATE_BITS | to * width
    return Transducer(symbols, arcs_by_state, final, start)
