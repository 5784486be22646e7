"""A minimal acyclic automaton over frequent words, stored in one file that is memory-mapped.

Words that share endings share states. The outputs along a word's path add up
to its position among the words, which selects its output values.
"""

from __future__ import annotations

import mmap
from bisect import bisect_left

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]], path: str) -> None:
    """Write the automaton of non-empty ``entries`` (word: ids) to ``path``."""
    words = sorted(entries)
    register: dict[tuple, int] = {}
    arcs: list[tuple] = []          # per state: (final, ((byte, target), ...))
    below: list[int] = []           # per state: words that end in or below it
    open_states: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(open_states) > depth:
            final, out = open_states.pop()
            key = (final, tuple(out))
            state = register.get(key)
            if state is None:
                state = register[key] = len(arcs)
                arcs.append(key)
                below.append(final + sum(below[t] for _, t in out))
            if open_states:
                open_states[-1][1][-1] = (open_states[-1][1][-1][0], state)

    last = b""
    for word in words:
        same = 0
        while same < min(len(last), len(word)) and last[same] == word[same]:
            same += 1
        close(same + 1)
        for byte in word[same:]:
            open_states[-1][1].append((byte, -1))
            open_states.append([False, []])
        open_states[-1][0] = True
        last = word
    close(0)
    first, labels, targets, skipped = [0], [], [], []
    for final, out in arcs:
        before = int(final)
        for byte, target in out:
            labels.append(byte)
            targets.append(target)
            skipped.append(before)
            before += below[target]
        first.append(len(labels))
    offsets = np.cumsum([0, *[len(entries[w]) for w in words]])
    parts = [np.array(x, "<u4") for x in (first, targets, skipped, [a[0] for a in arcs], offsets,
                                          [i for w in words for i in entries[w]])]
    with open(path, "wb") as file:
        file.write(np.array([*[len(p) for p in parts], len(labels)], "<u4").tobytes())
        for part in parts:
            file.write(part.tobytes())
        file.write(bytes(labels))


class Lexicon:
    """Read-only view of a compiled file; processes of one machine share its pages."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            view = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        sizes, at, parts = view[:28].cast("I").tolist(), 28, []
        for size in sizes[:6]:
            parts.append(view[at:at + 4 * size].cast("I"))
            at += 4 * size
        self._first, self._targets, self._skipped, self._final, self._offsets, self._ids = parts
        self._labels = view[at:at + sizes[6]]

    def get(self, word: bytes) -> list[int] | None:
        """The ids stored for a word, or None."""
        first, labels = self._first, self._labels
        state, position = len(first) - 2, 0
        for byte in word:
            end = first[state + 1]
            arc = bisect_left(labels, byte, first[state], end)
            if arc == end or labels[arc] != byte:
                return None
            position += self._skipped[arc]
            state = self._targets[arc]
        if not self._final[state]:
            return None
        return self._ids[self._offsets[position]:self._offsets[position + 1]].tolist()
