"""Orders strings of fixed width deep-shallow: quicksort by long characters first, blind tries for what still ties.

Most strings differ early. They are sorted by eight bytes at a time, and only
those that tie go on to the next eight, down to a shallow depth. Groups that
still tie there share a long prefix: if they aren't simply equal, a blind trie
puts them in order. It stores only where its strings branch, so a new string is
compared in full just once.
"""

from __future__ import annotations

import numpy as np

CHARACTER = 8
SHALLOW = 3


def lead(a: bytes, b: bytes) -> int:
    """Number of equal bytes at the start of two strings of equal length."""
    return len(a) - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


class BlindTrie:
    """Strings of equal length by their branching places; equal strings share a leaf."""

    def __init__(self, first: bytes, number: int):
        self.top: list | tuple = (first, [number])

    def add(self, string: bytes, number: int) -> None:
        # Nodes are lists of place and children by byte, leaves are tuples of string and numbers.
        path, node = [], self.top
        while isinstance(node, list):
            path.append(node)
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        leaf, numbers = node
        place = lead(string, leaf)
        if place == len(string):
            numbers.append(number)
            return
        above = [n for n in path if n[0] < place]
        below = path[len(above)] if len(above) < len(path) else node
        if isinstance(below, list) and below[0] == place:
            below[1][string[place]] = (string, [number])
            return
        branch = [place, {leaf[place]: below, string[place]: (string, [number])}]
        if above:
            above[-1][1][string[above[-1][0]]] = branch
        else:
            self.top = branch

    def numbers(self) -> list[int]:
        """Numbers of the strings in order."""
        out, left = [], [self.top]
        while left:
            node = left.pop()
            if isinstance(node, list):
                left += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                out += node[1]
        return out


def deep_shallow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of big-endian 8-byte characters, and the equal bytes between neighbours in that order (0 first)."""
    words = np.ascontiguousarray(words, np.uint64)
    count, width = words.shape
    order = np.argsort(words[:, 0], kind="stable")
    # Places whose row ties with the one before it, up to the current depth.
    tied = np.zeros(count, bool)
    tied[1:] = words[order[1:], 0] == words[order[:-1], 0]
    for depth in range(1, min(SHALLOW, width)):
        places = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(places):
            break
        group = np.cumsum(~tied)[places]
        rows = order[places]
        character = words[rows, depth]
        inner = np.lexsort((character, group))
        order[places] = rows[inner]
        character = character[inner]
        tied[places[1:]] &= character[1:] == character[:-1]
    starts = np.flatnonzero(~tied)
    sizes = np.diff(np.append(starts, count))
    starts, sizes = starts[sizes > 1], sizes[sizes > 1]
    if len(starts) and width > SHALLOW:
        places = np.flatnonzero(tied | np.append(tied[1:], False))
        deep = words[order[places], SHALLOW:]
        changed = np.zeros(len(places), bool)
        changed[1:] = (deep[1:] != deep[:-1]).any(1) & tied[places[1:]]
        unequal = np.add.reduceat(changed, np.append(0, np.cumsum(sizes)[:-1])) > 0
        for start, size in zip(starts[unequal].tolist(), sizes[unequal].tolist(), strict=True):
            rows = order[start:start + size]
            raw = words[rows, SHALLOW:].astype(">u8").tobytes()
            step = CHARACTER * (width - SHALLOW)
            trie = BlindTrie(raw[:step], 0)
            for number in range(1, size):
                trie.add(raw[number * step:(number + 1) * step], number)
            order[start:start + size] = rows[trie.numbers()]
    shared = np.zeros(count, np.int64)
    if count > 1:
        apart = words[order[1:]] ^ words[order[:-1]]
        first = (apart != 0).argmax(1)
        value = apart[np.arange(count - 1), first]
        equal = sum((value < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, CHARACTER))
        shared[1:] = np.where(value == 0, CHARACTER * width, CHARACTER * first + equal)
    return order, shared
