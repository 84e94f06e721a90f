"""Best-fit-decreasing packing of lengths into windows of one size."""

from __future__ import annotations

from collections.abc import Sequence


class OpenWindows:
    """Windows that still have room, in a segment tree indexed by the room left.

    Each inner node counts the windows below it, so the tightest window that holds a
    piece is found in as many steps as the tree is high, however many are open.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, window: int) -> None:
        if room:
            self.windows[room].append(window)
            self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least ``need``."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: everything with more room lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.count[node]
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: Sequence[int], size: int) -> tuple[list[int], list[int], int]:
    """Window and offset of each piece, and the number of windows.

    Pieces must be 1 to ``size`` long.  Longest first, each goes into the fullest window
    that still holds it, or opens a new one; equal lengths keep their order.
    """
    window, offset = [0] * len(lengths), [0] * len(lengths)
    free, opened = OpenWindows(size), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[i])
        if found is None:
            found = size, opened
            opened += 1
        room, window[i] = found
        offset[i] = size - room
        free.add(room - lengths[i], window[i])
    return window, offset, opened
