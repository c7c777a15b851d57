"""Encoding texts through a tokenizer once per distinct piece.

A tokenizer that never merges across certain boundaries gives a text the joined ids of the
pieces between them. Most pieces are words that recur, so each is encoded once and looked
up after that.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np


class PieceCache:
    """Token ids of pieces; it starts anew when it holds over ``limit`` characters."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 6_000_000):
        self._encode, self._limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self._known: dict[str, int] = {}
        self._characters = 0
        self._ids, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def ids(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Texts as lists of pieces -> all their ids, and how many each text has."""
        if self._characters > self._limit:
            self.clear()
        pieces = list(chain.from_iterable(texts))
        if new := list(set(pieces) - self._known.keys()):
            found = self._encode(new)
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._characters += sum(map(len, new))
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.int32)])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(x) for x in found])])
        at = np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces))
        sizes = self._ends[at + 1] - self._ends[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._ends[at] - before[:-1], sizes) + np.arange(before[-1])]
        bounds = before[np.concatenate([[0], np.cumsum([len(x) for x in texts], dtype=np.int64)])]
        return ids, np.diff(bounds)
