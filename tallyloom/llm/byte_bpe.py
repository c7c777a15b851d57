"""Byte-level BPE ids of whole texts with the tokenizers library.

The tokenizer never merges across a single space between words, so a text has the joined ids of its
words. Each distinct word is encoded once and kept; frequent ones stay when the store is full.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: One space between characters that are not white space always starts a new pre-token.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
CROWDED = re.compile(r"\s\s")
#: Words encoded as one text.
JOINED = 256
#: Characters of the words that are kept.
KEPT_CHARACTERS = 9_000_000


def taken(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The joined stretches of ``values`` that begin at ``starts``."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


class ByteBpe:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, model: str, kept_characters: int = KEPT_CHARACTERS):
        self._tokenizer, self._limit = Tokenizer.from_str(model), kept_characters
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Every character of a token's name stands for one byte.
        names = {number: name for name, number in self._tokenizer.get_vocab().items()}
        self._bytes = np.array([len(names.get(i, "")) for i in range(max(names) + 1)])
        self._keep({}, np.zeros(0, np.int32), np.zeros(0, np.int64))

    def _keep(self, known: dict[str, int], ids: np.ndarray, sizes: np.ndarray) -> None:
        self._known, self._ids, self._sizes = known, ids, sizes
        self._starts, self._used = np.cumsum(sizes) - sizes, np.zeros(len(sizes), np.int32)
        self._characters = sum(map(len, known))

    def _make_room(self) -> None:
        """Forget the words that were used in one call only, or all if that is not enough."""
        often = np.flatnonzero(self._used > 1)
        words = list(self._known)
        kept = {words[i]: n for n, i in enumerate(often.tolist())}
        if sum(map(len, kept)) > self._limit // 2:
            kept, often = {}, often[:0]
        self._keep(kept, taken(self._ids, self._starts[often], self._sizes[often]), self._sizes[often])

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces, and how many each has."""
        return self._joined([e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])

    @staticmethod
    def _joined(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(x) for x in found], np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words after one space: many are encoded as one text, and the ids cut apart by their bytes."""
        ids, _ = self._encode(["".join(words[i : i + JOINED]) for i in range(0, len(words), JOINED)])
        ends = np.cumsum([len(w.encode()) for w in words], dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(self._bytes[ids]), ends, side="right")
        return ids, np.diff(cuts, prepend=0)

    def _places(self, pieces: list[str]) -> np.ndarray:
        """Where distinct pieces are kept; new ones are encoded."""
        if self._characters > self._limit:
            self._make_room()
        at = np.fromiter(map(self._known.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = [pieces[i] for i in np.flatnonzero(at < 0).tolist()]
        if new:
            all_new = "".join(new)
            added = [token for token in self._added if token in all_new]
            words, alone = [], []
            for piece in new:
                joins = piece[:1] == " " and not piece[-1].isspace() and not (added and any(token in piece for token in added))
                (words if joins else alone).append(piece)
            found = [self._encode_words(words), self._encode(alone)]
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(np.concatenate([[0], found[0][1], found[1][1]]))[:-1].astype(np.int64)])
            self._ids = np.concatenate([self._ids, found[0][0], found[1][0]])
            self._sizes = np.concatenate([self._sizes, found[0][1], found[1][1]])
            self._used = np.concatenate([self._used, np.zeros(len(new), np.int32)])
            self._known.update(zip(words + alone, range(len(self._known), len(self._known) + len(new))))
            self._characters += sum(map(len, new))
            at[at < 0] = np.fromiter(map(self._known.__getitem__, new), np.int64, len(new))
        self._used[at] += 1
        return at

    def _pieces(self, text: str) -> list[str]:
        """Pieces that join to ``text``; added tokens may span spaces, so a text with one stays whole."""
        if any(token in text for token in self._added):
            return [text]
        parts = BOUNDARY.split(text)
        return [parts[0], *[" " + p for p in parts[1:]]]

    def _cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts, and how many each has."""
        if any(CROWDED.search(t) or t[:1] == " " or any(token in t for token in self._added) for t in texts):
            lists = [self._pieces(t) for t in texts]
            return pa.array(chain.from_iterable(lists), pa.string()), np.array([len(x) for x in lists], np.int64)
        lists = pc.split_pattern(pa.array(texts, pa.string()), " ")
        words, counts = lists.flatten(), np.asarray(lists.value_lengths(), np.int64)
        first = np.zeros(len(words), bool)
        first[np.cumsum(counts) - counts] = True
        return pc.if_else(pa.array(first), words, pc.binary_join_element_wise(" ", words, "")), counts

    def ids(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and how many each text has (null: none)."""
        if not texts:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        pieces, counts = self._cut([t or "" for t in texts])
        coded = pieces.dictionary_encode()
        at = self._places(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[np.asarray(coded.indices)]
        sizes = self._sizes[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return taken(self._ids, self._starts[at], sizes), np.diff(before[np.concatenate([[0], np.cumsum(counts)])])


@lru_cache(2)
def byte_bpe(model: str) -> ByteBpe:
    """One encoder per worker process, kept between tasks."""
    return ByteBpe(model)
