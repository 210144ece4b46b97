"""Token ids of whole batches of texts, working out each distinct word once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from dailyfacts.llm import textarrays as ta

#: Distinct words kept from one batch to the next; beyond that the book starts afresh.
MOST_WORDS = 1_500_000


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions of all stretches start[i] to start[i] + length[i], one stretch after another."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


class CodeBook:
    """Remembers the ids of words that ``encode`` has given.

    ``encode(words, rows)`` returns the ids of the named words in one array, and
    how many each word has.
    """

    def __init__(self, encode: Callable[[ta.Words, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> None:
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._keys, self._start, self._length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def ids(self, words: ta.Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in their order, and where each text's ids start."""
        if not len(words.start):
            return np.zeros(0, np.int32), np.zeros(len(words.first), np.int64)
        keys, row, place = np.unique(ta.hash_words(words), return_index=True, return_inverse=True)
        if len(self._keys) > MOST_WORDS:
            self._clear()
        new = ~np.isin(keys, self._keys, assume_unique=True)
        if new.any():
            ids, length = self._encode(words, row[new])
            start = len(self._ids) + np.cumsum(length) - length
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            merged = np.concatenate([self._keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self._keys = merged[order]
            self._start, self._length = np.concatenate([self._start, start])[order], np.concatenate([self._length, length])[order]
        at = np.searchsorted(self._keys, keys)[place]
        ends = np.r_[0, np.cumsum(self._length[at])]
        return self._ids[spread(self._start[at], self._length[at])], ends[words.first]
