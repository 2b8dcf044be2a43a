"""Variable-length integer rows kept flat in numpy, and a cache of such rows per distinct word.

Most per-word work (token ids, token counts, word features) depends on the word alone, so a Python worker does it once
per distinct word and looks the rest up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def take(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The rows ``data[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    shift = np.repeat(starts - (ends - lengths), lengths)
    return data[shift + np.arange(total)]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts, and the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def regroup(lengths: np.ndarray, counts) -> np.ndarray:
    """Total length of each group, where group i holds the next ``counts[i]`` rows."""
    return np.diff(offsets(lengths)[np.cumsum(counts, dtype=np.int64)], prepend=0)


class WordRows:
    """A flat integer row for every distinct word seen, computed once by ``compute``.

    compute  takes a list of new words and returns (flat values, length of each row).
    limit    the cache is emptied when it holds more words than this; results do not depend on it.
    """

    def __init__(self, compute: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 400_000):
        self.compute, self.limit = compute, limit
        self.clear()

    def clear(self) -> None:
        self.index: dict = {}
        self.data, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rows_of(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """The rows of ``words`` one after another, and each row's length."""
        new = list(set(words).difference(self.index))
        if len(self.index) + len(new) > self.limit:
            self.clear()
            new = list(set(words))
        if new:
            data, lengths = self.compute(new)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.data) + offsets(lengths)[:-1]])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.data = np.concatenate([self.data, data])
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        return take(self.data, self.starts[at], self.lengths[at]), self.lengths[at]


def slices(texts: Iterable, size: int) -> Iterator[tuple[int, int]]:
    """Cut a list of texts (or null) into runs of about ``size`` characters or bytes, one text at least."""
    start = total = end = 0
    for end, text in enumerate(texts, 1):
        total += len(text or "")
        if total >= size:
            yield start, end
            start, total = end, 0
    if start < end:
        yield start, end


def int_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """An Arrow column of integer lists."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths).astype(np.int32)), pa.array(values))


def binaries(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow column of binary values cut from one flat array of bytes."""
    return pa.Array.from_buffers(pa.binary(), len(lengths),
                                 [None, pa.py_buffer(offsets(lengths).astype(np.int32)), pa.py_buffer(data)])
