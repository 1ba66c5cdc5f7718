"""The words of many texts at once, as flat arrays over the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32


class Tokens(NamedTuple):
    """Words in text order, their strings packed one after another without gaps."""

    per_text: np.ndarray  # how many words each text has
    opens: np.ndarray     # whether a word is the first of its text, or follows a breaking character
    ends: np.ndarray      # where each word's bytes end in ``letters``; the first entry is 0
    letters: np.ndarray

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """A number for every word, and the distinct words in the order of their numbers."""
        words = pa.Array.from_buffers(pa.string(), len(self.opens), [
            None, pa.py_buffer(self.ends.astype(np.int32)), pa.py_buffer(self.letters)])
        found = words.dictionary_encode()
        return found.indices.to_numpy().astype(np.int64), found.dictionary


def parts(column: pa.Array, most_bytes: int = 1 << 23) -> Iterator[tuple[int, int]]:
    """(first row, rows) of runs of texts that hold about ``most_bytes``; a longer text is a run of its own."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    start = 0
    while start < len(column):
        rows = max(1, int(np.searchsorted(ends, ends[start] + most_bytes, side="right")) - 1 - start)
        yield start, rows
        start += rows


def tokenise(texts: pa.Array, breaks: bytes = b"", spaces: bytes = SPACES, lower: bool = False) -> Tokens:
    """Split texts at ``spaces`` and ``breaks``; nulls have no words.  ``lower`` reads A-Z as a-z."""
    texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]: bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.ones(256, bool)
    inside[list(spaces + breaks)] = False
    inside = inside[data]

    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    ends = np.concatenate([[0], np.cumsum(np.flatnonzero(last) + 1 - starts)])

    before = np.searchsorted(starts, bounds)
    opens = np.zeros(len(starts), bool)
    opens[before[:-1][np.diff(before) > 0]] = True
    if breaks:
        breaking = np.zeros(256, bool)
        breaking[list(breaks)] = True
        after = np.searchsorted(starts, np.flatnonzero(breaking[data]))
        opens[after[after < len(starts)]] = True
    letters = data[inside]
    return Tokens(np.diff(before), opens, ends, LOWER[letters] if lower else letters)
