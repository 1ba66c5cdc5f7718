"""Periodic runs in texts: stretches of words that repeat themselves four times or more.

Runs are found by string synchronising sets, at one scale t for each power of two:

1. A position is selected if, of the windows of t words that start within the
   next t positions, the one with the smallest hash is its first or its last.
   The choice depends on the next 2t words only, so equal stretches have their
   selected positions in the same places, and there are few of them.
2. Windows that themselves repeat a period of at most t/4 are left out of the
   choice.  Their periods are known already, from the runs of the smaller scales.
3. In a run of period p, t <= p < 2t, every selected position is followed by one with
   an equal context of 2t words exactly p words later.  Neighbouring selected
   positions with equal contexts thus propose all periods, and each proposal is
   widened, word by word, to the whole run.

Every step works on all texts of a batch together, in time proportional to
their words and the logarithm of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.tokens import Tokens, parts, tokenise

PERIODS = 4     # the fewest repetitions that make a run
LEAST = 6       # words; shorter stretches are no runs
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
AT_ONCE = 1 << 22


def find_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` lists (start, length, period), by start and period, in words counted
    from 0: every stretch whose smallest period fits in four times or more, of
    at least six words, that cannot be widened.  ``collapsed`` is the text with
    one space between words and only the first period of each run left.  Null
    and blank texts have no words, no runs and an empty ``collapsed``.  Rows are
    independent, so repeated ids and null ids are all kept.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _found, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, rows in parts(batch.column(1)):
            part = batch.slice(start, rows)
            tokens = tokenise(part.column(1))
            owner, begin, length, period = text_runs(tokens.encoded()[0], tokens.per_text)
            listed = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=rows))]).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(a) for a in (begin, length, period)], ["start", "length", "period"])
            first = np.cumsum(tokens.per_text) - tokens.per_text
            repeats = _covered(first[owner] + begin + period, length - period, len(tokens.opens))
            yield pa.record_batch([part.column(0), pa.array(tokens.per_text), pa.ListArray.from_arrays(pa.array(listed), runs),
                                   _joined(tokens, ~repeats)], ["doc_id", "n_words", "runs", "collapsed"])


def text_runs(words: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs in texts of ``per_text`` numbered words, in this order."""
    order = np.argsort(-per_text, kind="stable")  # long texts first: each scale then needs only the beginning
    sizes = per_text[order]
    place = np.cumsum(sizes + 1) - sizes - 1      # every text is followed by a mark that occurs once
    flat = np.repeat(np.arange(len(order)) + (words.max() + 1 if len(words) else 0), sizes + 1)
    source = (np.cumsum(per_text) - per_text)[order]
    inside = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    flat[np.repeat(place, sizes) + inside] = words[np.repeat(source, sizes) + inside]

    found = [np.empty((3, 0), np.int64)]
    hashes, scale = _mixed(flat.astype(np.uint64)), 1
    while (texts := int(np.searchsorted(-sizes, -PERIODS * scale, side="right"))):
        size = int(place[texts - 1] + sizes[texts - 1] + 1)
        hashes = hashes[: size - scale + 1]
        contexts = _mixed(hashes[:-scale] * np.uint64(0x9E3779B97F4A7C15) + hashes[scale:])
        at = _selected(hashes, scale, np.concatenate(found, axis=1))
        found.append(_widened(flat, at, contexts[at], scale))
        hashes, scale = contexts, 2 * scale
    start, length, period = np.concatenate(found, axis=1)
    start, length, period = (a[length >= LEAST] for a in (start, length, period))
    text = np.searchsorted(place, start, side="right") - 1
    start = start - place[text]
    by_text = np.lexsort((period, start, order[text]))
    return order[text][by_text], start[by_text], length[by_text], period[by_text]


def _selected(hashes: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """The selected positions at a scale, given the hash of every window and the runs of smaller scales."""
    start, length, period = known[:, (PERIODS * known[2] <= scale) & (known[1] >= scale) & (known[0] < len(hashes))]
    hashes = np.where(_covered(start, length - scale + 1, len(hashes)), NEVER, hashes) if len(start) else hashes
    least, span = hashes, 1
    while span <= scale:
        step = min(span, scale + 1 - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return np.flatnonzero(((least == hashes[:-scale]) | (least == hashes[scale:])) & (least != NEVER))


def _widened(flat: np.ndarray, at: np.ndarray, contexts: np.ndarray, scale: int) -> np.ndarray:
    """Start, length and period of the runs that neighbouring equal contexts propose."""
    order = np.argsort(contexts, kind="stable")
    apart = at[order[1:]] - at[order[:-1]]
    same = (contexts[order[1:]] == contexts[order[:-1]]) & (apart >= scale) & (apart < 2 * scale)
    at, period = at[order[:-1][same]], apart[same]
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    # Proposals of one period that overlap are of one run, which goes on for less than a window on either side.
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (period[1:] != period[:-1]) | (at[1:] - at[:-1] > 2 * scale)
    low, high, period = at[new[:-1]], at[new[1:]] + 2 * scale, period[new[:-1]]
    rows = max(1, AT_ONCE // scale)
    for i in range(0, len(low), rows):
        part = slice(i, i + rows)
        low[part] -= _alike(flat, low[part] - 1, period[part], scale, -1)
        high[part] += _alike(flat, high[part], period[part], scale, 1)
    length = high + period - low
    keep = length >= PERIODS * period
    return np.stack([low, length, period])[:, keep]


def _alike(flat: np.ndarray, at: np.ndarray, period: np.ndarray, most: int, way: int) -> np.ndarray:
    """For how many words from each position on, up to ``most``, the word a period later is the same."""
    here = at[:, None] + way * np.arange(most)
    there = here + period[:, None]
    same = (here >= 0) & (there < len(flat))
    same &= flat[np.where(same, here, 0)] == flat[np.where(same, there, 1)]
    return np.where(same.all(axis=1), most, same.argmin(axis=1))


def _covered(start: np.ndarray, length: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the stretches."""
    change = np.bincount(start, minlength=size + 1) - np.bincount(start + length, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _joined(tokens: Tokens, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    owner = np.repeat(np.arange(len(tokens.per_text)), tokens.per_text)[kept]
    length = np.diff(tokens.ends)
    letters = tokens.letters[np.repeat(kept, length)]
    length = length[kept]
    spaced = np.ones(len(owner), np.int64)
    spaced[:1] = 0
    spaced[1:] = owner[1:] == owner[:-1]
    out = np.full(len(letters) + spaced.sum(), ord(" "), np.uint8)
    out[np.arange(len(letters)) + np.repeat(np.cumsum(spaced), length)] = letters
    sizes = np.bincount(owner, weights=length + spaced, minlength=len(tokens.per_text)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(out)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
