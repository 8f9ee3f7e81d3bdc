"""Periodic runs of words, found through string synchronising sets.

A run is a stretch of words that repeats with a period and cannot be extended.  For
each dyadic scale, hashes of short windows select positions that depend on the words
around them only, so that equal surroundings select equal positions.  Two selected
positions with equal context propose their distance as a period, and common extensions
to both sides give the run.  Stretches that repeat with a period far below the scale
select no positions: these are known from smaller scales by then.  Runs whose period
consists of such a stretch lie where two of them meet, and are proposed from there.

Words are compared by 64-bit hashes.

Defined cases: a null text has no words; runs never cross texts; rows without an id are
treated like any other, and so are repeated rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltflow.llm.suspects import covered
from meltflow.llm.tokens import IS_SPACE, Texts, Words, mixed, text_slices, words

MIN_WORDS = 12
#: Periods below this are found by comparing each word with the one so far ahead.
DIRECT = 3
_NONE = np.uint64(2**64 - 1)


class Runs(NamedTuple):
    """Words ``start:end`` repeat with ``period``."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(*(v[chosen] for v in self))


def _joined(parts: list[Runs]) -> Runs:
    """All runs once, each with its smallest period."""
    start, end, period = (np.concatenate(v) for v in zip(*parts))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    return Runs(start[first], end[first], period[first])


class Sequences:
    """Texts as sequences of codes, with hashes of all their windows of dyadic sizes."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        self.n = len(codes)
        lengths = np.diff(offsets)
        self.longest = int(lengths.max(initial=0))
        self.begin, self.end = np.repeat(offsets[:-1], lengths), np.repeat(offsets[1:], lengths)
        self.windows = [codes]
        while 2 << len(self.windows) - 1 <= self.longest:
            half, last = 1 << len(self.windows) - 1, self.windows[-1]
            pairs = last.copy()
            pairs[:-half] = mixed(last[:-half] * np.uint64(0x9E3779B97F4A7C15) + last[half:])
            self.windows.append(pairs)

    def ahead(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of equal words from two positions on, the left one first in the same text."""
        found = np.zeros(len(left), np.int64)
        for k in reversed(range(len(self.windows))):
            at = np.flatnonzero(right + found + (1 << k) <= self.end[left])
            equal = self.windows[k][left[at] + found[at]] == self.windows[k][right[at] + found[at]]
            found[at[equal]] += 1 << k
        return found

    def behind(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of equal words before two positions of one text."""
        found = np.zeros(len(left), np.int64)
        for k in reversed(range(len(self.windows))):
            at = np.flatnonzero(left - found - (1 << k) >= self.begin[left])
            back = found[at] + (1 << k)
            equal = self.windows[k][left[at] - back] == self.windows[k][right[at] - back]
            found[at[equal]] += 1 << k
        return found

    def extended(self, at: np.ndarray, period: np.ndarray) -> Runs:
        """The runs through the given positions and those one period further on."""
        start = at - self.behind(at, at + period)
        end = at + period + self.ahead(at, at + period)
        return Runs(start, end, period).where(end - start >= 2 * period)

    def short_runs(self, period: int) -> Runs:
        """All runs of one small period."""
        codes = self.windows[0]
        at = np.arange(max(0, self.n - period))
        equal = np.r_[False, (codes[at] == codes[at + period]) & (at + period < self.end[at]), False]
        edges = np.flatnonzero(equal[1:] != equal[:-1])
        start, end = edges[::2], edges[1::2] + period
        return Runs(start, end, np.full(len(start), period)).where(end - start >= 2 * period)

    def synchronising(self, level: int, known: Runs) -> np.ndarray:
        """Positions selected at the scale ``2 ** level``.

        A position is selected if one end of the window from it to one scale further on
        has the smallest hash there.  Hashes that lie in runs of at most a third of the
        scale do not count.
        """
        scale = 1 << level
        hashes = np.append(self.windows[level], np.full(2 * scale, _NONE))
        dense = known.where((3 * known.period <= scale) & (known.end - known.start >= scale))
        hashes[: self.n][covered(dense.start, dense.end - scale + 1, self.n)] = _NONE
        low = hashes
        for k in range(level):
            low = np.minimum(low[: -(1 << k)], low[1 << k :])
        low = np.minimum(low[: self.n], hashes[scale : scale + self.n])
        chosen = (low != _NONE) & ((hashes[: self.n] == low) | (hashes[scale : scale + self.n] == low))
        return np.flatnonzero(chosen & (np.arange(self.n) + 2 * scale <= self.end))

    def proposed(self, level: int, known: Runs) -> Runs:
        """Runs with periods from three to six times the scale, from selected positions with equal context."""
        scale = 1 << level
        at = self.synchronising(level, known)
        context = mixed(self.windows[level + 1][at] + self.begin[at].astype(np.uint64))
        order = np.argsort(context, kind="stable")
        at, context = at[order], context[order]
        found, step = [Runs(*np.zeros((3, 0), np.int64))], 1
        live = np.arange(len(at))
        while len(live := live[live + step < len(at)]):
            period = at[live + step] - at[live]
            live = live[near := (context[live + step] == context[live]) & (period < 6 * scale)]
            period = period[near]
            far = period >= 3 * scale
            found.append(self.extended(at[live[far]], period[far]))
            step += 1
        return _joined(found)

    def meeting(self, known: Runs) -> Runs:
        """Runs across the place where two runs of one smaller period touch."""
        order = np.lexsort((known.start, known.period, self.begin[known.start]))
        first, second = known.where(order[:-1]), known.where(order[1:])
        touch = (first.period == second.period) & (second.start <= first.end) & (self.begin[first.start] == self.begin[second.start])
        first, second = first.where(touch), second.where(touch)
        step = np.arange(first.period.sum()) - np.repeat(np.cumsum(first.period) - first.period, first.period)
        pair = np.repeat(np.arange(len(first.period)), first.period)
        anchor = (second.start + second.period)[pair]
        source = first.start[pair] + step
        same = self.ahead(source, anchor) >= first.period[pair]
        pair, anchor, source = pair[same], anchor[same], source[same]
        small = first.period[pair]
        times = (anchor - source - 1) // small
        all_times = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        which = np.repeat(np.arange(len(times)), times)
        period = (anchor - source)[which] - all_times * small[which]
        return self.extended(anchor[which] - period, period)

    def runs(self) -> Runs:
        """Every run of at least two periods, with its smallest period, in order of start."""
        if not self.n:
            return Runs(*np.zeros((3, 0), np.int64))
        found = _joined([self.short_runs(p) for p in range(1, DIRECT)])
        level = 0
        while 6 << level <= self.longest:
            found = _joined([found, self.proposed(level, found)])
            level += 1
        return _joined([found, self.meeting(found)]) if len(found.start) > 1 else found


def word_runs(found: Words, min_words: int) -> Runs:
    """The runs of at least ``min_words`` words in some texts, by start, then period."""
    runs = Sequences(found.hashes, found.offsets).runs()
    runs = runs.where(runs.end - runs.start >= min_words)
    return runs.where(np.lexsort((runs.period, runs.start)))


def kept_words(texts: Texts, found: Words, kept: np.ndarray) -> pa.Array:
    """The chosen words of each text, joined by single spaces."""
    text = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))[kept]
    more = np.append(text[1:] == text[:-1], False)[: len(text)]
    held = covered(found.start[kept], found.end[kept] + more, len(texts.data))
    sizes = np.concatenate([[0], np.cumsum(held)])[texts.offsets]
    data = np.where(IS_SPACE[texts.data], np.uint8(32), texts.data)[held]
    return pa.Array.from_buffers(pa.large_string(), len(sizes) - 1, [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data)])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(id_col, n_words, runs, collapsed)`` for every row.

    ``runs`` lists start, length and period of each run in words.  ``collapsed`` holds
    the words that no run repeats: of each run only the first period stays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                found = words(part)
                runs = word_runs(found, min_words)
                first = found.offsets[np.searchsorted(found.offsets, runs.start, "right") - 1]
                repeated = covered(runs.start + runs.period, runs.end, len(found.start))
                listed = pa.StructArray.from_arrays(
                    [pa.array(v, pa.int64()) for v in (runs.start - first, runs.end - runs.start, runs.period)], ["start", "length", "period"]
                )
                cuts = pa.array(np.searchsorted(runs.start, found.offsets), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(part.first, part.last - part.first),
                    "n_words": np.diff(found.offsets).astype(np.int64),
                    "runs": pa.ListArray.from_arrays(cuts, listed),
                    "collapsed": kept_words(part, found, np.flatnonzero(~repeated)).cast(pa.string()),
                })

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)
