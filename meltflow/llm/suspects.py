"""Passages that may occur in more than one place of a corpus, found block by block.

A passage is a window of ``length`` units, bytes or words.  Each window is known by the
smallest hash of the short grams in it, so that equal windows have equal marks, and
neighbouring windows mostly share one.  A window whose mark occurs once in the corpus
is unique, and only the others need a closer look.

Texts are dealt once to blocks of bounded size.  A block sends each of its marks once,
however many of its texts hold it, and later steps meet the same blocks again, so that
texts move only once and a place in them is two short numbers, the block and the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltflow.llm.frames import sorted_groups
from meltflow.llm.tokens import SpanHashes, Texts, text_slices, window_starts

SLICE_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20
#: Blocks that share a partition once there are more blocks than shuffle partitions.
BLOCKS_PER_PARTITION = 16

#: Gives the code of every unit of some texts, and where each text's units begin.
Units = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


class Places(NamedTuple):
    """Runs of windows: the text of each in its block, the first start there, and the number of windows."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def marked_runs(codes: np.ndarray, offsets: np.ndarray, length: int, gram: int, within: bool) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one mark.

    Gives the mark, the text, the first start within it, the number of windows, and, if
    ``within``, whether the marking gram occurs again, as it may within one run.
    """
    starts = window_starts(offsets, length)
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, bool))
    grams = low = SpanHashes(codes).windows(gram)
    reach, step = length - gram + 1, 1
    while 2 * step <= reach:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    if reach > step:
        low = np.minimum(low[: step - reach], low[reach - step :])
    marks = low[starts]
    text = np.searchsorted(offsets, starts, "right") - 1
    first = np.flatnonzero(np.r_[True, (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])])
    if not within:
        return marks[first], text[first], starts[first] - offsets[text[first]], np.diff(np.r_[first, len(starts)]), np.zeros(len(first), bool)
    grams = np.sort(grams)
    twice = np.append(grams[1:][grams[1:] == grams[:-1]], grams[-1:])
    doubled = twice[np.minimum(np.searchsorted(twice[:-1], marks[first]), len(twice) - 1)] == marks[first]
    doubled &= len(twice) > 1
    return marks[first], text[first], starts[first] - offsets[text[first]], np.diff(np.r_[first, len(starts)]), doubled


class Blocks:
    """The texts of a table, dealt to blocks by id and text (null: empty)."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str):
        text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
        size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        shuffled = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.count = 1 + size // BLOCK_BYTES
        self.partitions = max(min(self.count, shuffled), self.count // BLOCKS_PER_PARTITION)
        self.texts = self.dealt(
            docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("copy"), text.alias("text")).select(
                F.pmod(F.xxhash64("id", "copy"), F.lit(self.count)).cast("int").alias("block"), "id", "copy", "text"
            )
        )

    def dealt(self, rows: DataFrame, key: str = "block") -> DataFrame:
        return rows.repartition(self.partitions, key)

    def with_rows(self, rows: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """What ``work`` makes of each block's texts and its ``rows``."""
        return self.texts.groupBy("block").cogroup(self.dealt(rows).groupBy("block")).applyInArrow(work, schema)

    def repeated_marks(self, units: Units, length: int, gram: int, within: bool) -> DataFrame:
        """``(block, marks)``: the marks of each block that occur again.

        A mark has to occur in two texts, or just twice if ``within``.
        """
        buckets = self.partitions

        def sent(table: pa.Table) -> pa.Table:
            texts, _ = distinct_texts(table)
            found = []
            for part in text_slices(texts["text"].combine_chunks(), SLICE_BYTES):
                mark, text, _, _, doubled = marked_runs(*units(part), length, gram, within)
                order = np.lexsort((text, mark))
                mark, text, doubled = mark[order], text[order], doubled[order]
                head = np.flatnonzero(np.r_[True, mark[1:] != mark[:-1]][: len(mark)])
                again = np.zeros(len(mark), bool)
                again[1:] = (mark[1:] == mark[:-1]) & (within | (text[1:] != text[:-1]))
                found.append((mark[head], np.logical_or.reduceat(again | doubled, head) if len(head) else again))
            mark, known = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, bool))
            mark, known = once(mark, known)
            cell = (mark % np.uint64(buckets)).astype(np.int64) * 2 + known
            order = np.argsort(cell, kind="stable")
            edges = np.flatnonzero(np.diff(cell[order], prepend=-1))
            kinds = cell[order][edges]
            return pa.table({
                "bucket": pa.array(kinds // 2, pa.int32()), "known": pa.array(kinds % 2 > 0),
                "block": pa.array(np.full(len(kinds), table["block"][0].as_py()), pa.int32()),
                "marks": pa.ListArray.from_arrays(pa.array(np.r_[edges, len(mark)], pa.int32()), pa.array(mark[order].view(np.int64))),
            })

        def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in sorted_groups(batches, ["bucket"]):
                sizes = np.array([len(m) for m in group["marks"]])
                marks = np.concatenate(group["marks"])
                every, which, n = np.unique(marks, return_inverse=True, return_counts=True)
                again = n > 1
                again[which[np.repeat(group["known"].astype(bool), sizes)]] = True
                kept = again[which]
                ends = np.cumsum(kept)[np.cumsum(sizes) - 1]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array(group["block"], pa.int32()),
                    "marks": pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(marks[kept])),
                })

        return (
            self.dealt(self.texts.groupBy("block").applyInArrow(sent, "bucket int, known boolean, block int, marks array<long>"), "bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(judged, "block int, marks array<long>")
            .where(F.size("marks") > 0)
        )


def once(mark: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each mark once in order, and whether any of its places is known or it has several."""
    every, which, n = np.unique(mark, return_inverse=True, return_counts=True)
    again = n > 1
    again[which[known]] = True
    return every, again


def distinct_texts(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The texts with an id in order of id and copy, equal ones once, and which of them each row has (-1: none)."""
    rows = np.flatnonzero(table["id"].is_valid().to_numpy())
    ids = table["id"].fill_null(0).to_numpy()[rows]
    copies = table["copy"].to_numpy()[rows]
    order = np.lexsort((copies, ids))
    ids, copies = ids[order], copies[order]
    new = np.ones(len(order), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (copies[1:] != copies[:-1])
    text_of = np.full(table.num_rows, -1)
    text_of[rows[order]] = np.cumsum(new) - 1
    return table.take(pa.array(rows[order][new])), text_of


def suspect_runs(texts: pa.Table, marks: pa.Table, units: Units, length: int, gram: int) -> Iterator[tuple[Texts, Places]]:
    """Slices of a block's distinct texts with the runs whose marks are among ``marks``."""
    known = np.sort(marks["marks"].combine_chunks().flatten().to_numpy().view(np.uint64)) if marks.num_rows else np.zeros(0, np.uint64)
    for part in text_slices(texts["text"].combine_chunks(), SLICE_BYTES):
        mark, text, start, windows, _ = marked_runs(*units(part), length, gram, False)
        if len(known):
            chosen = known[np.minimum(np.searchsorted(known, mark), len(known) - 1)] == mark
        else:
            chosen = np.zeros(len(mark), bool)
        yield part, Places(part.first + text[chosen], start[chosen], windows[chosen])


def removed_runs(gone: pa.Table, texts: int) -> tuple[Places, np.ndarray]:
    """The runs of ``gone`` in order of their text, and where those of each text begin."""
    text, start, windows = (gone[c].to_numpy().astype(np.int64) for c in ("text", "start", "windows"))
    order = np.argsort(text, kind="stable")
    return Places(text[order], start[order], windows[order]), np.searchsorted(text[order], np.arange(texts + 1))


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` units lies in any of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0
