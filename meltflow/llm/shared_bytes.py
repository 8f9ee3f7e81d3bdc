"""Removal of byte strings that an earlier document holds, by suffix arrays.

Suffix arrays are built per shard from the places that may repeat: ranks by the first
four bytes are refined by doubling, as Manber and Myers do, up to the length of a
string, so that neighbours of one rank share it.  Of equal places only the one in the
smallest document is sorted.  The sorted strings of several shards are merged by binary
search, which finds the smallest document of each.

Defined cases: a null text is empty; matches never cross documents; texts shorter than
``length`` lose nothing; rows without an id lose nothing and are no source; rows of one
id are no source for each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meltflow.llm.frames import sorted_groups
from meltflow.llm.suspects import Blocks, covered, distinct_texts, removed_runs, suspect_runs
from meltflow.llm.tokens import BYTE_CODES, SpanHashes, Texts, text_slices

GRAM_BYTES = 16
SHARD_BYTES = 2 << 20


def byte_units(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[texts.data], texts.offsets


def key_order(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of keys of some ``bits``, and whether each differs from the one before in it."""
    width = len(keys).bit_length()
    if bits + width <= 64:  # plain numbers sort several times faster than places by their keys
        packed = np.sort(keys << np.uint64(width) | np.arange(len(keys), dtype=np.uint64))
        order, held = (packed & np.uint64((1 << width) - 1)).astype(np.int64), packed >> np.uint64(width)
    else:
        order = np.argsort(keys)
        held = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = held[1:] != held[:-1]
    return order, new


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in order of the ``length`` bytes from there on, and whether each differs from the one before.

    The ranks of two shorter strings, which overlap in the last step, rank the longer one
    that they make up.  Strings must end within ``data``.
    """
    codes = data.astype(np.uint64)
    pairs = codes[:-1] << np.uint64(8) | codes[1:]
    keys, bits, reach = pairs[:-2] << np.uint64(16) | pairs[2:], 32, 4
    while True:
        order, new = key_order(keys, bits)
        if reach == length:
            return order, new
        rank = np.empty(len(order), np.uint64)
        rank[order] = np.cumsum(new)
        half = len(rank).bit_length()
        step = min(reach, length - reach)
        reach += step
        at = starts if reach == length else slice(0, len(rank) - step)
        then = starts + step if reach == length else slice(step, None)
        keys, bits = rank[at] << np.uint64(half) | rank[then], 2 * half


def sorted_strings(data: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct strings from ``starts`` in order, the smallest id of each, and the string of each start."""
    order, new = suffix_order(data, starts, length)
    first = np.flatnonzero(new)
    which = np.empty(len(starts), np.int64)
    which[order] = np.cumsum(new) - 1
    text = np.ones((len(first), length + 1), np.uint8)
    text[:, :length] = np.lib.stride_tricks.sliding_window_view(data, length)[starts[order[first]]]
    return text.view(f"S{length + 1}")[:, 0], np.minimum.reduceat(ids[order], first), which


def held_earlier(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same whole text."""
    number: dict[bytes, int] = {}
    which = np.array([number.setdefault(x, len(number)) for x in texts], np.int64)
    least = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(least, which, ids)
    return least[which] < ids


def merged(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two sorted lists of strings and ids as one, with the smaller id of strings in both."""
    strings, ids = left
    at = np.searchsorted(strings, right[0])
    both = at < len(strings)
    both[both] = strings[at[both]] == right[0][both]
    ids = ids.copy()
    ids[at[both]] = np.minimum(ids[at[both]], right[1][both])
    return np.insert(strings, at[~both], right[0][~both]), np.insert(ids, at[~both], right[1][~both])


def remove_shared_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, kept_as: Callable[[Column], Column] = lambda kept: kept
) -> DataFrame:
    """What is left of each text without strings of ``length`` bytes that start in a document with a smaller id.

    Returns ``(id_col, n_bytes, n_removed, n_spans, kept)`` per row.  ``kept`` holds the
    bytes left, or what ``kept_as`` makes of them, such as a digest.
    """
    blocks = Blocks(docs, id_col, text_col)
    buckets = 4 * blocks.count

    def excerpts(table: pa.Table, marks: pa.Table) -> pa.Table:
        """Text of each run, dealt by its mark; a run that a smaller id of the block has too is settled here."""
        texts, _ = distinct_texts(table)
        ids = texts["id"].to_numpy()
        runs, whole, dealt, cuts = [], [], [], []
        for part, found in suspect_runs(texts, marks, byte_units, length, GRAM_BYTES):
            begin = part.offsets[found.text - part.first] + found.start
            end = begin + found.windows + length - 1
            spans = SpanHashes(BYTE_CODES[part.data])
            grams = spans.windows(GRAM_BYTES)
            edges = np.column_stack([begin, end - GRAM_BYTES + 1]).ravel()
            dealt.append(np.minimum.reduceat(np.append(grams, grams[:1]), edges)[::2] if len(edges) else grams[:0])
            runs.append(found)
            whole.append(spans.spans(begin, end))
            cuts.append((part.data, begin, end))
        text, start, windows = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*runs)) if runs else [np.zeros(0, np.int64)] * 3
        whole, dealt = (np.concatenate([np.zeros(0, np.uint64), *x]) for x in (whole, dealt))
        order = np.lexsort((text, whole))
        head = np.ones(len(order), bool)
        head[1:] = whole[order][1:] != whole[order][:-1]
        first = order[np.flatnonzero(head)][np.cumsum(head) - 1]
        done = np.zeros(len(order), bool)
        done[order] = ids[text[first]] < ids[text[order]]
        block = table["block"][0].as_py()
        cell = np.where(done, block, (dealt % np.uint64(buckets)).astype(np.int64)) * 2 + done
        excerpt, at = [], 0
        for data, begin, end in cuts:
            data = data.tobytes()
            settled = done[at : at + len(begin)].tolist()
            excerpt += [b"" if d else data[x:y] for d, x, y in zip(settled, begin.tolist(), end.tolist())]
            at += len(begin)
        order = np.argsort(cell, kind="stable")
        edges = np.flatnonzero(np.diff(cell[order], prepend=-1))
        cuts = np.r_[edges, len(order)]
        kinds = cell[order][edges]
        packed = [pa.compress(b"".join([excerpt[i] for i in order[x:y].tolist()]), "zstd", asbytes=True) for x, y in zip(cuts, cuts[1:])]
        lists = {
            name: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values[order], kind))
            for name, values, kind in (("text", text, pa.int32()), ("id", ids[text], pa.int64()), ("start", start, pa.int32()), ("windows", windows, pa.int32()))
        }
        return pa.table({
            "bucket": pa.array(kinds // 2, pa.int32()), "settled": pa.array(kinds % 2 > 0), "block": pa.array(np.full(len(kinds), block), pa.int32()),
            **lists, "excerpts": pa.array(packed, pa.binary()),
        })

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["bucket"]):
            counts = [len(x) for x in group["text"]]
            settled, block = np.repeat(group["settled"].astype(bool), counts), np.repeat(group["block"], counts)
            text, ids, start, windows = (np.concatenate(group[c]) for c in ("text", "id", "start", "windows"))
            windows = windows.astype(np.int64)
            sizes = np.where(settled, 0, windows + length - 1)
            raw = np.add.reduceat(sizes, np.cumsum(counts) - counts).tolist()
            every = b"".join([pa.decompress(x, n, "zstd", asbytes=True) for x, n in zip(group["excerpts"], raw) if n])
            open_rows, ends = np.flatnonzero(~settled), np.cumsum(sizes)
            texts = [every[x:y] for x, y in zip((ends - sizes)[open_rows].tolist(), ends[open_rows].tolist())]
            later = held_earlier(texts, ids[open_rows])
            settled[open_rows[later]], sizes[open_rows[later]] = True, 0
            data = np.frombuffer(b"".join([x for x, gone in zip(texts, later.tolist()) if not gone]), np.uint8)
            open_rows, ends = open_rows[~later], np.cumsum(sizes)
            shard = ends[open_rows] // SHARD_BYTES
            table, shards = None, []
            for rows in np.split(open_rows, np.flatnonzero(np.diff(shard)) + 1) if len(open_rows) else []:
                first = ends[rows[0]] - sizes[rows[0]]
                of_row = np.repeat(rows, windows[rows])
                step = np.arange(len(of_row)) - np.repeat(np.cumsum(windows[rows]) - windows[rows], windows[rows])
                strings, least, which = sorted_strings(
                    data[first : ends[rows[-1]]], ends[of_row] - sizes[of_row] - first + step, ids[of_row], length
                )
                shards.append((of_row, step, strings, which))
                table = (strings, least) if table is None else merged(table, (strings, least))
            settled_rows = np.flatnonzero(settled)
            found = [(settled_rows, np.zeros(len(settled_rows), np.int64), windows[settled_rows])]
            for row, step, strings, which in shards:
                least = table[1][np.searchsorted(table[0], strings)][which]
                gone = np.flatnonzero(least < ids[row])
                if len(gone):
                    first = np.flatnonzero(np.r_[True, (np.diff(row[gone]) != 0) | (np.diff(step[gone]) != 1)])
                    found.append((row[gone][first], step[gone][first], np.diff(np.r_[first, len(gone)])))
            row, step, count = (np.concatenate(x) for x in zip(*found))
            if len(row):
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array(block[row], pa.int32()), "text": pa.array(text[row], pa.int32()),
                    "start": pa.array(start[row] + step, pa.int32()), "windows": pa.array(count, pa.int32()),
                })

    def cut(table: pa.Table, gone: pa.Table) -> pa.Table:
        texts, text_of = distinct_texts(table)
        runs, bounds = removed_runs(gone, texts.num_rows)
        out = {"id": table["id"], "n_bytes": [], "n_removed": [], "n_spans": [], "left": []}
        row = 0
        for part in text_slices(table["text"].combine_chunks()):
            for x, y in zip(part.offsets[:-1], part.offsets[1:]):
                a, b = bounds[text_of[row] : text_of[row] + 2] if text_of[row] >= 0 else (0, 0)
                text = part.data[x:y]
                lost = covered(runs.start[a:b], runs.start[a:b] + runs.windows[a:b] + length - 1, len(text)) if a < b else np.zeros(len(text), bool)
                out["n_bytes"].append(len(text))
                out["n_removed"].append(int(lost.sum()))
                out["n_spans"].append(int((lost & ~np.r_[False, lost[:-1]]).sum()) if a < b else 0)
                out["left"].append(text[~lost].tobytes())
                row += 1
        return pa.table(out, schema=pa.schema([
            ("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("left", pa.binary()),
        ]))

    marks = blocks.repeated_marks(byte_units, length, GRAM_BYTES, within=False)
    removed = (
        blocks.dealt(
            blocks.with_rows(
                marks, excerpts,
                "bucket int, settled boolean, block int, text array<int>, id array<long>, start array<int>, windows array<int>, excerpts binary",
            ),
            "bucket",
        )
        .sortWithinPartitions("bucket")
        .mapInArrow(repeats, "block int, text int, start int, windows int")
    )
    return blocks.with_rows(removed, cut, "id long, n_bytes long, n_removed long, n_spans long, left binary").select(
        F.col("id").alias(id_col), "n_bytes", "n_removed", "n_spans", kept_as(F.col("left")).alias("kept")
    )
