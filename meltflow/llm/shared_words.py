"""Removal of repeated word passages through a compacted De Bruijn graph.

Every window of ``length`` words is an edge between the windows' overlaps, and a text
is a path along its edges.  Of an edge that a block of texts holds several times, only
the first place goes on to the joins.  Edges that occur in several blocks are joined with
their first place and their successors.  Where neighbouring edges of a text follow each
other at the first place too and do not branch, they are compacted to one path, which
keeps the coordinates of its source.  A second hash of the words at both coordinates
confirms each edge, so that a chance match of one hash removes nothing.

Defined cases: a null text has no words; texts of fewer words than ``length`` lose
nothing; rows without an id lose nothing and are no source; texts under one id count
in a fixed order, and equal ones as one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meltflow.llm.suspects import SLICE_BYTES, Blocks, covered, distinct_texts, removed_runs, suspect_runs
from meltflow.llm.tokens import SpanHashes, Texts, mixed, text_slices, window_starts, words

GRAM_WORDS = 7


def word_units(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    found = words(texts)
    return found.hashes, found.offsets


def all_words(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block's texts, and where each text's words begin."""
    hashes, offsets, n = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for part in text_slices(texts["text"].combine_chunks(), SLICE_BYTES):
        found = words(part)
        hashes.append(found.hashes)
        offsets.append(found.offsets[1:] + n)
        n += len(found.hashes)
    return np.concatenate(hashes), np.concatenate(offsets)


def repeated_paths(edges: DataFrame, blocks: Blocks) -> DataFrame:
    """Compact edges ``(id, block, text, pos, edge, next, proof)`` that occur before.

    Returns ``(block, text, start, windows, source)``: paths in texts with the place
    where their first edge occurs first.  First places themselves are left out.
    """
    places = Window.partitionBy("edge")
    place = F.struct("id", "block", "text", "pos", "proof")
    later = blocks.dealt(
        blocks.dealt(edges, "edge")
        .select(
            "block", "text", "pos", "proof", place.alias("place"), F.min(place).over(places).alias("source"),
            (F.min("next").over(places) < F.max("next").over(places)).alias("branches"),
        )
        .where("proof = source.proof AND place <> source")
        .select("block", "text", "pos", "source", "branches")
    )
    along = Window.partitionBy("block", "text").orderBy("pos")
    goes_on = (
        (F.col("pos") == F.lag("pos").over(along) + 1)
        & (F.col("source.block") == F.lag("source.block").over(along))
        & (F.col("source.text") == F.lag("source.text").over(along))
        & (F.col("source.pos") == F.lag("source.pos").over(along) + 1)
        & ~F.lag("branches").over(along)
    )
    return (
        later.withColumn("begins", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
        .withColumn("path", F.sum("begins").over(along))
        .groupBy("block", "text", "path")
        .agg(F.min("pos").alias("start"), F.count(F.lit(1)).cast("int").alias("windows"), F.min("source").alias("source"))
        .drop("path")
    )


def remove_shared_words(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20, kept_as: Callable[[Column], Column] = lambda kept: kept
) -> DataFrame:
    """What is left of each text without passages of ``length`` words that start earlier.

    Earlier is a smaller id, or the same text further up.  Returns
    ``(id_col, n_words, n_removed, kept)`` per row.  ``kept`` holds the words left,
    joined by spaces as bytes, or what ``kept_as`` makes of them, such as a digest.
    """
    blocks = Blocks(docs, id_col, text_col)

    def first_edges(table: pa.Table, marks: pa.Table) -> pa.Table:
        """The first place in the block of each edge that may occur again."""
        texts, _ = distinct_texts(table)
        hashes, offsets = all_words(texts)
        edge = SpanHashes(hashes).windows(length)
        proof = SpanHashes(mixed(hashes + np.uint64(1))).windows(length)
        at = [np.zeros(0, np.int64)]
        for _, runs in suspect_runs(texts, marks, word_units, length, GRAM_WORDS):
            first = offsets[runs.text] + runs.start
            at.append(np.repeat(first - np.cumsum(runs.windows) + runs.windows, runs.windows) + np.arange(runs.windows.sum()))
        at = np.concatenate(at)
        _, first = np.unique(edge[at], return_index=True)
        at = at[np.sort(first)]
        text = np.searchsorted(offsets, at, "right") - 1
        then = np.where(at + length == offsets[text + 1], 0, np.append(edge, edge[:1])[at + 1]) if len(at) else edge[:0]
        return pa.table({
            "id": texts["id"].to_numpy()[text], "block": pa.array(np.full(len(at), table["block"][0].as_py()), pa.int32()),
            "text": pa.array(text, pa.int32()), "pos": pa.array(at - offsets[text], pa.int32()), "edge": edge[at].view(np.int64),
            "next": pa.array((then >> np.uint64(48)).astype(np.int32)), "proof": pa.array((proof[at] >> np.uint64(33)).astype(np.int32)),
        })

    def cut(table: pa.Table, gone: pa.Table) -> pa.Table:
        """The words left of each row: without the paths in ``gone``, and without edges that the block holds before."""
        texts, text_of = distinct_texts(table)
        hashes, offsets = all_words(texts)
        edge = SpanHashes(hashes).windows(length)
        starts = window_starts(offsets, length)
        _, first = np.unique(edge[starts], return_index=True)
        again = np.ones(len(starts), bool)
        again[first] = False
        runs, _ = removed_runs(gone, texts.num_rows)
        begin = np.r_[starts[again], offsets[runs.text] + runs.start]
        lost_words = covered(begin, np.r_[starts[again] + length, begin[again.sum() :] + runs.windows + length - 1], len(hashes))
        out = {"id": table["id"], "n_words": [], "n_removed": [], "left": []}
        row = 0
        for part in text_slices(table["text"].combine_chunks(), SLICE_BYTES):
            found, data = words(part), part.data.tobytes()
            for x, y in zip(found.offsets[:-1], found.offsets[1:]):
                text = text_of[row]
                lost = lost_words[offsets[text] : offsets[text + 1]] if text >= 0 else np.zeros(y - x, bool)
                kept = zip(found.start[x:y][~lost].tolist(), found.end[x:y][~lost].tolist())
                out["n_words"].append(int(y - x))
                out["n_removed"].append(int(lost.sum()))
                out["left"].append(b" ".join([data[p:q] for p, q in kept]))
                row += 1
        return pa.table(out, schema=pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("left", pa.binary())]))

    marks = blocks.repeated_marks(word_units, length, GRAM_WORDS, within=True)
    edges = blocks.with_rows(marks, first_edges, "id long, block int, text int, pos int, edge long, next int, proof int")
    removed = repeated_paths(edges, blocks).select("block", "text", "start", "windows")
    return blocks.with_rows(removed, cut, "id long, n_words long, n_removed long, left binary").select(
        F.col("id").alias(id_col), "n_words", "n_removed", kept_as(F.col("left")).alias("kept")
    )
