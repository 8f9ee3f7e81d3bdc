"""Quality scores from histogram gradient-boosted trees over document statistics.

Statistics come from whole texts, many texts at a time.  Trees are grown level by
level on binned statistics, and kept as flat arrays that score all documents of a
batch at once.  The labelled sample for training is bounded by ``MAX_LABELLED`` rows,
chosen by a hash of their id.

Defined cases: null and empty texts score like any document with those statistics;
rows without an id are scored too; without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltflow.llm.tokens import SpanHashes, Texts, mixed, text_slices, window_starts, words

MAX_LABELLED = 20_000
BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15
#: Bytes counted per text: letters by case, digits, and marks that clutter text.
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!", b".,;:", b"\n", b" "]


def statistics(texts: Texts) -> np.ndarray:
    """One row of statistics per text."""
    data, offsets = texts.data, texts.offsets
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    found = words(texts)
    n_words = np.diff(found.offsets)
    some = np.maximum(n_words, 1)
    of_word = np.repeat(np.arange(n), n_words)
    columns = [np.log1p(n_words), n_words / size]
    for members in [*BYTE_CLASSES, bytes(range(128, 256))]:
        inside = np.zeros(256, np.int64)
        inside[list(members)] = 1
        sums = np.concatenate([[0], np.cumsum(inside[data])])
        columns.append(np.diff(sums[offsets]) / size)

    def distinct(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        _, first = np.unique(mixed(hashes + owner.astype(np.uint64)), return_index=True)
        return np.bincount(owner[first], minlength=n)

    columns.append(distinct(found.hashes, of_word) / some)
    for run in (2, 5):
        starts = window_starts(found.offsets, run)
        owner = of_word[starts]
        columns.append(distinct(SpanHashes(found.hashes).windows(run)[starts], owner) / np.maximum(np.bincount(owner, minlength=n), 1))
    lengths = (found.end - found.start).astype(float)
    mean = np.bincount(of_word, lengths, n) / some
    columns += [mean, np.sqrt(np.maximum(np.bincount(of_word, lengths**2, n) / some - mean**2, 0))]
    return np.column_stack(columns)


class Trees(NamedTuple):
    """Complete trees as arrays: node k of a tree leads to 2k + 1, or to 2k + 2 above its limit."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.zeros(len(rows))
        at = np.arange(len(rows))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = TREES) -> Trees:
    """Fit trees to 0/1 labels by second-order gradient boosting on histograms."""
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if not len(rows):
        return out
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(rows.shape[1])])
    total = np.zeros(len(rows))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-9)
            for f in range(rows.shape[1]):
                cell = (node - first) * BINS + binned[:, f]
                g = np.bincount(cell, gradient, width * BINS).reshape(width, BINS)
                h = np.bincount(cell, weight, width * BINS).reshape(width, BINS)
                left_g, left_h = np.cumsum(g, axis=1)[:, :-1], np.cumsum(h, axis=1)[:, :-1]
                all_g, all_h = g.sum(axis=1, keepdims=True), h.sum(axis=1, keepdims=True)
                gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
                cut = gain.argmax(axis=1)
                value = gain[np.arange(width), cut]
                better = np.flatnonzero(value > best)
                best[better] = value[better]
                out.feature[t, first + better] = f
                out.limit[t, first + better] = edges[cut[better], f]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), out.feature[t, node]] > out.limit[t, node])
        leaf = node - inner
        out.leaf[t] = RATE * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + 1)
        total += out.leaf[t, leaf]
    return out


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", text_col: str = "text") -> Trees:
    """Trees fitted to at most ``MAX_LABELLED`` labelled documents."""
    sample = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .dropDuplicates(["id"])
        .orderBy(F.xxhash64("id"), "id")
        .limit(MAX_LABELLED)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                label = batch.column("label").slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_pydict({"label": label, "row": pa.array(list(statistics(part)))})

    found = texts.select("text", "label").mapInArrow(measured, "label double, row array<double>").toPandas()
    rows = np.array(found["row"].tolist()) if len(found) else np.zeros((0, 1))
    return grow(rows, found["label"].to_numpy())


def with_scores(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)``: the probability of label 1 for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                ids = batch.column("id").slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_pydict({"id": ids, "score": trees.scores(statistics(part))})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, score double"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)
