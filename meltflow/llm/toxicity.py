"""Toxicity scores from averaged subword embeddings under a linear softmax.

Every run of three to six bytes within a word, its edges included, is a subword, so a
misspelt or inflected word shares most of its vectors with the word behind it.  A text
is the average of its subwords' vectors; vectors and softmax are trained together.
Subwords that are about as common in both classes have no vector, and the others
weigh in the average as much as they tell the classes apart.

Training takes at most ``MAX_LABELLED`` labelled documents, chosen by a hash of their id.

Defined cases: null and empty texts, and those without known subwords, get the score
of the share of label 1; rows without an id are scored too; labels that are null or
belong to no document are left out; of several labels for one id the highest counts;
without labelled documents every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltflow.llm.tokens import FOLDED_CODES, IS_SPACE, SpanHashes, Texts, text_slices

MAX_LABELLED = 20_000
SUBWORD_BYTES = (3, 4, 5, 6)
BUCKET_BITS = 18
#: Standard deviations between the classes' shares of documents from which a subword gets a vector.
LEAST_DIFFERENCE = 4.5
LEAST_DOCUMENTS = 4
#: Vectors kept at most, those of the most telling subwords.
MAX_VECTORS = 1 << 13
DIMENSIONS = 8
#: Subwords of usual weight and without leaning that every average holds besides, to steady those of few subwords.
STEADYING = 2.0
EPOCHS = 20
BATCH = 32
RATE = 0.5
SLICE_BYTES = 1 << 18

_CODES = FOLDED_CODES.copy()
_CODES[IS_SPACE] = FOLDED_CODES[32]


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every subword; one white-space character may stand at either end."""
    n = len(texts.data)
    space = np.where(IS_SPACE[texts.data], np.arange(n), n)
    next_space = np.minimum.accumulate(np.append(space, [n, n])[::-1])[::-1]
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
    limit = np.minimum(next_space[1 : n + 1] + 1, texts.offsets[1:][text])
    hashes = SpanHashes(_CODES[texts.data])
    buckets, owners = [], []
    for size in SUBWORD_BYTES:
        found = hashes.windows(size)
        at = np.flatnonzero(np.arange(size, size + len(found)) <= limit[: len(found)])
        buckets.append((found[at] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        owners.append(text[at])
    return np.concatenate(buckets), np.concatenate(owners)


class Bags(NamedTuple):
    """Weighted subwords of some texts: text ``row[i]`` holds the subword ``slot[i]`` with ``weight[i]``."""

    row: np.ndarray
    slot: np.ndarray
    weight: np.ndarray


class LabelledBags(NamedTuple):
    """Subwords of all labelled texts in a row: text i holds those from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    slot: np.ndarray
    weight: np.ndarray
    label: np.ndarray

    def some(self, rows: np.ndarray) -> Bags:
        starts, ends = self.offsets[rows], self.offsets[rows + 1]
        at = np.concatenate([np.arange(x, y) for x, y in zip(starts, ends)])
        return Bags(np.repeat(np.arange(len(rows)), ends - starts), self.slot[at], self.weight[at].astype(float))


class SubwordModel(NamedTuple):
    """A weight and a vector for each known bucket, and the softmax over their average."""

    buckets: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    def bags(self, texts: Texts) -> Bags:
        slots = np.full(1 << BUCKET_BITS, -1, np.int32)
        slots[self.buckets] = np.arange(len(self.buckets))
        bucket, row = subwords(texts)
        slot = slots[bucket]
        known = slot >= 0
        cells, count = np.unique(row[known] * len(slots) + slot[known], return_counts=True)
        row, slot = cells // len(slots), cells % len(slots)
        return Bags(row, slot, self.weights[slot] * count)

    def totals(self, bags: Bags, n: int) -> np.ndarray:
        """What the average of each text is divided by."""
        return np.bincount(bags.row, bags.weight, n) + STEADYING * (np.median(self.weights) if len(self.weights) else 1.0)

    def averages(self, bags: Bags, n: int) -> np.ndarray:
        """One average vector per text."""
        vectors = self.vectors[bags.slot] * bags.weight[:, None]
        return np.column_stack([np.bincount(bags.row, column, n) for column in vectors.T]) / self.totals(bags, n)[:, None]

    def scores(self, texts: Texts) -> np.ndarray:
        """Probability of label 1 for each text."""
        logits = self.averages(self.bags(texts), len(texts.offsets) - 1) @ self.softmax + self.bias
        return 1 / (1 + np.exp(logits[:, 0] - logits[:, 1]))


def train(model: SubwordModel, bags: LabelledBags) -> SubwordModel:
    """Fit vectors and softmax to 0/1 labels by stochastic gradient steps that adapt to each vector."""
    draw = np.random.default_rng(0)
    model = model._replace(vectors=draw.uniform(-1, 1, (len(model.buckets), DIMENSIONS)) / DIMENSIONS)
    seen_vectors, seen_softmax, seen_bias = np.full(len(model.buckets), 1e-8), 1e-8, 1e-8
    for _ in range(EPOCHS):
        order = draw.permutation(len(bags.label))
        for i in range(0, len(order), BATCH):
            rows = order[i : i + BATCH]
            part = bags.some(rows)
            average = model.averages(part, len(rows))
            logits = average @ model.softmax + model.bias
            gradient = np.exp(logits - logits.max(axis=1, keepdims=True))
            gradient /= gradient.sum(axis=1, keepdims=True)
            gradient[np.arange(len(rows)), bags.label[rows]] -= 1
            back = gradient @ model.softmax.T / model.totals(part, len(rows))[:, None]
            slots, which = np.unique(part.slot, return_inverse=True)
            step = np.column_stack([np.bincount(which, part.weight * column[part.row], len(slots)) for column in back.T])
            to_softmax, to_bias = average.T @ gradient, gradient.sum(axis=0)
            seen_vectors[slots] += (step**2).mean(axis=1)
            seen_softmax += (to_softmax**2).mean()
            seen_bias += (to_bias**2).mean()
            model.vectors[slots] -= RATE * step / np.sqrt(seen_vectors[slots])[:, None]
            model = model._replace(
                softmax=model.softmax - RATE * to_softmax / np.sqrt(seen_softmax), bias=model.bias - RATE * to_bias / np.sqrt(seen_bias)
            )
    return model


def telling_subwords(counted: DataFrame, n_documents: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights of the subwords that differ between the classes, from ``(bucket, n0, n1)`` sums."""
    n0, n1 = (float(n) for n in n_documents)
    if not n0 or not n1:
        return np.zeros(0, np.int64), np.zeros(0)
    share = (F.col("n0") + F.col("n1")) / (n0 + n1)
    spread = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)) * (1 / n0 + 1 / n1))
    rows = (
        counted.where(F.col("n0") + F.col("n1") >= LEAST_DOCUMENTS)
        .select("bucket", F.abs((F.col("n1") / n1 - F.col("n0") / n0) / spread).alias("weight"))
        .where(F.col("weight") > LEAST_DIFFERENCE)
        .orderBy(F.desc("weight"), "bucket")
        .limit(MAX_VECTORS)
        .collect()
    )
    return np.array([r.bucket for r in rows], np.int64), np.array([r.weight for r in rows], float)


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", text_col: str = "text") -> SubwordModel:
    """A model fitted to at most ``MAX_LABELLED`` labelled documents."""
    sample = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(MAX_LABELLED)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").select("text", "label")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of either label with each bucket; the last bucket counts all documents."""
        found = np.zeros((2, (1 << BUCKET_BITS) + 1), np.int64)
        for batch in batches:
            label = np.clip(batch.column("label").to_numpy(), 0, 1)
            for part in text_slices(batch.column("text"), SLICE_BYTES):
                bucket, row = subwords(part)
                cells = np.unique(row << BUCKET_BITS | bucket)
                for k in (0, 1):
                    mine = label[part.first + (cells >> BUCKET_BITS)] == k
                    found[k, :-1] += np.bincount(cells[mine] & (1 << BUCKET_BITS) - 1, minlength=1 << BUCKET_BITS)
            found[:, -1] += np.bincount(label, minlength=2)
        some = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": some, "n0": found[0, some], "n1": found[1, some]})

    counted = texts.mapInArrow(counts, "bucket long, n0 long, n1 long").groupBy("bucket").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).cache()
    n_documents = next(((r.n0, r.n1) for r in counted.where(F.col("bucket") == 1 << BUCKET_BITS).collect()), (0, 0))
    buckets, weights = telling_subwords(counted.where(F.col("bucket") < 1 << BUCKET_BITS), n_documents)
    counted.unpersist()
    bias = np.log(np.array(n_documents, float) + 1)
    blank = SubwordModel(buckets, weights, np.zeros((len(buckets), DIMENSIONS)), np.zeros((DIMENSIONS, 2)), bias - bias.mean())
    if not len(buckets):
        return blank

    def bagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), SLICE_BYTES):
                n = part.last - part.first
                bags = blank.bags(part)
                cuts = pa.array(np.searchsorted(bags.row, np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "label": batch.column("label").slice(part.first, n),
                    "slot": pa.ListArray.from_arrays(cuts, pa.array(bags.slot, pa.int32())),
                    "weight": pa.ListArray.from_arrays(cuts, pa.array(bags.weight, pa.float32())),
                })

    # One array for all texts: an object for each would take several times the memory.
    rows = texts.mapInArrow(bagged, "label int, slot array<int>, weight array<float>").toArrow()
    sizes = pc.list_value_length(rows["slot"]).to_numpy()
    slot, weight = (pc.list_flatten(rows[c]).to_numpy() for c in ("slot", "weight"))
    return train(blank, LabelledBags(np.r_[0, np.cumsum(sizes, dtype=np.int64)], slot, weight, np.clip(rows["label"].to_numpy(), 0, 1)))


def with_scores(docs: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)``: the probability of label 1 for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), SLICE_BYTES):
                ids = batch.column("id").slice(part.first, part.last - part.first)
                yield pa.RecordBatch.from_pydict({"id": ids, "score": model.scores(part)})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
