"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document's set holds its distinct runs of five words (A-Z read as a-z); a text of
fewer words is one run.  The sketch deals the hashed runs over 128 registers and
keeps, per register, the smallest hash as its count of leading zeros and its next
ten bits.  Documents that agree on a band of six registers are compared by sketch,
and those whose estimate could reach the limit are compared by their full sets.

Defined cases: documents without a word have an empty set and link with nothing;
equal sets always link; rows without an id link with nothing and are kept; rows that
repeat an id with the same set count once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltflow.llm.frames import block_pairs, connected_components, settled, sorted_groups
from meltflow.llm.tokens import SpanHashes, mixed, text_slices, window_starts, words

SHINGLE_WORDS = 5
REGISTERS = 128
MANTISSA_BITS = 10
BAND_REGISTERS = 6
#: Sketches compared in one task hold at most this many documents a side.
SKETCH_BLOCK = 8192
#: Full sets compared in one task hold at most about this many shingles a side.
SET_BLOCK = 2_000_000


def shingle_sets(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """Sorted distinct shingle hashes of each text, for some texts at a time."""
    for texts in text_slices(column):
        found = words(texts, fold_case=True)
        spans = SpanHashes(found.hashes)
        starts = window_starts(found.offsets, SHINGLE_WORDS)
        hashes = spans.windows(SHINGLE_WORDS)[starts]
        cuts = np.searchsorted(starts, found.offsets)
        counts = np.diff(found.offsets)
        whole = np.zeros(len(counts), np.uint64)
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
        whole[short] = spans.spans(found.offsets[short], found.offsets[short + 1])
        yield [
            np.unique(hashes[cuts[i] : cuts[i + 1]]) if n >= SHINGLE_WORDS else whole[i : i + (n > 0)]
            for i, n in enumerate(counts)
        ]


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per set; 0 marks a register without a hash."""
    out = np.zeros((len(sets), REGISTERS), np.uint16)
    hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    slot = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * REGISTERS + (hashes >> np.uint64(57)).astype(np.int64)
    smallest = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]]) if len(slot) else slot
    value = ((hashes[smallest] << np.uint64(7)) >> np.uint64(11)).astype(np.float64)
    part, bits = np.frexp(value)
    mantissa = np.maximum(0, (2 * part - 1) * 2**MANTISSA_BITS).astype(np.int64)
    out.reshape(-1)[slot[smallest]] = (53 - bits.astype(np.int64)) * 2**MANTISSA_BITS + mantissa + 1
    return out


def band_keys(sketches: np.ndarray) -> list[np.ndarray]:
    """Hash of each band of registers, without bands that hold nothing."""
    bands = REGISTERS // BAND_REGISTERS
    parts = sketches[:, : bands * BAND_REGISTERS].reshape(len(sketches), bands, BAND_REGISTERS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(BAND_REGISTERS):
        keys = mixed(keys + parts[:, :, i] * np.uint64(0x9E3779B97F4A7C15))
    held = parts.any(axis=2)
    return [k[h].view(np.int64) for k, h in zip(keys, held)]


def could_reach(sketch: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the estimated similarity of each sketch with ``sketch`` may be ``similarity``.

    Registers of different sets agree by chance when both leading-zero count and
    mantissa do; that expected share is taken off before the comparison.  Four
    standard errors are allowed for.
    """
    used = np.maximum(((others > 0) | (sketch > 0)).sum(axis=1), 1)
    equal = ((others == sketch) & (others > 0)).sum(axis=1)
    chance = _same_zeros(sketch) / 2**MANTISSA_BITS
    estimate = (equal / used - chance) / (1 - chance)
    return estimate >= similarity - 4 * np.sqrt(similarity * (1 - similarity) / used)


def _same_zeros(sketch: np.ndarray) -> float:
    """Chance that two registers like those of ``sketch`` have equal leading-zero counts."""
    zeros = np.bincount((sketch[sketch > 0].astype(np.int64) - 1) >> MANTISSA_BITS)
    return float(((zeros / max(1, zeros.sum())) ** 2).sum())


def linked_to(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first item of each item's component; ``linked(i, rest)`` tells which of ``rest`` link with i."""
    root, rest = np.arange(n), np.arange(n)
    while len(rest):
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            near = linked(queue.pop(), rest)
            root[rest[near]] = first
            queue.extend(rest[near])
            rest = rest[~near]
    return root


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Components of documents linked by sets with 100 * common >= ``percent`` * all shingles.

    Returns ``(id_col, n_shingles, component_id, kept)``, where ``component_id`` is
    the smallest id of the component and the document with that id is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sets in shingle_sets(batch.column("text")):
                kept = registers(sets)
                bands = band_keys(kept)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(row, len(sets)),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "same": pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                    "registers": pa.array([r.tobytes() for r in kept], pa.binary()),
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.cumsum([0, *map(len, bands)]), pa.int32()), pa.array(np.concatenate(bands))
                    ),
                })
                row += len(sets)

    sketches = settled(
        texts.mapInArrow(sketch, "id long, n_shingles long, same binary, registers binary, bands array<long>")
    )
    distinct = (
        sketches.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("same")
        .agg(F.min_by(F.struct("id", "n_shingles", "registers", "bands"), "id").alias("first"))
        .select("same", "first.*")
    )
    members = distinct.select(F.explode("bands").alias("key"), "id", F.lit(1).alias("weight"))
    similarity = percent / 100

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in sorted_groups(batches, ["key", "left", "right"]):
            ids = group["id"]
            held = np.frombuffer(b"".join(group["registers"]), np.uint16).reshape(len(ids), REGISTERS)
            root = linked_to(len(ids), lambda i, rest: could_reach(held[i], held[rest], similarity))
            joined = root != np.arange(len(ids))
            a.append(ids[joined])
            b.append(ids[root[joined]])
            if len(a) >= 4096:
                yield _edges(a, b)
                a, b = [], []
        if a:
            yield _edges(a, b)

    maybe = (
        block_pairs(members, SKETCH_BLOCK)
        .join(distinct.select("id", "registers"), "id")
        .select("key", "left", "right", "id", "registers")
        .repartition("key", "left", "right")
        .sortWithinPartitions("key", "left", "right")
        .mapInArrow(alike, "a long, b long")
    )
    clusters = connected_components(maybe)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sets in shingle_sets(batch.column("text")):
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(row, len(sets)),
                    "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
                })
                row += len(sets)

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in sorted_groups(batches, ["key", "left", "right"]):
            ids = group["id"]
            sizes = np.array([len(s) // 8 for s in group["shingles"]])
            ends = np.cumsum(sizes)
            held = np.frombuffer(b"".join(group["shingles"]), np.uint64)

            def linked(i: int, rest: np.ndarray) -> np.ndarray:
                own = held[ends[i] - sizes[i] : ends[i]]
                near = 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
                chosen = rest[near]
                if len(chosen):
                    others = np.concatenate([held[ends[j] - sizes[j] : ends[j]] for j in chosen])
                    at = np.minimum(np.searchsorted(own, others), len(own) - 1)
                    common = np.add.reduceat(own[at] == others, np.cumsum(sizes[chosen]) - sizes[chosen], dtype=np.int64)
                    near[near] = 100 * common >= percent * (sizes[chosen] + sizes[i] - common)
                return near

            root = linked_to(len(ids), linked)
            joined = root != np.arange(len(ids))
            a.append(ids[joined])
            b.append(ids[root[joined]])
        if a:
            yield _edges(a, b)

    suspects = clusters.join(distinct.select(F.col("id").alias("node"), "n_shingles"), "node").select(
        F.col("component").alias("key"), F.col("node").alias("id"), F.col("n_shingles").alias("weight")
    )
    sets = (
        texts.join(clusters.select(F.col("node").alias("id")), "id", "left_semi")
        .mapInArrow(full_sets, "id long, shingles binary")
        .dropDuplicates(["id"])
    )
    links = (
        block_pairs(suspects, SET_BLOCK)
        .join(sets, "id")
        .select("key", "left", "right", "id", "shingles")
        .repartition("key", "left", "right")
        .sortWithinPartitions("key", "left", "right")
        .mapInArrow(confirmed, "a long, b long")
    )
    found = connected_components(links)
    firsts = (
        distinct.select("same", F.col("id").alias("node"))
        .join(found, "node", "left")
        .select("same", F.coalesce("component", "node").alias("component"))
    )
    return (
        sketches.select("id", "n_shingles", "same")
        .join(firsts, "same", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")))
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def _edges(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "a": pa.array(np.concatenate(a), pa.int64()), "b": pa.array(np.concatenate(b), pa.int64()),
    })
