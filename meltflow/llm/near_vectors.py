"""Near-duplicate vectors by random-hyperplane sign hashing and exact cosines.

Each of several tables hashes a vector to the signs of its products with random
planes.  Vectors that share a hash in any table are compared by cosine in double
precision.  The number of planes follows the number of vectors, so that buckets stay
small, and the number of tables follows from the planes, so that a pair at the limit
is missed with a probability of at most ``miss``.

Defined cases: vectors that are null, empty or zero, or hold a null, NaN or infinite
component, link with nothing, and so do vectors of different lengths; equal vectors
always link; rows without an id link with nothing and are kept; of different vectors
under one id, one is compared.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltflow.llm.frames import block_pairs, connected_components, settled, sorted_groups

#: Vectors compared in one task, a side.
BLOCK = 4096
TILE = 1024


def planes_and_tables(n: int, limit: float, miss: float) -> tuple[int, int]:
    """Planes per table for about a dozen vectors a bucket, and tables for the wanted recall."""
    planes = min(30, max(6, round(math.log2(max(n, 1) / 12))))
    same_side = 1 - math.acos(limit) / math.pi
    return planes, math.ceil(math.log(miss) / math.log(1 - same_side**planes))


@functools.lru_cache(maxsize=4)
def _normals(length: int, count: int) -> np.ndarray:
    """Normals of the planes for vectors of one length, drawn once per worker."""
    return np.random.default_rng(length).standard_normal((length, count))


def table_codes(vectors: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """Sign code of each vector in each table."""
    signs = (vectors @ _normals(vectors.shape[1], planes * tables) > 0).reshape(len(vectors), tables, planes)
    return signs @ (1 << np.arange(planes, dtype=np.int64))


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", limit: float = 0.9, miss: float = 0.001
) -> DataFrame:
    """Links and components of vectors with a cosine of at least ``limit``.

    Returns one row per input row: ``(id_col, n_links, component_id, kept)``.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0
    )
    distinct = settled(
        rows.where(F.col("id").isNotNull() & usable)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies"))
        .dropDuplicates(["id"])
    )
    planes, tables = planes_and_tables(distinct.count(), limit, miss)
    # Each table gets a copy of every vector, in single precision where the input has no more.
    stored = vectors.select(F.col(vector_col)).schema[0].dataType.simpleString()
    sent = distinct.withColumn("vector", F.col("vector").cast("array<float>")) if stored == "array<float>" else distinct

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("vector")
            sizes = np.diff(held.offsets.to_numpy())
            values = held.flatten().to_numpy()
            ends = np.cumsum(sizes)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                codes = table_codes(_unit(values[(ends[at] - size)[:, None] + np.arange(size)]), planes, tables)
                ids = batch.column("id").to_numpy()[at]
                key = (codes * tables + np.arange(tables)) * 65_537 + size
                yield pa.RecordBatch.from_pydict({"key": key.reshape(-1), "id": np.repeat(ids, tables)})

    members = distinct.select("id", "vector").mapInArrow(coded, "key long, id long").withColumn("weight", F.lit(1))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["key", "left", "right"]):
            units = _unit(np.stack(group["vector"], dtype=np.float64))
            codes = None
            table = int((group["key"][0] - units.shape[1]) // 65_537 % tables)
            one_block = group["left"][0] == group["right"][0]
            for a, b, same in _tiles(group["block"], one_block):
                near = units[a] @ units[b].T >= limit
                if same:
                    np.fill_diagonal(near, False)
                i, j = np.nonzero(near)
                if not len(i):
                    continue
                if codes is None:
                    codes = table_codes(units, planes, tables)
                ids = group["id"]
                first = ~(codes[a[i], :table] == codes[b[j], :table]).any(axis=1)
                seen = np.bincount(i[first], group["copies"][b[j[first]]], len(a)).astype(np.int64)
                back = np.bincount(j[first], group["copies"][a[i[first]]], len(b)).astype(np.int64)
                root = _roots(near, a, b, len(ids))
                yield pa.RecordBatch.from_pydict({
                    "a": np.concatenate([ids[a], ids[b]]),
                    "b": np.concatenate([ids[root[a]], ids[root[b]]]),
                    "links": np.concatenate([seen, np.zeros(len(b), np.int64) if same else back]),
                })

    found = settled(
        block_pairs(members, BLOCK)
        .join(sent, "id")
        .repartition("key", "left", "right")
        .sortWithinPartitions("key", "left", "right")
        .mapInArrow(linked, "a long, b long, links long")
        .where("links > 0 OR a <> b")
        .groupBy("a", "b")
        .agg(F.sum("links").alias("links"))
    )
    components = connected_components(found)
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    firsts = (
        distinct.join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    return (
        rows.join(firsts, "vector", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
            "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _tiles(block: np.ndarray, one_block: bool) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Pairs of row sets that together meet every pair of a group once, or every pair across its two blocks."""
    sides = [np.flatnonzero(block == x) for x in np.unique(block)]
    cut = [[side[i : i + TILE] for i in range(0, len(side), TILE)] for side in sides]
    if one_block:
        parts = cut[0]
        yield from ((parts[i], parts[j], i == j) for i in range(len(parts)) for j in range(i, len(parts)))
    elif len(cut) == 2:
        yield from ((a, b, False) for a in cut[0] for b in cut[1])


def _roots(near: np.ndarray, a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest row linked with each row within a tile."""
    root = np.arange(n)
    while True:
        before = root.copy()
        root[a] = np.minimum(root[a], np.where(near, root[b][None, :], n).min(axis=1))
        root[b] = np.minimum(root[b], np.where(near, root[a][:, None], n).min(axis=0))
        if (root == before).all():
            return root
