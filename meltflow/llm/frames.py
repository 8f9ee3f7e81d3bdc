"""Spark helpers of the corpus operators: checkpoints, bounded groups, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def use_checkpoint_dir(spark: SparkSession) -> None:
    """Point the session at the cluster's shared checkpoint folder.

    The folder is ``spark.checkpoint.dir`` where the cluster sets it; else, unless
    the session already has one, a folder in the SQL warehouse.
    """
    context = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared is None and context.getCheckpointDir() is None:
        shared = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    if shared is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(shared)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    use_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once per row.

    The optimizer copies plain columns into whatever uses them, even into functions
    that run for each element of an array; it leaves those from a generator alone.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def block_pairs(members: DataFrame, limit: int) -> DataFrame:
    """Split groups into pairs of bounded blocks that tasks can compare.

    ``members`` has ``key``, ``id`` and ``weight``.  A group whose weights sum to
    at most ``limit`` is one block; a larger one is cut into blocks by a hash of
    the id, and each member is repeated once per other block, so that every two
    members meet in exactly one ``(key, left, right)``.  Groups of one member are
    left out, as they have nothing to compare.  ``block`` is the member's own.
    """
    sizes = (
        members.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("total"))
        .where("n > 1")
        .select("key", F.ceil(F.col("total") / limit).cast("int").alias("blocks"))
    )
    return (
        members.join(sizes, "key")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "key", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "id", "block"
        )
    )


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each key's rows, from batches sorted by ``keys``."""
    held: list[dict[str, np.ndarray]] = []
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        columns = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names}
        starts = np.zeros(n, bool)
        for key in keys:
            starts[1:] |= columns[key][1:] != columns[key][:-1]
            starts[0] |= not held or held[-1][key][-1] != columns[key][0]
        cuts = np.flatnonzero(starts)
        if held:
            first = cuts[0] if len(cuts) else n
            if first:
                held.append({c: v[:first] for c, v in columns.items()})
            if not len(cuts):
                continue
            yield _joined(held)
        for a, b in zip(cuts, cuts[1:]):
            yield {c: v[a:b] for c, v in columns.items()}
        held = [{c: v[cuts[-1] :] for c, v in columns.items()}]
    if held:
        yield _joined(held)


def _joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return parts[0] if len(parts) == 1 else {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of the graph with edges ``(a, b)``.

    The component is its smallest node; nodes without edges do not appear.  Each
    round lets every node point its neighbours at the smallest one (first the
    larger neighbours, then the smaller ones), so the rounds grow with the
    logarithm of a component's size.  Nodes with many edges are joined like any
    other rows, and no component is ever gathered in one place.
    """
    links = settled(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = settled(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct())
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
