"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows become leaves, ordered by id within each group; the groups' roots, ordered by
group, form a tree of their own.  Coordinates need no sorting of leaves: the ids of a
group are merged into a compressed bitmap, of which only words of 64 ids that hold any
are stored.  A directory of row counts over its words, built in steps of 65,536, gives
each id its rank.  Ranks place leaves in slot arrays of 1,024, each of which reduces
ten levels at once.

Defined cases: a null field is written as ``-``; rows without a group form the first
group; rows without an id come first in their group; rows of one id stand in the order
of a hash of their columns, and equal rows get neighbouring places of their own; a
table without rows has no manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meltflow.llm.frames import settled

WORD_BITS = 6
DIRECTORY_BITS = 16
BLOCK_BITS = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str | Column) -> Column:
    """SHA-256 of the parts one after the other, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: str | Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf digest leads to along a proof; it tells whether the row is the one in the manifest."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def _shifted(value: Column, bits: Column | int) -> Column:
    return F.call_function("shiftright", value, bits if isinstance(bits, Column) else F.lit(bits))


def with_ranks(rows: DataFrame, group: Sequence[str], key: str) -> DataFrame:
    """``rows`` with ``before``, the rows of the group with smaller keys, and ``total``, all its rows.

    Each row stands for ``n`` equal ones.
    """
    group, by_key = list(group), rows.groupBy(*group, F.col(key).alias("_key")).agg(F.sum("n").alias("n"))
    bit = F.col("_key").bitwiseAND(F.lit((1 << WORD_BITS) - 1)).cast("int")
    words = by_key.withColumns({"word": _shifted(F.col("_key"), WORD_BITS), "bit": bit}).groupBy(*group, "word").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("ids"),
        F.collect_list(F.when(F.col("n") > 1, F.struct("bit", (F.col("n") - 1).alias("more")))).alias("repeats"),
        F.sum("n").alias("n"),
    )
    levels = [words]
    for _ in range(3):
        up = _shifted(F.col("word"), DIRECTORY_BITS).alias("word")
        levels.append(levels[-1].groupBy(*group, up).agg(F.sum("n").alias("n")))
    top = Window.partitionBy(*group)
    directory = levels.pop().select(
        *group, "word", F.sum("n").over(top.orderBy("word")) - F.col("n"), F.sum("n").over(top)
    ).toDF(*group, "_up", "before", "total")
    while levels:
        level = levels.pop().withColumn("_up", _shifted(F.col("word"), DIRECTORY_BITS))
        within = F.sum("n").over(Window.partitionBy(*group, "_up").orderBy("word")) - F.col("n")
        directory = (
            level.withColumn("_within", within).join(directory, [*group, "_up"])
            .withColumn("before", F.col("before") + F.col("_within")).drop("_up", "_within", "n")
        )
        if levels:
            directory = directory.withColumnRenamed("word", "_up")
    smaller = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("_bit")))
    repeats = F.aggregate(
        F.filter("repeats", lambda r: r["bit"] < F.col("_bit")), F.lit(0).cast("long"), lambda total, r: total + r["more"]
    )
    placed = rows.withColumn("word", _shifted(F.col(key), WORD_BITS)).withColumn("_bit", F.col(key).bitwiseAND(F.lit((1 << WORD_BITS) - 1)).cast("int"))
    return (
        placed.join(directory, [*group, "word"])
        .withColumn("before", F.col("before") + F.bit_count(F.col("ids").bitwiseAND(smaller)) + repeats)
        .drop("word", "_bit", "ids", "repeats")
    )


def _height(total: Column) -> Column:
    """Levels above ``total`` leaves."""
    return F.when(total > 1, F.length(F.bin(total - 1))).otherwise(0)


def _levels(nodes: Column, height: Column) -> Column:
    """The digests of a slot array and of every level above it."""

    def paired(level: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int"))
        return F.transform(firsts, lambda i: digest(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))))

    start = F.array(F.transform(nodes, lambda n: n["node"]["hash"]))
    return F.aggregate(F.array_repeat(F.lit(0), height), start, lambda levels, _: F.concat(levels, F.array(paired(F.element_at(levels, -1)))))


def _siblings(levels: Column, slot: Column) -> Column:
    """What stands to the left and right of a slot's node on each level but the last."""

    def beside(level: Column, k: Column) -> Column:
        at = _shifted(slot, k)
        odd = at % 2 == 1
        return F.struct(
            F.when(odd, F.get(level, at - 1)).otherwise("").alias("left"),
            F.when(odd, "").otherwise(F.coalesce(F.get(level, at + 1), F.lit(""))).alias("right"),
        )

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def _in_order(groups: DataFrame) -> DataFrame:
    """``groups`` numbered by ``group`` from 0; only a count per partition meets the driver."""
    by_group = settled(groups.orderBy("group")).withColumn("_at", F.monotonically_increasing_id())
    part = _shifted(F.col("_at"), 33)
    starts, n = [], 0
    for row in by_group.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect():
        starts.append((row.part, n))
        n += row.n
    offsets = groups.sparkSession.createDataFrame(starts, "_part long, _start long")
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return by_group.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(
        "group", place.alias("position"), F.lit(n).cast("long").alias("total"), "node"
    )


def _with_proofs(nodes: DataFrame, grouped: bool) -> DataFrame:
    """``(node, subroot, root, proof)`` of nodes ``(group, position, total, node)``, whose struct ``node`` has a ``hash``.

    If ``grouped``, proofs go on through the tree of the groups' roots.
    """
    blocks = (
        nodes.groupBy("group", _shifted(F.col("position"), BLOCK_BITS).alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct(F.col("position").bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int").alias("slot"), "node"))).alias("slots"),
            F.max("total").alias("total"),
        )
        .withColumn("levels", _levels(F.col("slots"), F.least(_height(F.col("total")), F.lit(BLOCK_BITS))))
    )
    blocks = settled(blocks)
    top = F.struct(F.element_at(F.element_at("levels", -1), 1).alias("hash"))
    rest = F.ceil(F.col("total") / (1 << BLOCK_BITS)).cast("long")
    tops = blocks.select("group", F.col("block").alias("position"), rest.alias("total"), top.alias("node"))
    if (blocks.agg(F.max("total")).first()[0] or 0) > 1 << BLOCK_BITS:
        above = _with_proofs(tops.withColumn("node", F.struct("node.hash", "group", "position")), grouped)
        above = above.select("node.group", F.col("node.position").alias("block"), "subroot", "root", F.col("proof").alias("above"))
        blocks = blocks.join(above, ["group", "block"])
    elif grouped:
        groups = _in_order(tops.select("group", F.struct("node.hash", "group").alias("node"))).withColumn("group", F.lit(""))
        above = _with_proofs(groups, False)
        above = above.select("node.group", F.col("node.hash").alias("subroot"), "root", F.col("proof").alias("above"))
        blocks = blocks.join(above, "group")
    else:
        no_steps = F.array().cast("array<struct<left:string,right:string>>")
        blocks = blocks.withColumns({"subroot": F.col("levels")[F.size("levels") - 1][0], "above": no_steps}).withColumn("root", F.col("subroot"))
    found = F.transform("slots", lambda s: F.struct(
        s["node"].alias("node"), F.col("subroot"), F.col("root"), F.concat(_siblings(F.col("levels"), s["slot"]), F.col("above")).alias("proof")
    ))
    return blocks.select(F.inline(found))


def merkle_manifest(
    docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang", fields: Sequence[str] = FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """``(id_col, group_col, *keep, leaf, subroot, root, proof)`` for every row.

    ``fields`` enter the leaf digest in this order.  ``keep`` names further columns to
    return.  ``proof`` lists what stands left and right of the row's node on each level,
    up to the root; see :func:`folded`.
    """
    kept = [F.col(c).alias(f"k{i}") for i, c in enumerate(keep)]
    names = ["id", "of", *(f"k{i}" for i in range(len(keep))), "hash"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(group_col).cast("string").alias("of"), *kept, leaf_digest(*fields).alias("hash"))
    group = F.coalesce(F.concat(F.lit("="), "of"), F.lit(""))
    rows = settled(
        rows.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
        .withColumns({"group": group, "key": F.coalesce(F.col("id").cast("long"), F.lit(-(2**63)).cast("long"))})
    )
    ranked = with_ranks(rows, ["group"], "key")
    several = rows.groupBy("group", "key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    if not several.isEmpty():
        ties = rows.join(several.drop("rows"), ["group", "key"], "left_semi").withColumn("tie", F.xxhash64(*names))
        ties = with_ranks(ties, ["group", "key"], "tie").select("group", "key", "tie", F.col("before").alias("_earlier"))
        ranked = ranked.withColumn("tie", F.xxhash64(*names)).join(ties, ["group", "key", "tie"], "left")
        ranked = ranked.withColumn("before", F.col("before") + F.coalesce("_earlier", F.lit(0)))
    # Copies of a row are spelled out in two steps, so that no long array arises.
    piece = 1 << DIRECTORY_BITS
    last = F.col("before") + F.col("n") - 1
    ranked = ranked.withColumn("_from", F.explode(F.sequence("before", last, F.lit(piece).cast("long"))))
    ranked = ranked.withColumn("position", F.explode(F.sequence("_from", F.least(last, F.col("_from") + piece - 1))))
    found = _with_proofs(ranked.select("group", "position", "total", F.struct(*names).alias("node")), True)
    return found.select(
        F.col("node.id").alias(id_col), F.col("node.of").alias(group_col), *(F.col(f"node.k{i}").alias(c) for i, c in enumerate(keep)),
        F.col("node.hash").alias("leaf"), "subroot", "root", "proof",
    )
