"""The dataset manifest against a tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from meltflow.llm.merkle import folded, leaf_digest, merkle_manifest, with_ranks

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, source, lang, n_chars, text = row[:5]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("size", [1, 2, 1024, 1025, 2600])
def test_roots_match_a_tree_in_memory(spark, size):
    # Ids far apart, negative ones among them, and groups of very different size.
    rows = [((i * 7919 - 5000) << (i % 3 * 17), f"s{i}", [None, "", "é", "en"][min(3, i % 40)], i or None, "ü" * (i % 5), "x") for i in range(size)]
    got = merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3)).withColumn("end", folded("leaf", "proof")).collect()
    groups: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(leaf_of(row))
    subroots = {lang: root_of(leaves) for lang, leaves in groups.items()}
    root = root_of([subroots[lang] for lang in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))])
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.end) for r in got) == sorted(
        (r[0], leaf_of(r), subroots[r[2]], root, root) for r in rows
    )


def test_repeated_and_missing_ids_have_places_of_their_own(spark):
    rows = [(1, "s", "en", 1, "a", "x")] * 5 + [(1, "s", "en", 1, "b", "x"), (2, "s", "en", 1, "c", "x")] + [(None, None, None, None, t, None) for t in "def"]
    got = merkle_manifest(spark.createDataFrame(rows, SCHEMA)).withColumn("end", folded("leaf", "proof"))
    found = got.collect()
    assert sorted(r.leaf for r in found) == sorted(map(leaf_of, rows))
    assert all(r.end == r.root for r in found)
    assert len({str(r.proof) for r in found}) == len(rows)
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_changed_row_does_not_verify(spark):
    docs = spark.range(30).select(F.col("id").alias("doc_id"), *(F.lit("x").alias(c) for c in ("source", "lang", "text")), F.lit(3).alias("n_chars"))
    changed = docs.withColumn("now", leaf_digest("doc_id", "source", "lang", F.when(F.col("doc_id") == 4, 4).otherwise(3), "text"))
    got = merkle_manifest(changed, keep=["now"]).select("doc_id", (folded("now", "proof") == F.col("root")).alias("same")).collect()
    assert [r.doc_id for r in got if not r.same] == [4]


def test_ranks_count_smaller_keys(spark):
    keys = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**22, 2**22 + 1, 2**40, 2**63 - 1]
    rows = spark.createDataFrame([("g", k, 1 + i % 3) for i, k in enumerate(keys)], "g string, k long, n long")
    got = {r.k: (r.before, r.total) for r in with_ranks(rows, ["g"], "k").collect()}
    counts = [1 + i % 3 for i in range(len(keys))]
    assert got == {k: (sum(counts[:i]), sum(counts)) for i, k in enumerate(keys)}
