"""Toxicity scores on held-out documents with unseen spellings.

All texts, insults included, are made up for the tests.
"""

from __future__ import annotations

import random
import tracemalloc

import pytest

from meltflow.llm import toxicity

INSULTS = ["blorkhead", "snivelwit", "grumblefool"]


def _documents(n: int, spell) -> list[tuple[int, str, int]]:
    draw = random.Random(n)
    plain = ["".join(draw.choices("aeioulnrstdm", k=draw.randint(2, 9))) for _ in range(2000)]
    rows = []
    for i in range(n):
        words = draw.choices(plain, k=draw.randint(30, 200))
        if i % 4 == 0:
            for _ in range(1 + len(words) // 40):
                words[draw.randrange(len(words))] = spell(draw)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_unseen_misspellings_are_caught(spark):
    seen = _documents(600, lambda d: d.choice(INSULTS))
    unseen = _documents(201, lambda d: d.choice(["blorkheads", "SNIVELWITT", "grumblefoool", "xblorkhead"]))
    docs = spark.createDataFrame([r[:2] for r in seen], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in seen] + [(5, None), (None, 1), (10**6, 1)], "doc_id long, toxic int")
    model = toxicity.train_on(docs, labels)
    found = {r.doc_id: r.score for r in toxicity.with_scores(spark.createDataFrame([r[:2] for r in unseen], "doc_id long, text string"), model).collect()}
    right = sum((found[i] >= 0.5) == bool(label) for i, _, label in unseen)
    wrong = [(label, round(found[i], 2), len(t.split())) for i, t, label in unseen if (found[i] >= 0.5) != bool(label)]
    assert right >= 0.95 * len(unseen), wrong


def test_training_texts_take_few_bytes_per_subword(spark, monkeypatch):
    found = {}

    def train(model, bags):
        found.update(bytes=tracemalloc.get_traced_memory()[1], subwords=len(bags.slot))
        return model

    monkeypatch.setattr(toxicity, "train", train)
    draw = random.Random(2)
    either = [["".join(draw.choices(letters, k=7)) for _ in range(60)] for letters in ("abcdefgh", "opqrstuv")]
    rows = [(i, " ".join(draw.choices(either[i % 2], k=60)), i % 2) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()
    tracemalloc.start()
    try:
        toxicity.train_on(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    finally:
        tracemalloc.stop()
    assert found["subwords"] > 500_000
    assert found["bytes"] < 16 * found["subwords"]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 0), (2, 1)]])
def test_odd_texts_and_few_labels_give_scores(spark, labels):
    rows = [(None, "some words"), (1, None), (2, ""), (2, "x" * 300_000), (3, " \n"), (3, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train_on(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = [r.score for r in toxicity.with_scores(docs, model).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
    assert labels or scores == [0.5] * len(rows)
