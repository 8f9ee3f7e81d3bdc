"""Periodic runs against a direct search over every period."""

from __future__ import annotations

import random

import pytest

from meltflow.llm.periodic_runs import collapse_runs


def runs_of(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by comparing words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= period:
                found.setdefault((i, j + period), period)
            i = max(i + 1, j)
    return sorted((a, b - a, p) for (a, b), p in found.items() if b - a >= least)


def _nested(draw: random.Random, depth: int) -> list[str]:
    if not depth:
        return draw.choices("abc", k=draw.randint(1, 3))
    return _nested(draw, depth - 1) * draw.randint(1, 8) + (_nested(draw, depth - 1) if draw.random() < 0.6 else [])


def _texts() -> list[list[str]]:
    draw = random.Random(11)
    short, long = ["a"], ["a", "b"]
    while len(long) < 400:
        short, long = long, long + short
    texts = [[], ["a"], ["a"] * 40, long, [str(bin(i).count("1") % 2) for i in range(600)]]
    texts += [draw.choices("ab", k=draw.randint(20, 200)) for _ in range(60)]
    for _ in range(150):
        text = _nested(draw, draw.randint(1, 4))[:500]
        for _ in range(draw.randint(0, 2)):
            text[draw.randrange(len(text))] = "d"
        texts.append(text)
    return texts


@pytest.mark.parametrize("least", [2, 12])
def test_runs_match_direct_search(spark, least):
    texts = _texts()
    docs = spark.createDataFrame([(i, "\t ".join(t), "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(docs, min_words=least).collect()}
    for i, text in enumerate(texts):
        expected = runs_of(text, least)
        assert [tuple(r) for r in got[i].runs] == expected
        gone = {w for start, length, period in expected for w in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(text) if k not in gone)
        assert got[i].n_words == len(text)


def test_odd_rows_keep_their_place(spark):
    rows = [(None, "x y " * 10), (1, None), (1, " \n"), (2, "é\x0bü " * 6), (2, "é\x0bü " * 6)]
    got = sorted(map(str, collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "collapsed").collect()))
    assert got == sorted(f"Row(doc_id={i}, collapsed={t!r})" for i, t in [(None, "x y"), (1, ""), (1, ""), (2, "é ü"), (2, "é ü")])
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
