"""Profiling operators against pandas on small hand-built frames."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd

from meltflow.operators import profile as P


def _frame(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        rows.append((i, rng.choice([None, rng.gauss(10, 3)]), float(i % 4), rng.choice(["x", "y", None]), 7.0, None, " "))
    # Two later lines repeating line 3 in every column but the line number.
    rows.append((100,) + rows[3][1:])
    rows.append((101,) + rows[3][1:])
    return spark.createDataFrame(rows, "srno long, a double, b double, s string, k double, n string, w string"), rows


def test_null_blank_zero_and_duplicates(spark):
    df, rows = _frame(spark)
    assert [r.column_name for r in P.all_null_columns(df).collect()] == ["n"]
    assert {(r.column_name, r.reason) for r in P.blank_columns(df).collect()} == {("n", "null"), ("w", "blank")}
    pdf = pd.DataFrame(rows, columns=df.columns)
    nulls = {r.column_name: r.null_count for r in P.null_counts(df).collect()}
    assert nulls == {c: int(v) for c, v in pdf.isna().sum().items() if v > 0}
    assert P.duplicate_row_count(df).first().duplicate_rows == int(pdf.drop(columns="srno").duplicated().sum())
    considered = [c for c in pdf.columns if c != "n"]
    r = P.rows_with_nulls(df).first()
    assert (r.rows_with_null, r.total_rows) == (int(pdf[considered].isna().any(axis=1).sum()), len(pdf))


def test_all_zero_columns(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 1.0), (2, -0.0, None, 0.0)], "srno long, z double, zn double, nz double")
    assert [r.column_name for r in P.all_zero_columns(df).collect()] == ["z"]


def test_correlation_matrix_matches_pairwise_pandas(spark):
    df, rows = _frame(spark)
    pdf = pd.DataFrame(rows, columns=df.columns)[["a", "b", "k"]]
    got = {(r.col_a, r.col_b): r.r for r in P.correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert len(got) == 9
    want = pdf.corr()
    for a in ("a", "b"):
        for b in ("a", "b"):
            assert math.isclose(got[(a, b)], want.loc[a, b], rel_tol=1e-9)
    assert got[("a", "k")] is None and got[("k", "k")] is None


def test_correlation_matrix_reads_each_row_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.range(0, 3000, numPartitions=3).selectExpr("double(id) a", "double(id * id) b")
    assert len(P.correlation_matrix(df.mapInArrow(counted, df.schema), ["a", "b"]).collect()) == 4
    assert read.value == 3000


def test_correlation_is_exact_across_partitions(spark):
    draw = np.random.default_rng(1)
    a = 1e9 + draw.standard_normal(4000)
    b = a + draw.standard_normal(4000)
    constant = np.where(np.arange(4000) % 2, 0.1, draw.standard_normal(4000))
    rows = [(float(x), float(y), float(c), 1.0 if i % 2 else None, float(i) if i == 7 else None) for i, (x, y, c) in enumerate(zip(a, b, constant))]
    df = spark.createDataFrame(rows, "a double, b double, c double, half double, one double").selectExpr("*", "if(half is null, null, a) odd_a").repartition(7)
    got = {(r.col_a, r.col_b): r.r for r in P.correlation_matrix(df, ["a", "b", "c", "one", "odd_a"]).collect()}
    assert math.isclose(got[("a", "b")], np.corrcoef(a - 1e9, b - 1e9)[0, 1], rel_tol=1e-6)
    assert got[("b", "a")] == got[("a", "b")] and got[("a", "a")] == 1
    # c varies, but not in the rows that have odd_a; a single row has no correlation.
    assert got[("c", "odd_a")] is None and got[("one", "one")] is None and got[("a", "one")] is None


def test_column_summary_matches_pandas(spark):
    df, rows = _frame(spark)
    pdf = pd.DataFrame(rows, columns=df.columns)
    out = {r.column_name: r for r in P.column_summary(df).collect()}
    for c in ("a", "b"):
        x = pdf[c].dropna()
        r = out[c]
        assert math.isclose(r.median, float(np.median(x)), rel_tol=1e-12)
        assert math.isclose(r.std, float(x.std()), rel_tol=1e-9)
        assert math.isclose(r.skewness, float(x.skew()), rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(r.kurtosis, float(x.kurt()), rel_tol=1e-6, abs_tol=1e-12)
    assert out["k"].skewness == 0.0 and out["k"].kurtosis == 0.0 and out["k"].mode == "7.0"
    assert out["s"].mode == pdf["s"].value_counts().sort_index().idxmax() and out["s"].min is None
    assert out["srno"].mode == "0" and out["n"].mode is None
    counts = pdf["b"].value_counts()
    assert out["b"].mode == repr(float(min(v for v, n in counts.items() if n == counts.max())))


def test_target_correlation_ranks_ties_and_nulls(spark):
    rows = [(i, float(i), float(2 * i), float(-i), 5.0) for i in range(10)]
    df = spark.createDataFrame(rows, "srno long, production_mt double, twice double, neg double, flat double")
    got = {r.column_name: (r.r, r.rank) for r in P.target_correlation(df).collect()}
    assert got["production_mt"][1] == 1 and got["twice"][1] == 1
    assert got["neg"][1] == 3 and got["flat"] == (None, 4)
