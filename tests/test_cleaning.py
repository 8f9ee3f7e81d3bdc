"""Cleaning steps on small hand-built frames, including odd rows."""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from meltflow.operators import clean
from meltflow.operators.fill import forward_fill


def _caps(spark, values, limit, accuracy=100_000):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    return clean.winsor_caps(df, ["v"], limit) if accuracy else None


def test_winsorize_examples(spark):
    assert _caps(spark, range(1, 101), 0.05) == {"v": (6.0, 95.0)}
    assert _caps(spark, range(1, 20), 0.05) == {"v": (1.0, 19.0)}


def test_winsorize_matches_rank_rule_and_is_idempotent(spark):
    rng = random.Random(7)
    for n in (1, 2, 7, 40, 333):
        vals = [rng.choice([rng.gauss(50, 10), 0.0, 500.0, 50.0]) for _ in range(n)]
        df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)] + [(n, None)], "srno long, v double")
        out = clean.winsorize(df, ["v"], 0.05)
        k = int(0.05 * n)
        s = sorted(vals)
        lo, hi = s[k], s[n - 1 - k]
        got = {r.srno: r.v for r in out.collect()}
        assert got[n] is None
        assert all(got[i] == min(max(v, lo), hi) for i, v in enumerate(vals))
        again = {r.srno: r.v for r in clean.winsorize(out, ["v"], 0.05).collect()}
        assert again == got


def test_winsorize_flagged_only_caps_flagged_columns(spark):
    rows = [(i, float(i % 10), 1000.0 if i == 0 else float(i % 7)) for i in range(200)]
    df = spark.createDataFrame(rows, "srno long, flat double, spiky double")
    flagged = clean.outlier_columns(df, ["flat", "spiky"])
    assert flagged == ["spiky"]
    out = {r.srno: r for r in clean.winsorize_flagged(df, ["flat", "spiky"]).collect()}
    assert out[0].spiky < 1000.0 and out[0].flat == 0.0


def test_fill_blanks_and_text_steps(spark):
    # Made-up sheet cells, including blank, whitespace-only and odd grade texts.
    rows = [
        (1, None, None, None, " msr-1008. ", "lead 07", 12.75),
        (2, " ", 1.0, 3.0, " - ", "Lead 07", -3.5),
        (3, "\t\n", None, 2.0, "nan", None, None),
        (4, "4", 0.0, None, "ＭＳＲ1008", "LEAD 7", 5.0),
        (5, "", None, None, None, "x", 7.0),
    ]
    df = spark.createDataFrame(rows, "srno long, sen_open string, hot_cold double, temp_time double, grade string, shift_incharge string, heat_no double")
    filled = {r.srno: r for r in clean.fill_blanks(df).collect()}
    assert [filled[i].sen_open for i in range(1, 6)] == ["0", "0", "0", "4", "0"]
    assert filled[1].hot_cold == 0.0 and filled[4].temp_time == 0.0 and filled[2].temp_time == 3.0
    grades = {r.srno: r.grade for r in clean.fill_constant(clean.normalize_grade(df)).collect()}
    assert grades == {1: "MSR1008", 2: "Unknown", 3: "Unknown", 4: "1008", 5: "Unknown"}
    heat = {r.srno: r.heat_no for r in clean.cast_heat_no(df).collect()}
    assert heat == {1: 12, 2: -3, 3: None, 4: 5, 5: 7}
    upper = {r.srno: r.grade for r in clean.uppercase_columns(df).collect()}
    assert upper[4] == "ＭＳＲ1008" and upper[1] == " MSR-1008. "


def test_forward_fill_matches_pandas_across_buckets(spark):
    rng = random.Random(11)
    srnos = sorted(rng.sample(range(1, 5000), 900))
    rows = [(s, rng.choice([None, None, float(s)]), rng.choice([None, float(-s)])) for s in srnos]
    rows[0] = (rows[0][0], None, None)
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "srno long, a double, b double")
    got = forward_fill(df, ["a", "b"], order_by="srno", bucket_width=64).orderBy("srno").toPandas()
    want = pd.DataFrame(rows, columns=["srno", "a", "b"]).sort_values("srno").ffill()
    assert got["a"].isna().equals(want["a"].isna()) and got["b"].isna().equals(want["b"].isna())
    assert (got["a"].fillna(0) == want["a"].fillna(0)).all() and (got["b"].fillna(0) == want["b"].fillna(0)).all()


def test_label_encode_sorted_codes_and_null_last(spark):
    rows = [(1, "b", "Z"), (2, "a", None), (3, "B", "Z"), (4, None, "y"), (5, "a", "y")]
    df = spark.createDataFrame(rows, "srno long, s string, t string")
    out = {r.srno: (r.s, r.t) for r in clean.label_encode(df, ["s", "t"]).collect()}
    # code-point order: 'B' < 'a' < 'b'; 'Z' < 'y'
    assert out == {1: (2, 0), 2: (1, 2), 3: (0, 0), 4: (3, 1), 5: (1, 1)}


def test_impute_mean_and_drop_null_columns(spark):
    df = spark.createDataFrame([(1, 2.0, None), (2, None, None), (3, 4.0, None)], "srno long, p double, e string")
    assert [r.p for r in clean.impute_mean(df, "p").orderBy("srno").collect()] == [2.0, 3.0, 4.0]
    assert clean.drop_null_columns(df).columns == ["srno", "p"]
    assert clean.drop_null_columns(df.withColumn("e", F.lit(" "))).columns == ["srno", "p", "e"]
