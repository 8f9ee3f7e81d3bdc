"""Crew performance equals a brute-force pandas computation on odd rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import random

import pandas as pd

from meltflow.plans import reports as R
from meltflow.sources.model import SCHEMAS, HeatModel


def _model(spark):
    rng = random.Random(11)
    heats = []
    for i in range(80):
        ts = None if i % 17 == 0 else dt.datetime(2023, 1 + i % 3, 1 + i % 27, 5)
        prod = 0.0 if i % 13 == 0 else round(rng.uniform(30, 60), 2)
        # Heat numbers 0..69: heats 70..79 reuse the numbers 0..9.
        heats.append((i, i % 70, 1, "G1", ts, prod, prod, 0.0, 1, 1, 1))
    hnos = list(range(70)) + [None, 555]  # 555 belongs to no heat
    shifts = []
    for i in range(120):
        t = [rng.choice([None, float(rng.randint(30, 70))]) for _ in range(3)]
        shifts.append((1000 + i, rng.choice(hnos), rng.choice(["A", "B", "C", None]), *t))
    shifts += shifts[:10]  # records resent as identical rows
    shifts += [(1000, 3, "A", 99.0, 90.0, 9.0)]  # a reused shift id with a different record
    metrics = [(i, rng.choice(hnos), rng.choice([None, -1.0, 0.0, rng.uniform(300, 700)]), 1.0) for i in range(150)]

    def mk(rows, name):
        return spark.createDataFrame(rows, SCHEMAS[name]).repartition(3)

    empty = spark.createDataFrame([], SCHEMAS["raw_material_log"])
    m = HeatModel(
        mk([(1, "G1", 1)], "grade_master"),
        mk([(1, decimal.Decimal("10.00"), 100)], "profit_margin"),
        mk(heats, "heat_master"),
        empty,
        mk(metrics, "process_metrics"),
        mk(shifts, "shift_performance"),
        spark.createDataFrame([], SCHEMAS["quality_analysis"]),
    )
    return m, heats, shifts, metrics


def _brute_force(heats, shifts, metrics):
    h = pd.DataFrame(heats, columns=[f.name for f in SCHEMAS["heat_master"].fields])
    h = h[(h.production_mt > 0) & h.heat_ts.notna()].copy()
    ts = pd.to_datetime(h.heat_ts)
    h["year"], h["month"] = ts.dt.year, ts.dt.month
    s = pd.DataFrame(shifts, columns=[f.name for f in SCHEMAS["shift_performance"].fields])
    s = s[s.heat_no.notna() & s["shift"].notna()].drop_duplicates()
    e = pd.DataFrame(metrics, columns=[f.name for f in SCHEMAS["process_metrics"].fields])
    e = e[e.heat_no.notna() & (e.kwh_per_ton > 0)].groupby("heat_no").kwh_per_ton.mean()
    out = {}
    for _, heat in h.iterrows():
        mine = s[s.heat_no == heat.heat_no]
        for crew, recs in mine.groupby("shift"):
            o = out.setdefault((crew, heat.year, heat.month), {"n": 0, "p": 0.0, "t": [], "k": []})
            o["n"] += 1
            o["p"] += heat.production_mt
            o["t"].append(recs[["tt_time", "melt_time", "ta_time"]])
            if heat.heat_no in e.index:
                o["k"].append(e[heat.heat_no])
    want = {}
    for key, o in out.items():
        t = pd.concat(o["t"])
        want[key] = (o["n"], o["p"], *[t[c].mean() for c in t.columns], sum(o["k"]) / len(o["k"]) if o["k"] else None)
    return want


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9)


def test_matches_brute_force(spark):
    m, heats, shifts, metrics = _model(spark)
    got = {(r.crew, r.year, r.month): tuple(r)[3:] for r in R.crew_performance(m).collect()}
    want = _brute_force(heats, shifts, metrics)
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k][0] == w[0], k
        assert all(_close(w[i], got[k][i]) for i in range(1, 6)), (k, got[k], w)


def test_ordered_by_crew_and_month(spark):
    m, *_ = _model(spark)
    keys = [(r.crew, r.year, r.month) for r in R.crew_performance(m).collect()]
    assert keys == sorted(keys)
