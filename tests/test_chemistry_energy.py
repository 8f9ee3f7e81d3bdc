"""Chemistry-energy correlation equals a brute-force pandas computation on odd rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import random

import numpy as np
import pandas as pd

from meltflow.plans import reports as R
from meltflow.sources.model import SCHEMAS, HeatModel

ELEMENTS = ("c", "si", "mn", "p", "s")


def _model(spark):
    rng = random.Random(5)
    grades = [(1, "G1", 1)]
    prices = [(1, decimal.Decimal("10.00"), 100)]
    # Heat numbers 0..59, with 0..9 carried by two heats each.
    heats = [(i, i % 60, 1, "G1", dt.datetime(2023, 1, 1), 50.0, 50.0, 0.0, 1, 1, 1) for i in range(70)]
    hnos = list(range(60)) + [999]  # 999 is carried by no heat
    quality = []
    for i in range(160):
        vals = [rng.choice([None, 0.0, round(rng.uniform(0.01, 1.0), 3)]) for _ in ELEMENTS]
        quality.append((i, rng.choice(hnos), *vals, dt.datetime(2023, 1, 2)))
    quality += quality[:12]  # reports resent as identical rows
    metrics = [(i, rng.choice(hnos), rng.choice([None, -3.0, 0.0, rng.uniform(300, 700)]), 1.0) for i in range(150)]
    empty = spark.createDataFrame([], SCHEMAS["raw_material_log"])

    def mk(rows, name):
        return spark.createDataFrame(rows, SCHEMAS[name]).repartition(3)

    m = HeatModel(
        mk(grades, "grade_master"), mk(prices, "profit_margin"), mk(heats, "heat_master"),
        empty, mk(metrics, "process_metrics"), spark.createDataFrame([], SCHEMAS["shift_performance"]),
        mk(quality, "quality_analysis"),
    )
    return m, heats, quality, metrics


def _brute_force(heats, quality, metrics) -> dict[str, tuple[int, float]]:
    known = {h[1] for h in heats}
    q = pd.DataFrame(quality, columns=["qa_id", "heat_no", *ELEMENTS, "lab_rep_time"]).drop_duplicates()
    q = q[q.heat_no.isin(known)]
    for c in ELEMENTS:
        q[c] = q[c].where(q[c].notna() & (q[c] != 0))
    chem = q.groupby("heat_no")[list(ELEMENTS)].mean()
    e = pd.DataFrame(metrics, columns=["metric_id", "heat_no", "kwh_per_ton", "energy"])
    e = e[(e.kwh_per_ton > 0) & e.heat_no.isin(known)].groupby("heat_no").kwh_per_ton.mean()
    joined = chem.join(e, how="inner")
    out = {}
    for c in ELEMENTS:
        both = joined[[c, "kwh_per_ton"]].dropna()
        r = np.corrcoef(both[c], both.kwh_per_ton)[0, 1] if len(both) > 1 else float("nan")
        out[c.upper()] = (len(both), float(r))
    return out


def test_matches_brute_force(spark):
    m, heats, quality, metrics = _model(spark)
    got = {r.element: (r.heat_no_count, r.correlation) for r in R.composition_energy_correlation(m).collect()}
    want = _brute_force(heats, quality, metrics)
    assert set(got) == set(want)
    for k, (n, r) in want.items():
        assert got[k][0] == n
        assert math.isclose(got[k][1], r, rel_tol=1e-9, abs_tol=1e-12)


def test_sorted_by_absolute_correlation(spark):
    m, *_ = _model(spark)
    rs = [abs(r.correlation) for r in R.composition_energy_correlation(m).collect()]
    assert rs == sorted(rs, reverse=True)
