"""Per-line features and the Yeo-Johnson fit against brute force."""

from __future__ import annotations

import math

import numpy as np

from meltflow.operators import features as Fe
from meltflow.sources.model import load_heat_log


def test_down_and_arcing_time_examples(spark):
    rows = [(1, 70.0, 40.0, 10.0), (2, 40.0, 40.0, 10.0), (3, None, 40.0, 10.0), (4, 100.0, 30.0, 5.0)]
    df = spark.createDataFrame(rows, "srno long, tt_time double, melt_time double, ta_time double")
    got = {r.srno: (r.down_time, r.arcing_time) for r in Fe.arcing_time(df).collect()}
    assert got == {1: (20.0, 10.0), 2: (0.0, 30.0), 3: (None, None), 4: (65.0, 0.0)}


def test_ratios_never_divide_by_zero(spark):
    rows = [(1, 0.0, 5.0, 5.0, 2.0), (2, None, 5.0, 5.0, 2.0), (3, 10.0, 5.0, 4.0, None)]
    df = spark.createDataFrame(rows, "srno long, total_charge double, tot_dri_qty double, scrap_qty_mt double, lm_wt double")
    got = {r.srno: (r.dri_fraction, r.scrap_fraction) for r in Fe.charge_fractions(df).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (0.5, 0.4)}
    assert {r.srno: r.metal_yield for r in Fe.metal_yield(df).collect()} == {1: None, 2: None, 3: None}


def test_standard_scale_constant_and_moments(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 3.0), (3, None)], "srno long, lm_wt double")
    assert [r.lm_wt_std for r in Fe.standard_scale(df).orderBy("srno").collect()] == [0.0, 0.0, None]
    df = spark.createDataFrame([(i, float(i * i)) for i in range(20)], "srno long, lm_wt double")
    z = np.array([r.lm_wt_std for r in Fe.standard_scale(df).collect()])
    assert abs(z.mean()) < 1e-12 and abs(z.std() - 1) < 1e-12


def _loglik(x: np.ndarray, lam: float) -> float:
    pos = x >= 0
    psi = np.empty_like(x)
    psi[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    psi[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
    var = psi.var()
    if not np.isfinite(var) or var <= 0:
        return -math.inf
    return -len(x) / 2 * math.log(var) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def _argmax(x: np.ndarray) -> float:
    grid = np.linspace(-5, 7, 1201)
    best = grid[int(np.argmax([_loglik(x, g) for g in grid]))]
    a, b = best - 0.01, best + 0.01
    for _ in range(100):
        m1, m2 = a + (b - a) / 3, b - (b - a) / 3
        if _loglik(x, m1) < _loglik(x, m2):
            a = m1
        else:
            b = m2
    return (a + b) / 2


def test_yeo_johnson_fit_matches_brute_force(spark, sf0001):
    log = load_heat_log(spark, sf0001).select("srno", "production_mt", "energy")
    out, lambdas = Fe.yeo_johnson(log, ["production_mt", "energy"])
    pdf = log.toPandas()
    for c in ("production_mt", "energy"):
        x = pdf[c].dropna().to_numpy()
        assert abs(lambdas[c] - _argmax(x)) < 1e-3
        z = np.array([r[0] for r in out.select(f"{c}_pt").collect() if r[0] is not None])
        assert abs(z.mean()) < 1e-9 and abs(z.std() - 1) < 1e-9


def test_yeo_johnson_handles_negative_values(spark):
    vals = [-3.0, -1.0, -0.5, 0.0, 0.2, 1.0, 2.0, 4.0, 9.0, 20.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "srno long, x double")
    fitted = Fe.fit_yeo_johnson(df, ["x"])
    assert abs(fitted["x"][0] - _argmax(np.array(vals))) < 1e-3
