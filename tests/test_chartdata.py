"""Chart tables against numpy brute force and their conservation laws."""

from __future__ import annotations

import math
import random

import numpy as np

from meltflow.operators import chartdata as V


def _heats(spark, n=400, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append(
            (
                i,
                rng.choice(["A", "B", "C", "D", None]) if i % 50 else "HOT",
                rng.choice([None] + [round(rng.gauss(50, 8), 2) for _ in range(9)]),
                rng.choice([0, 1, None]),
                rng.choice([1, 2, 3]),
                round(rng.gauss(55, 6), 2),
            )
        )
    return spark.createDataFrame(rows, "heat_id long, grade string, production_mt double, hot_cold int, section_ic int, lm_wt double"), rows


def test_histogram_counts_sum_and_last_bin_closed(spark):
    df, rows = _heats(spark)
    out = V.histogram(df, ["production_mt"], bins=30).collect()
    xs = [r[2] for r in rows if r[2] is not None]
    assert len(out) == 30 and sum(r.row_count for r in out) == len(xs)
    counts, _ = np.histogram(xs, bins=30)
    assert [r.row_count for r in sorted(out, key=lambda r: r.bin)][-1] == counts[-1]


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(1, 4.0), (2, 4.0)], "heat_id long, production_mt double")
    out = sorted(V.histogram(df, ["production_mt"], bins=30).collect(), key=lambda r: r.bin)
    assert out[0].lower == 3.5 and math.isclose(out[-1].upper, 4.5) and sum(r.row_count for r in out) == 2


def test_density_matches_direct_sum(spark):
    df, rows = _heats(spark)
    xs = np.array([r[2] for r in rows if r[2] is not None])
    out = sorted(V.density_curve(df, "production_mt", grid=200).collect(), key=lambda r: r.grid_index)
    h = xs.std(ddof=1) * len(xs) ** (-0.2)
    for r in out[::37]:
        want = np.exp(-(((r.x - xs) / h) ** 2) / 2).sum() / (len(xs) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, want, rel_tol=1e-9)
    assert math.isclose(out[0].x, xs.min()) and math.isclose(out[-1].x, xs.max())


def test_box_stats_match_numpy(spark):
    df, rows = _heats(spark)
    out = {(r.grouping, r.group_value): r for r in V.box_stats(df).collect()}
    groups = {("all", None): [r[2] for r in rows]}
    for v in (0, 1):
        groups[("hot_cold", str(v))] = [r[2] for r in rows if r[3] == v]
    for key, vals in groups.items():
        x = np.array([v for v in vals if v is not None])
        q1, med, q3 = np.percentile(x, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = out[key]
        assert r.n == len(x)
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in ((r.q1, q1), (r.median, med), (r.q3, q3)))
        assert r.whisker_low == x[x >= lo].min() and r.whisker_high == x[x <= hi].max()
        assert r.outlier_count == int(((x < lo) | (x > hi)).sum())


def test_violin_quartiles_and_groups(spark):
    df, rows = _heats(spark)
    out = V.violin_stats(df, k=2, grid=100).collect()
    groups = {r.group_value for r in out}
    totals = {}
    for r in rows:
        if r[1] is not None:
            totals[r[1]] = totals.get(r[1], 0.0) + (r[2] or 0.0)
    top = sorted(totals, key=lambda g: (-totals[g], g))[:2]
    assert groups == {None, *top}
    x = np.array([r[5] for r in rows])
    overall = [r for r in out if r.group_value is None]
    assert len(overall) == 100
    assert math.isclose(overall[0].median, float(np.median(x)), rel_tol=1e-12)


def test_bootstrap_interval_close_to_numpy_bootstrap(spark):
    df, rows = _heats(spark, n=2000, seed=4)
    out = {r.hot_cold: r for r in V.group_mean_ci(df, "hot_cold", "production_mt", n_boot=1000, seed=1).collect()}
    rng = np.random.default_rng(0)
    for v in (0, 1):
        x = np.array([r[2] for r in rows if r[3] == v and r[2] is not None])
        means = rng.choice(x, size=(1000, len(x)), replace=True).mean(axis=1)
        lo, hi = np.percentile(means, [2.5, 97.5])
        half = 1.96 * x.std(ddof=1) / math.sqrt(len(x))
        r = out[v]
        assert math.isclose(r.mean_production, x.mean(), rel_tol=1e-12) and r.n == len(x)
        assert abs(r.ci_low - lo) <= 0.25 * half and abs(r.ci_high - hi) <= 0.25 * half
        assert r.ci_low <= r.mean_production <= r.ci_high


def test_totals_with_others_and_share(spark):
    df, rows = _heats(spark)
    out = {r.grade: r.total_production_mt for r in V.top_with_others(df, k=2).collect()}
    grand = sum(r[2] or 0.0 for r in rows if r[1] is not None)
    assert math.isclose(sum(out.values()), grand, rel_tol=1e-12) and "OTHERS" in out
    none_left = {r.grade: r.total_production_mt for r in V.top_with_others(df, k=50).collect()}
    assert none_left["OTHERS"] == 0.0
    share = V.top_share(df, k=3).collect()
    assert abs(sum(r.share_percentage for r in share) - 100) <= 0.15


def test_crosstab_zero_filled_and_sums(spark):
    df = spark.createDataFrame([("A", 1), ("A", 2), ("B", 1), (None, 2), ("B", None)], "grade string, section int")
    out = {(r.grade, r.section): r.heat_count for r in V.crosstab_long(df, "grade", "section").collect()}
    assert out == {("A", 1): 1, ("A", 2): 1, ("B", 1): 1, ("B", 2): 0}


def test_density_reaches_over_gaps(spark):
    xs = np.array([10.0 + 0.001 * i for i in range(3000)] + [900.0])
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "heat_id long, production_mt double")
    out = sorted(V.density_curve(df, "production_mt", grid=200).collect(), key=lambda r: r.grid_index)
    h = xs.std(ddof=1) * len(xs) ** (-0.2)
    assert [r.grid_index for r in out] == list(range(200))
    for r in out:
        want = np.exp(-(((r.x - xs) / h) ** 2) / 2).sum() / (len(xs) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, want, rel_tol=1e-9, abs_tol=1e-300)


def test_samples_do_not_depend_on_partitions(spark):
    df, rows = _heats(spark, 3000)
    whole = V.facet_points(df).collect()
    few = V.facet_points(df, max_rows=40)
    again = V.facet_points(df.repartition(7), max_rows=40)
    assert sorted(few.collect()) == sorted(again.collect())
    assert set(few.collect()) <= set(whole)
    assert {r[0]: r[1] for r in few.groupBy("hot_cold").count().collect()} == {0: 40, 1: 40}
    assert sorted(V.facet_points(df, max_rows=10**6).collect()) == sorted(whole)
    assert {r[0]: r[1] for r in V.scatter_points(df, ["lm_wt", "hot_cold"], max_rows=25).groupBy("x_column").count().collect()} == {"lm_wt": 25, "hot_cold": 25}


def test_wide_crosstab_has_the_cells_of_the_long_one(spark):
    df, _ = _heats(spark)
    wide = V.crosstab_wide(df, "grade", "section_ic", [1, 2, 3, 9])
    cells = {(r.grade, c): r[str(c)] for r in wide.collect() for c in (1, 2, 3, 9)}
    assert cells == {(r.grade, r.section_ic): r.heat_count for r in V.crosstab_long(df, "grade", "section_ic", col_values=[1, 2, 3, 9]).collect()}
