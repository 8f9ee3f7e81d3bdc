"""Pre-aggregated reports equal literal joins when heat numbers repeat on both sides."""

from __future__ import annotations

import datetime as dt
import decimal
import random

import pytest

from meltflow.plans import reports as R
from meltflow.sources.model import SCHEMAS, HeatModel
from tests.helpers import same_rows


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(21)
    grades = [(i, f"G{i % 4}", None if i == 3 else i % 3) for i in range(8)]
    prices = [(i, decimal.Decimal(f"{100 + 7 * i}.25"), 0 if i == 5 else 900 + i) for i in range(7)]
    heats = []
    for h in range(300):
        heat_no = h // 2 if h % 7 == 0 else h + 1000
        ts = None if h % 31 == 0 else dt.datetime(2023, 1 + h % 6, 1 + h % 27, h % 24, 0)
        prod = rng.choice([None, 0.0] + [rng.randint(100, 9000) / 64 for _ in range(8)])
        gid = rng.choice([None, 99] + list(range(8)))
        heats.append((h, heat_no, gid, None if gid is None else f"G{gid % 4}", ts, prod, 50.0, 0.0, 1, 2, 3))
    hnos = [r[1] for r in heats] + [77777]
    raw = [(i, rng.choice(hnos), rng.choice([None, 0.0, rng.randint(64, 9600) / 64]), rng.choice([None, 3.5]), 1.0, 2.0, None) for i in range(500)]
    metrics = [(i, rng.choice(hnos), rng.choice([None, -1.0, 0.0, rng.randint(64, 64000) / 64]), 5.0) for i in range(450)]
    shifts = [(i, rng.choice(hnos), "A", rng.choice([None, 90.0, 75.5]), 50.0, 10.0) for i in range(350)]
    quality = [(i, rng.choice(hnos), rng.choice([None, 0.0, 0.2]), 0.1, rng.choice([0.0, 0.5]), 0.02, None, dt.datetime(2023, 1, 1)) for i in range(200)]
    def mk(rows, name):
        return spark.createDataFrame(rows, SCHEMAS[name]).repartition(3)

    m = HeatModel(
        mk(grades, "grade_master"), mk(prices, "profit_margin"), mk(heats, "heat_master"),
        mk(raw, "raw_material_log"), mk(metrics, "process_metrics"), mk(shifts, "shift_performance"),
        mk(quality, "quality_analysis"),
    )
    for name, df in m.items():
        df.createOrReplaceTempView(f"fx_{name}")
    return m


LITERAL = {
    "scrap_rate_by_grade": """
        SELECT h.grade, sum(r.scrap_qty_mt) s, sum(h.production_mt) p
        FROM fx_heat_master h JOIN fx_raw_material_log r ON h.heat_no = r.heat_no GROUP BY h.grade""",
    "yield_by_grade": """
        SELECT h.grade, count(*) n, avg(h.production_mt / r.total_charge * 100) y
        FROM fx_heat_master h JOIN fx_raw_material_log r ON h.heat_no = r.heat_no
        WHERE r.total_charge > 0 AND h.production_mt > 0 GROUP BY h.grade HAVING count(*) >= 3""",
    "energy_by_grade": """
        SELECT g.grade, avg(e.kwh_per_ton) a FROM fx_process_metrics e JOIN fx_heat_master h ON e.heat_no = h.heat_no
        JOIN fx_grade_master g ON h.grade_id = g.grade_id WHERE e.kwh_per_ton > 0 GROUP BY g.grade""",
    "monthly_grade_summary": """
        SELECT g.grade, g.section, year(h.heat_ts) y, month(h.heat_ts) m, pm.profit_per_mt, pm.revenue_per_mt,
               count(*) n, sum(h.production_mt) p, avg(e.kwh_per_ton) e, avg(h.production_mt / r.total_charge * 100) yl,
               avg(s.tt_time) t
        FROM fx_heat_master h JOIN fx_grade_master g ON h.grade_id = g.grade_id
        JOIN fx_profit_margin pm ON h.grade_id = pm.grade_id
        LEFT JOIN fx_process_metrics e ON h.heat_no = e.heat_no
        LEFT JOIN fx_raw_material_log r ON h.heat_no = r.heat_no
        LEFT JOIN fx_shift_performance s ON h.heat_no = s.heat_no
        WHERE r.total_charge > 0 AND h.production_mt > 0
        GROUP BY g.grade, g.section, year(h.heat_ts), month(h.heat_ts), pm.profit_per_mt, pm.revenue_per_mt""",
}


def test_scrap_rate_pairs(spark, model):
    want = spark.sql(LITERAL["scrap_rate_by_grade"]).collect()
    got = R.scrap_rate_by_grade(model, n=1000).collect()
    exp = {r.grade: (r.s, r.p) for r in want}
    assert {r.grade for r in got} == set(exp)
    for r in got:
        s, p = exp[r.grade]
        assert r.total_production_mt == (None if p is None else round(p, 2))


def test_yield_pairs(spark, model):
    want = {r.grade: (r.n, round(r.y, 2)) for r in spark.sql(LITERAL["yield_by_grade"]).collect()}
    got = {r.grade: (r.heat_count, r.avg_yield_percentage) for r in R.yield_by_grade(model).collect()}
    assert got == want


def test_energy_pairs(spark, model):
    want = {r.grade: round(r.a, 2) for r in spark.sql(LITERAL["energy_by_grade"]).collect()}
    got = {r.grade: r.avg_energy_per_ton for r in R.energy_by_grade(model).collect()}
    assert got == want


def test_monthly_summary_pairs(spark, model):
    want = [
        (r.grade, r.section, r.y, r.m, r.n, r.p, r.profit_per_mt, r.revenue_per_mt, r.e, r.yl, r.t)
        for r in spark.sql(LITERAL["monthly_grade_summary"]).collect()
    ]
    got = [
        (r.grade, r.product_category, r.year, r.month, r.heat_count, r.total_production, r.profit_per_mt,
         r.revenue_per_mt, r.avg_energy_per_ton, r.avg_yield_percentage, r.avg_total_cycle_time)
        for r in R.monthly_grade_summary(model).collect()
    ]
    ok, why = same_rows(got, want)
    assert ok, why


def test_prefix_reports(model):
    full = R.production_by_grade(model).collect()
    assert R.top_produced_grades(model, n=3).collect() == full[:3]
    mix = R.grade_mix(model).collect()
    assert R.latest_grade_mix(model, n=10).collect() == mix[:10]


def test_audit_fields_and_repeats(spark, model):
    got = R.composition_audit(model.quality_analysis, model.heat_master).collect()
    want = spark.sql("""
        SELECT h.grade_id, h.grade, q.heat_no,
               concat_ws(', ', IF(q.c IS NULL OR q.c = 0, 'C', NULL), IF(q.si IS NULL OR q.si = 0, 'SI', NULL),
                         IF(q.mn IS NULL OR q.mn = 0, 'MN', NULL), IF(q.p IS NULL OR q.p = 0, 'P', NULL),
                         IF(q.s IS NULL OR q.s = 0, 'S', NULL)) AS missing_fields
        FROM fx_quality_analysis q JOIN fx_heat_master h ON q.heat_no = h.heat_no
        WHERE q.c IS NULL OR q.c = 0 OR q.si IS NULL OR q.si = 0 OR q.mn IS NULL OR q.mn = 0
           OR q.p IS NULL OR q.p = 0 OR q.s IS NULL OR q.s = 0""").collect()
    ok, why = same_rows(got, want)
    assert ok, why
    assert all(r.missing_fields.endswith("S") for r in got)


def test_results_do_not_depend_on_partitioning(model):
    a = R.monthly_grade_summary(model).collect()
    b = R.monthly_grade_summary(HeatModel(*[df.coalesce(1) for _, df in model.items()])).collect()
    ok, why = same_rows(a, b)
    assert ok, why
