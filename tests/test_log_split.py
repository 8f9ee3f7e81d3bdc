"""The wide log as keyed tables, and what each of its lines should have produced."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meltflow.operators.regression import with_expected
from meltflow.plans import jobs, log_split, reports
from meltflow.sources.model import load_heat_log, load_model


def test_reports_run_on_a_split_log(spark, data_dir):
    root = f"{data_dir}/odd"
    heats = jobs.split_heat_log(spark, root)
    log = load_heat_log(spark, root)
    assert heats.count() == log.drop("srno").distinct().count()
    ids = {r.heat_id for r in heats.collect()}
    for name in log_split.HEAT_TABLES:
        table = spark.table(f"{log_split.DATABASE}.{name}")
        assert {r.heat_id for r in table.select("heat_id").collect()} == ids
        assert table.count() == len(ids) and "heat_no" in table.columns
    model = log_split.model_of_log(load_model(spark, root))
    totals = {r[0]: r[1] for r in reports.production_by_grade(model).collect()}
    assert len(totals) > 10
    assert reports.charge_vs_output(model).count() > 0


def test_grades_do_not_depend_on_spelling(spark):
    log = spark.createDataFrame(
        [(4, 1.0, "msr-1008"), (2, 1.0, "msr-1008"), (3, 1.0, "MSR 1008 "), (5, None, " - "), (6, None, "nan"), (7, None, None)],
        "srno long, heat_no double, grade string",
    )
    rest = {c: F.lit(None).cast(t) for c, t in load_types().items() if c not in log.columns}
    log = log.withColumns(rest)
    grades = spark.createDataFrame([(9, "MSR.1008"), (8, "msr1008"), (1, "Unknown")], "grade_id long, grade string")
    found = log_split.split_heats(log_split.distinct_heats(log), grades)["heat_master"]
    assert sorted((r.heat_id, r.grade, r.grade_id) for r in found.collect()) == [
        (2, "MSR1008", 8), (3, "MSR1008", 8), (5, "Unknown", None), (6, "Unknown", None), (7, "Unknown", None),
    ]


def load_types() -> dict[str, str]:
    from meltflow.sources.model import SCHEMAS

    return {f.name: f.dataType.simpleString() for f in SCHEMAS["heat_log"]}


def test_expected_values_never_saw_their_row(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(60, 10, 400)
    y = 0.8 * x + 3 + draw.normal(0, 0.5, 400)
    y[:20] = 900.0
    rows = [(i, float(a) if i % 9 else None, float(b)) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame([*rows, (400, *rows[5][1:])], "n long, x double, y double")
    got = {r.n: r for r in with_expected(df, "y", ["x"], ["x", "y"]).collect()}
    assert got[400].expected == got[5].expected
    known = [r for r in got.values() if r.x is not None and r.n >= 20]
    assert np.median([abs(r.expected - (0.8 * r.x + 3)) for r in known]) < 0.3
    # Another target of one row, within its fold, leaves its own expectation as it was.
    alone = spark.createDataFrame([(1, 2.0, 5.0)], "n long, x double, y double")
    assert with_expected(alone, "y", ["x"], ["x"]).first().expected == 0.0
    changed = df.withColumn("y", F.when(F.col("n") == 30, 1e6).otherwise(F.col("y")))
    assert {r.n: r.expected for r in with_expected(changed, "y", ["x"], ["n"]).collect()}[30] == pytest.approx(
        {r.n: r.expected for r in with_expected(df, "y", ["x"], ["n"]).collect()}[30]
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_production_beats_the_median(spark, data_dir, folder):
    rows = jobs.expected_production(spark, f"{data_dir}/{folder}").collect()
    made = np.array([r.production_mt for r in rows])
    short = np.array([r.shortfall_mt for r in rows], float)
    assert np.isfinite(short).all()
    assert np.abs(short).mean() <= 0.6 * np.abs(made - np.median(made)).mean()
