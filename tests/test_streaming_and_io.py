"""The audit stream across restarts, and catalog and file round trips."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from meltflow.plans import jobs
from meltflow.plans import reports as R
from meltflow.sources.model import table_path
from meltflow.streaming import audit
from tests.helpers import same_rows


def test_stream_equals_batch_and_survives_restart(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    quality = spark.read.parquet(table_path(sf0001, "quality_analysis"))
    heats_path = table_path(sf0001, "heat_master")
    first, second = quality.where(F.col("qa_id") % 2 == 0), quality.where(F.col("qa_id") % 2 == 1)
    first.write.parquet(str(landing / "part1"))
    shutil.copytree(str(landing / "part1"), str(tmp_path / "staged1"))
    args = dict(
        quality_source=str(landing / "part*"),
        heats_path=heats_path,
        sink=str(tmp_path / "audit"),
        checkpoint=str(tmp_path / "checkpoint"),
    )
    audit.composition_audit_stream(spark, **args).awaitTermination()
    after_one = audit.read_audit_log(spark, args["sink"]).collect()
    heats = spark.read.parquet(heats_path)
    ok, why = same_rows(after_one, R.composition_audit(first, heats).collect())
    assert ok, why
    audit.composition_audit_stream(spark, **args).awaitTermination()
    assert len(audit.read_audit_log(spark, args["sink"]).collect()) == len(after_one)
    second.write.parquet(str(landing / "part2"))
    audit.composition_audit_stream(spark, **args).awaitTermination()
    ok, why = same_rows(audit.read_audit_log(spark, args["sink"]).collect(), R.composition_audit(quality, heats).collect())
    assert ok, why


def test_registered_stream_job_is_idempotent(spark, sf0001, tmp_path):
    state = str(tmp_path / "state")
    a = jobs.composition_audit_stream(spark, sf0001, state_dir=state).collect()
    b = jobs.composition_audit_stream(spark, sf0001, state_dir=state).collect()
    assert len(a) == len(b) > 0


def test_load_heat_model_publishes_and_reruns(spark, sf0001):
    first = {r.table_name: r.row_count for r in jobs.load_heat_model(spark, sf0001, database="fx_model").collect()}
    again = {r.table_name: r.row_count for r in jobs.load_heat_model(spark, sf0001, database="fx_model").collect()}
    assert first == again and len(first) == 7
    for name, n in first.items():
        assert spark.table(f"fx_model.{name}").count() == n == spark.read.parquet(table_path(sf0001, name)).count()
