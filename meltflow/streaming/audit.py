"""Incremental audit of lab reports as their files arrive.

Each micro-batch of newly arrived quality rows is audited against the heat
table re-read for that batch, and its findings are written to the audit
table under the batch id.  A replayed batch (after a failure between the
write and the commit of the checkpoint) overwrites its own partition, so
every arriving row is audited exactly once across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meltflow.plans.reports import composition_audit
from meltflow.sources.model import SCHEMAS

BATCH_COLUMN = "batch_id"
AUDIT_SCHEMA = "grade_id bigint, grade string, heat_no bigint, missing_fields string"


def _writer(spark: SparkSession, read_heats: Callable[[], DataFrame], sink: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        found = composition_audit(batch, read_heats()).withColumn(BATCH_COLUMN, F.lit(batch_id))
        (
            found.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(sink)
        )

    return write_batch


def composition_audit_stream(
    spark: SparkSession,
    quality_source: str,
    heats_path: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the audit stream over the files matching ``quality_source``.

    ``available_now`` processes every file present and then stops; otherwise
    the query keeps running and picks up new files as they land.
    """
    reports = spark.readStream.schema(SCHEMAS["quality_analysis"]).format(fmt).load(quality_source)

    def read_heats() -> DataFrame:
        return spark.read.format(fmt).load(heats_path)

    writer = reports.writeStream.foreachBatch(_writer(spark, read_heats, sink)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_audit_log(spark: SparkSession, sink: str) -> DataFrame:
    """All findings written so far by the stream (empty before the first batch)."""
    try:
        return spark.read.parquet(sink).drop(BATCH_COLUMN).select("grade_id", "grade", "heat_no", "missing_fields")
    except Exception as err:  # the sink folder does not exist until a batch wrote findings
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], AUDIT_SCHEMA)
        raise


def publish_audit_log(spark: SparkSession, sink: str, database: str = "audit_stream") -> DataFrame:
    """Show the stream's findings as table ``composition_audit_log`` of ``database`` and return them.

    The database is the stream's own, apart from the findings of batch audits.
    """
    name = f"{database}.composition_audit_log"
    found = read_audit_log(spark, sink)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if not found.isEmpty():
        spark.catalog.createTable(name, path=sink, source="parquet")
        spark.catalog.recoverPartitions(name)
    return found
