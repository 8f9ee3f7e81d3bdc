"""Key checks across the seven-table model.

Violations are reported, never repaired or rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltflow.sources.model import FOREIGN_KEYS, PRIMARY_KEYS, HeatModel


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_primary_keys(m: HeatModel) -> DataFrame:
    """Per table: rows, NULL keys and distinct key values held by more than one row."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        per_key = m.table(table).groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        frames.append(
            per_key.agg(
                F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("c"))), F.lit(0)).cast("long").alias("null_keys"),
                F.count_if(F.col(key).isNotNull() & (F.col("c") > 1)).cast("long").alias("duplicate_keys"),
            ).select(
                F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "row_count", "null_keys", "duplicate_keys"
            )
        )
    return _union_all(frames)


def check_foreign_keys(m: HeatModel) -> DataFrame:
    """Per relation: child rows whose non-NULL key matches no parent value."""
    frames = []
    for child, ckey, parent, pkey in FOREIGN_KEYS:
        parents = m.table(parent).select(F.col(pkey).alias(ckey)).where(F.col(ckey).isNotNull()).distinct()
        orphans = m.table(child).select(ckey).where(F.col(ckey).isNotNull()).join(parents, ckey, "left_anti")
        frames.append(
            orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(
                F.lit(f"{child}.{ckey} -> {parent}.{pkey}").alias("relation"), "orphan_rows"
            )
        )
    return _union_all(frames)
