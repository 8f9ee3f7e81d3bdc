"""Samples of a fixed size that do not depend on how the rows are partitioned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows are counted in this many cells per group by their hash; only the last cell needed is sampled in part.
CELL_BITS = 20


def sample_rows(df: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """At most ``n`` rows of each group ``by``, those with the smallest hashes of all columns.

    Cell counts tell which hashes can be among the ``n`` smallest, so a group's other
    rows are dropped where they lie, and no task ranks a large group.
    """
    columns = df.columns
    rows = df.withColumns({"_hash": F.xxhash64(*(F.col(f"`{c}`") for c in columns)), "_by": F.struct(F.lit(0), *by)})
    rows = rows.withColumn("_cell", F.shiftright("_hash", 64 - CELL_BITS))
    counts = rows.groupBy("_by", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_by").orderBy("_cell")) - F.col("_n")
    cells = counts.withColumn("_before", before).where(F.col("_before") < n).select("_by", "_cell")
    rank = F.row_number().over(Window.partitionBy("_by").orderBy("_hash"))
    return rows.join(cells, ["_by", "_cell"]).withColumn("_rank", rank).where(F.col("_rank") <= n).select(*(f"`{c}`" for c in columns))
