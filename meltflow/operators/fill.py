"""Forward fill in line order without moving the table into one task.

An unpartitioned window would send every row to a single task.  Instead the
order column is cut into fixed-width buckets: each bucket is filled inside
its own window partition, each bucket's last known value is carried across
the small per-bucket table, and that carried value seeds the rows of the
next buckets that are still missing one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BUCKET_WIDTH = 1 << 17


def forward_fill(
    df: DataFrame,
    cols: Sequence[str],
    order_by: str = "srno",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Replace NULLs in ``cols`` by the nearest earlier non-NULL value.

    Earlier means a smaller ``order_by`` value (an integral column such as a
    line number).  Leading NULLs stay NULL; non-NULL values are unchanged.
    """
    bucket = F.floor(F.col(order_by) / F.lit(bucket_width)).alias("__bucket")
    staged = df.withColumn("__bucket", bucket)
    inside = Window.partitionBy("__bucket").orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        staged = staged.withColumn(f"__in_{c}", F.last(c, ignorenulls=True).over(inside))

    last_per_bucket = staged.groupBy("__bucket").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(f"__last_{c}") for c in cols]
    )
    # One row per bucket: ordering this table in one task is bounded by rows / bucket_width.
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_per_bucket.select(
        "__bucket", *[F.last(f"__last_{c}", ignorenulls=True).over(before).alias(f"__seed_{c}") for c in cols]
    )
    out = staged.join(carried, "__bucket", "left")
    filled = {c: F.coalesce(F.col(f"__in_{c}"), F.col(f"__seed_{c}")) for c in cols}
    return out.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])
