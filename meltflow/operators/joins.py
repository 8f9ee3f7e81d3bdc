"""Join helpers that keep fan-out linear.

Child tables (raw material, process metrics, shift records) are keyed by a
heat number that repeats on both sides, so a literal join multiplies rows per
key.  ``rollup_children`` reduces a child to one row per key holding its row
count and the sums and non-NULL counts a report needs; joining that to the
heats gives the same totals, averages and pair counts as the literal join at
linear cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_children(
    child: DataFrame,
    key: str,
    prefix: str,
    where: Column | None = None,
    sums: Iterable[str] = (),
    counts: Iterable[str] = (),
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per ``key``: ``{prefix}_rows`` plus sums and non-NULL counts.

    ``sums`` adds ``{prefix}_sum_{c}``, ``counts`` adds ``{prefix}_nn_{c}``, and
    ``extra`` adds named aggregate expressions as given.
    """
    src = child if where is None else child.where(where)
    aggs = [F.count(F.lit(1)).alias(f"{prefix}_rows")]
    aggs += [F.sum(c).alias(f"{prefix}_sum_{c}") for c in sums]
    aggs += [F.count(c).alias(f"{prefix}_nn_{c}") for c in counts]
    aggs += [e.alias(n) for n, e in (extra or {}).items()]
    return src.groupBy(key).agg(*aggs)
