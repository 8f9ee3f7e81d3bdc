"""Bands around group means: where the mean of a resampled group lies.

A group of n values is resampled by drawing n of them with replacement.  The band goes
from one percentile of the mean of such a draw to another.  How it is found depends on
what is exact enough for the group:

* Up to ``ENUMERATED`` values, all draws are enumerated.
* Where the bound of Berry and Esseen, with the group's fourth moment, shows that the
  mean is normal to within ``NORMAL_ERROR``, the band follows from mean and deviation.
* Any other group is resampled.  Up to ``UNITS`` values are drawn one by one; more are
  dealt by a hash into as many units, which are drawn whole.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator
from functools import cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENUMERATED = 6
NORMAL_ERROR = 0.015
BERRY_ESSEEN = 0.4748
UNITS = 4096
DRAWS = 2000


@cache
def all_draws(n: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each of n values occurs in every possible draw of n, and the draws' probabilities."""
    picks = list(itertools.combinations_with_replacement(range(n), n))
    times = np.array([np.bincount(p, minlength=n) for p in picks])
    ways = [math.factorial(n) / math.prod(map(math.factorial, row)) for row in times.tolist()]
    return times, np.array(ways) / float(n) ** n


def enumerated_bands(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Band of each row of ``values`` from the exact distribution of its resampled mean."""
    times, chance = all_draws(values.shape[1])
    means = values @ times.T / values.shape[1]
    order = np.argsort(means, axis=1)
    below = np.cumsum(chance[order], axis=1)
    at = np.column_stack([(below < p).sum(axis=1) for p in (low, high)])
    return np.take_along_axis(means, np.take_along_axis(order, np.minimum(at, len(chance) - 1), axis=1), axis=1)


def resampled_band(counts: np.ndarray, sums: np.ndarray, low: float, high: float) -> np.ndarray:
    """Band of one group from ``DRAWS`` draws of its units; equal groups draw alike."""
    order = np.lexsort((counts, sums))
    counts, sums = counts[order], sums[order]
    draw = np.random.default_rng(zlib.crc32(sums.tobytes()))
    means = []
    for _ in range(0, DRAWS, 100):
        picks = draw.integers(0, len(counts), (100, len(counts)))
        means.append(sums[picks].sum(axis=1) / counts[picks].sum(axis=1))
    return np.quantile(np.concatenate(means), [low, high])


def mean_bands(df: DataFrame, by: str, col: str, level: float = 0.95) -> DataFrame:
    """``(by, value_count, mean, ci_low, ci_high)`` for each non-NULL ``by``.

    NULL values do not count.  A group of one value has no band, one without values no
    mean either, and equal values give a band of width 0.
    """
    low, high = (1 - level) / 2, (1 + level) / 2
    rows = df.select(F.col(by).alias("by"), F.col(col).cast("double").alias("x"), F.monotonically_increasing_id().alias("row")).where("by IS NOT NULL")
    stats = rows.groupBy("by").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        (F.kurtosis("x") + 3).alias("tails"),
    )
    flat = F.col("lo") == F.col("hi")
    normal = BERRY_ESSEEN * F.pow("tails", F.lit(0.75)) / F.sqrt("n") <= NORMAL_ERROR
    reach = NormalDist().inv_cdf(high) * F.col("sd") / F.sqrt("n")
    closed = F.when(flat, F.array("lo", "lo")).when(normal & (F.col("n") > ENUMERATED), F.array(F.col("mean") - reach, F.col("mean") + reach))
    stats = stats.withColumn("closed", F.when(F.col("n") > 1, closed))

    open_groups = stats.where("n > 1 AND closed IS NULL").select("by", "n")
    values = rows.where("x IS NOT NULL").join(open_groups, "by")
    few = values.where(F.col("n") <= UNITS).select("by", F.lit(1).cast("long").alias("c"), F.col("x").alias("s"))
    unit = F.pmod(F.xxhash64("row"), F.lit(UNITS))
    many = values.where(F.col("n") > UNITS).groupBy("by", unit.alias("unit")).agg(F.count(F.lit(1)).alias("c"), F.sum("x").alias("s")).drop("unit")
    units = few.unionByName(many).groupBy("by").agg(F.collect_list("c").alias("c"), F.collect_list("s").alias("s"))

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts, counts, sums = batch.column("c").offsets.to_numpy(), batch.column("c").flatten().to_numpy(), batch.column("s").flatten().to_numpy()
            cuts = cuts - cuts[0]
            sizes = np.diff(cuts)
            found = np.zeros((len(sizes), 2))
            for n in np.unique(sizes[sizes <= ENUMERATED]):
                same = np.flatnonzero(sizes == n)
                for part in np.array_split(same, -(-len(same) // 1000)):
                    found[part] = enumerated_bands(np.sort(sums[cuts[part][:, None] + np.arange(n)], axis=1), low, high)
            for i in np.flatnonzero(sizes > ENUMERATED):
                found[i] = resampled_band(counts[cuts[i] : cuts[i + 1]], sums[cuts[i] : cuts[i + 1]], low, high)
            yield pa.RecordBatch.from_arrays([batch.column("by"), pa.array(found[:, 0]), pa.array(found[:, 1])], ["by", "band_low", "band_high"])

    kind = rows.schema["by"].dataType.simpleString()
    found = units.mapInArrow(bands, f"by {kind}, band_low double, band_high double")
    return stats.join(found, "by", "left").select(
        F.col("by").alias(by), F.col("n").alias("value_count"), "mean",
        F.coalesce(F.col("closed")[0], "band_low").alias("ci_low"), F.coalesce(F.col("closed")[1], "band_high").alias("ci_high"),
    )
