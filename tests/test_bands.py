"""Bands of resampled means against the exact distribution of such means."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from meltflow.operators.bands import UNITS, mean_bands, resampled_band


def _within(values: list[float], low: float, high: float, means: np.ndarray) -> bool:
    """Whether the bounds lie from the 0.5th to the 6th and from the 94th to the 99.5th percentile."""
    below = lambda x: np.mean(means < x - 1e-9)
    upto = lambda x: np.mean(means <= x + 1e-9)
    return below(low) <= 0.06 and upto(low) >= 0.005 and below(high) <= 0.995 and upto(high) >= 0.94


def test_small_groups_match_full_enumeration(spark):
    draw = np.random.default_rng(4)
    groups = {f"{n}-{k}": np.round(draw.exponential(20, n) if k % 2 else draw.normal(50, 5, n), 2).tolist() for n in range(2, 7) for k in range(6)}
    groups["two alike"] = [3.0, 3.0, 9.0]
    rows = [(g, v) for g, values in groups.items() for v in values]
    got = {r.g: r for r in mean_bands(spark.createDataFrame(rows, "g string, x double"), "g", "x").collect()}
    for g, values in groups.items():
        means = np.array(list(itertools.product(values, repeat=len(values)))).mean(axis=1)
        assert got[g].value_count == len(values) and got[g].mean == pytest.approx(np.mean(values))
        assert got[g].ci_low == pytest.approx(np.quantile(means, 0.025, method="inverted_cdf"))
        assert got[g].ci_high == pytest.approx(np.quantile(means, 0.975, method="inverted_cdf"))
        assert _within(values, got[g].ci_low, got[g].ci_high, means)


@pytest.mark.parametrize("n", [7, 40, 900, UNITS + 500, 40_000])
@pytest.mark.parametrize("kind", ["even", "one far value"])
def test_larger_groups_match_many_draws(spark, n, kind):
    values = np.round(50 + 5 * np.sin(np.arange(n) ** 1.5), 2)
    if kind != "even":
        values[0] = 1e7
    got = mean_bands(spark.createDataFrame([("g", float(v)) for v in values], "g string, x double").repartition(4), "g", "x").first()
    draw = np.random.default_rng(1)
    distinct, counts = np.unique(values, return_counts=True)
    means = draw.multinomial(n, counts / n, 20_000) @ distinct / n if len(distinct) < 5000 else np.array([])
    assert _within(values, got.ci_low, got.ci_high, means)
    assert got.ci_low <= got.mean <= got.ci_high


def test_groups_without_spread_or_values(spark):
    rows = [("none", None), ("one", 2.0), ("one", None), (None, 5.0)] + [("same", 0.1)] * 7
    got = {r.g: tuple(r)[1:] for r in mean_bands(spark.createDataFrame(rows, "g string, x double"), "g", "x").collect()}
    assert got["none"] == (0, None, None, None) and got["one"] == (1, 2.0, None, None)
    assert got["same"][0] == 7 and got["same"][2:] == (0.1, 0.1)
    assert len(got) == 3


def test_equal_groups_draw_alike():
    values = np.array([5.0, 1.0, 9.0, 2.0, 7.0, 7.0, 3.0])
    one = np.ones(7, int)
    assert (resampled_band(one, values, 0.025, 0.975) == resampled_band(one, values[::-1], 0.025, 0.975)).all()
