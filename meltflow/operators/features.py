"""Process features derived per heat-log line, plus scaling transforms.

Per-line features are plain column expressions.  The scaling transforms fit
their parameters with aggregate passes (means, deviations, likelihoods) and
bring back only those scalars.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meltflow.functions.exprs import floor_zero, safe_div
from meltflow.operators.ranks import unpivot_columns

# Oxygen needed per kWh of furnace energy.
OXYGEN_PER_KWH = 0.002


def down_time_expr() -> Column:
    return floor_zero(F.col("tt_time") - (F.col("melt_time") + F.col("ta_time")))


def down_time(df: DataFrame) -> DataFrame:
    """``max(0, tt_time - (melt_time + ta_time))``; NULL inputs give NULL."""
    return df.withColumn("down_time", down_time_expr())


def arcing_time(df: DataFrame) -> DataFrame:
    """``max(0, melt_time - (ta_time + down_time))``, computing down time if absent."""
    if "down_time" not in df.columns:
        df = down_time(df)
    return df.withColumn("arcing_time", floor_zero(F.col("melt_time") - (F.col("ta_time") + F.col("down_time"))))


def oxygen_required(df: DataFrame) -> DataFrame:
    return df.withColumn("o2req", F.col("energy") * F.lit(OXYGEN_PER_KWH))


def furnace_power(df: DataFrame) -> DataFrame:
    """Fix the sign of ``kwh_per_min`` and add ``power = kwh_per_min * melt_time``."""
    df = df.withColumn("kwh_per_min", F.abs(F.col("kwh_per_min")))
    return df.withColumn("power", F.col("kwh_per_min") * F.col("melt_time"))


def lime_balance(df: DataFrame) -> DataFrame:
    """Lime not accounted for by the lime, dolo and dolomite additions."""
    return df.withColumn("lime2", F.col("tot_lime_qty") - (F.col("lime") + F.col("dolo") + F.col("dolomit")))


def pig_iron_balance(df: DataFrame) -> DataFrame:
    """Pig iron as what the other charge parts leave of the total charge."""
    parts = F.col("scrap_qty_mt") + F.col("tot_dri_qty") + F.col("hot_metal") + F.col("remet") + F.col("shrad")
    return df.withColumn("pigiron", F.col("total_charge") - parts)


def charge_fractions(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "dri_fraction": safe_div("tot_dri_qty", "total_charge"),
            "scrap_fraction": safe_div("scrap_qty_mt", "total_charge"),
        }
    )


def metal_yield(df: DataFrame) -> DataFrame:
    return df.withColumn("metal_yield", safe_div("lm_wt", "total_charge"))


def time_ratios(df: DataFrame) -> DataFrame:
    dt = F.col("down_time") if "down_time" in df.columns else down_time_expr()
    return df.withColumns(
        {
            "melt_to_turnaround_ratio": safe_div("melt_time", "ta_time"),
            "down_time_fraction": safe_div(dt, F.col("tt_time")),
        }
    )


def standard_scale(df: DataFrame, col: str = "lm_wt", out: str | None = None) -> DataFrame:
    """Population z-score; 0 for a constant column, NULL stays NULL."""
    out = out or f"{col}_std"
    row = df.agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")).first()
    mean, sd = row["m"], row["s"]
    if mean is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    x = F.col(col)
    scaled = F.lit(0.0) if not sd else (x - F.lit(mean)) / F.lit(sd)
    return df.withColumn(out, F.when(x.isNotNull(), scaled))


# --------------------------------------------------------------------------
# Yeo-Johnson power transform
# --------------------------------------------------------------------------


def yeo_johnson_expr(x: Column, lam: float | Column) -> Column:
    """psi(x, lambda) of Yeo and Johnson (Biometrika, 2000); ``lam`` may be a column.

    Written with ``expm1`` and ``log1p`` so that it stays accurate when
    (x+1)^lambda is close to 1 or to 0.
    """
    if not isinstance(lam, Column):
        lam = F.lit(float(lam))
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise(F.expm1(lam * F.log1p(x)) / lam)
    neg = F.when(F.abs(lam - 2) < 1e-12, -F.log1p(-x)).otherwise(-F.expm1((2 - lam) * F.log1p(-x)) / (2 - lam))
    return F.when(x >= 0, pos).otherwise(neg)


def yeo_johnson_value(x: float, lam: float) -> float:
    """psi(x, lambda) for one scalar."""
    if x >= 0:
        return math.log1p(x) if abs(lam) < 1e-12 else math.expm1(lam * math.log1p(x)) / lam
    return -math.log1p(-x) if abs(lam - 2) < 1e-12 else -math.expm1((2 - lam) * math.log1p(-x)) / (2 - lam)


def _yeo_johnson_delta(x: Column, lam: Column, ref: Column, a0: Column) -> Column:
    """psi(x) - psi(x_ref) without cancellation.

    For x and x_ref both non-negative, with a = log1p(x) and a0 = log1p(x_ref),
    the difference is exp(lambda a0) * expm1(lambda (a - a0)) / lambda, which
    keeps its precision even where psi itself is nearly constant.
    """
    a = F.log1p(x)
    both = F.when(F.abs(lam) < 1e-12, a - a0).otherwise(F.exp(lam * a0) * F.expm1(lam * (a - a0)) / lam)
    return F.when((x >= 0) & a0.isNotNull(), both).otherwise(yeo_johnson_expr(x, lam) - ref)


def _score_grid(counts: DataFrame, grids: dict[str, list[float]], refs: dict[str, float]) -> dict[str, list[tuple]]:
    """One pass: ``(lambda, sum c*d, sum c*d^2)`` per column and lambda, d = psi(x) - psi(x_ref).

    The grid is data: each distinct value meets every lambda of its column,
    so the plan holds one small expression instead of one per lambda.
    Shifting by psi at the column mean keeps the variance free of cancellation.
    """
    spark = counts.sparkSession
    rows = []
    for c, grid in grids.items():
        for lam in grid:
            try:
                ref = yeo_johnson_value(refs[c], lam)
            except OverflowError:
                continue
            a0 = math.log1p(refs[c]) if refs[c] >= 0 else None
            rows.append((c, float(lam), float(ref), a0))
    grid_df = spark.createDataFrame(rows, "column_name string, lam double, ref double, a0 double")
    d = _yeo_johnson_delta(F.col("x"), F.col("lam"), F.col("ref"), F.col("a0"))
    scored = (
        counts.join(F.broadcast(grid_df), "column_name")
        .withColumn("d", d)
        .groupBy("column_name", "lam", "ref")
        .agg(F.sum(F.col("c") * F.col("d")).alias("s1"), F.sum(F.col("c") * F.col("d") * F.col("d")).alias("s2"))
        .collect()
    )
    out: dict[str, list[tuple]] = {c: [] for c in grids}
    for r in scored:
        out[r["column_name"]].append((r["lam"], r["ref"], r["s1"], r["s2"]))
    for c in out:
        out[c].sort()
    return out


def fit_yeo_johnson(
    df: DataFrame,
    cols: Sequence[str],
    lo: float = -4.0,
    hi: float = 6.0,
    points: int = 101,
    tol: float = 1e-6,
    max_rounds: int = 30,
) -> dict[str, tuple[float, float, float]]:
    """Maximum-likelihood lambda per column, with the mean and variance of psi.

    The log-likelihood -n/2 * log(var psi) + (lambda - 1) * sum(sign(x) log1p|x|)
    is scored on a grid of lambdas for all columns in one aggregate pass over
    the distinct values (weighted by their counts); each round narrows a
    column's range to the neighbours of its best lambda, or shifts it when the
    best lies on an edge.  Returns ``{column: (lambda, mean_psi, var_psi)}``;
    columns without two distinct values are absent.
    """
    cols = list(cols)
    long = unpivot_columns(df, cols, "column_name", "x").where(F.col("x").isNotNull())
    counts = long.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("c")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        base = counts.groupBy("column_name").agg(
            F.sum("c").alias("n"),
            F.sum(F.col("c") * F.signum("x") * F.log1p(F.abs("x"))).alias("t"),
            (F.sum(F.col("c") * F.col("x")) / F.sum("c")).alias("xref"),
            F.count(F.lit(1)).alias("distinct"),
        ).collect()
        info = {r["column_name"]: r for r in base if r["distinct"] >= 2}
        ranges = {c: (lo, hi) for c in info}
        best: dict[str, tuple[float, float, float]] = {}
        active = list(info)
        for _ in range(max_rounds):
            if not active:
                break
            grids = {
                c: [ranges[c][0] + (ranges[c][1] - ranges[c][0]) * i / (points - 1) for i in range(points)]
                for c in active
            }
            scored = _score_grid(counts, grids, {c: info[c]["xref"] for c in active})
            still = []
            for c in active:
                n, t = info[c]["n"], info[c]["t"]
                cands = []
                for lam, ref, s1, s2 in scored[c]:
                    mean_d = s1 / n
                    var = s2 / n - mean_d * mean_d
                    if math.isfinite(var) and var > 0:
                        cands.append((-n / 2.0 * math.log(var) + (lam - 1.0) * t, lam, ref + mean_d, var))
                if not cands:
                    continue
                _, lam, mean, var = max(cands)
                best[c] = (lam, mean, var)
                a, b = ranges[c]
                step = (b - a) / (points - 1)
                if lam <= grids[c][0] + step / 2:
                    ranges[c] = (a - (b - a), a + step)
                elif lam >= grids[c][-1] - step / 2:
                    ranges[c] = (b - step, b + (b - a))
                else:
                    ranges[c] = (lam - step, lam + step)
                if step > tol:
                    still.append(c)
            active = still
        return best
    finally:
        counts.unpersist()


def yeo_johnson(
    df: DataFrame,
    cols: Sequence[str] = ("production_mt", "energy"),
    suffix: str = "_pt",
    fitted: dict[str, tuple[float, float, float]] | None = None,
) -> tuple[DataFrame, dict[str, float]]:
    """Add ``<col>_pt``: the fitted Yeo-Johnson transform, standardised.

    Returns the frame and the fitted lambdas.
    """
    fitted = fitted if fitted is not None else fit_yeo_johnson(df, cols)
    exprs = {}
    for c in cols:
        if c not in fitted:
            exprs[f"{c}{suffix}"] = F.lit(None).cast("double")
            continue
        lam, mean, var = fitted[c]
        psi = yeo_johnson_expr(F.col(c), lam)
        exprs[f"{c}{suffix}"] = (psi - F.lit(mean)) / F.lit(math.sqrt(var))
    return df.withColumns(exprs), {c: fitted[c][0] for c in cols if c in fitted}
