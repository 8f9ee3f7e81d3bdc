"""Tables behind the furnace charts: counts, shares, histograms, densities,
box and violin statistics, bootstrap intervals, cross-tabs and point sets.

NULL group keys and NULL measures are left out, as chart libraries do.
Top-k selections use ``orderBy().limit(k)``, which Spark runs as a per-task
top-k merged into one small result, so no step ever sorts the whole table
in one task.  Only k rows (or fitted scalars) are ever broadcast.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meltflow.functions.exprs import round_half_even
from meltflow.operators.ranks import exact_ranks, interpolate, interpolation_ranks
from meltflow.operators.sampling import sample_rows

PROD = "production_mt"
OTHERS = "OTHERS"


# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------


def enrich_heats(heats: DataFrame, grades: DataFrame, on: str = "grade") -> DataFrame:
    """Left join heats to the grade list by grade name (exact, case-sensitive).

    A heat gets one row per grade row of the same name; a NULL name matches
    nothing.  Shared column names other than ``on`` get ``_x`` (heat side)
    and ``_y`` (grade side) suffixes.
    """
    shared = (set(heats.columns) & set(grades.columns)) - {on}
    left = heats.select(*[F.col(c).alias(f"{c}_x") if c in shared else F.col(c) for c in heats.columns])
    right_cols = [c for c in grades.columns if c != on]
    right = grades.select(F.col(on), *[F.col(c).alias(f"{c}_y") if c in shared else F.col(c) for c in right_cols])
    joined = left.join(right, on, "left")
    out_cols = [f"{c}_x" if c in shared else c for c in heats.columns]
    out_cols += [f"{c}_y" if c in shared else c for c in right_cols]
    return joined.select(*out_cols)


def with_section(heats: DataFrame, grades: DataFrame) -> DataFrame:
    """Heats with ``section`` from the grade row of their grade id (left join)."""
    return heats.join(grades.select("grade_id", "section"), "grade_id", "left")


# --------------------------------------------------------------------------
# Counts and shares
# --------------------------------------------------------------------------


def top_value_counts(df: DataFrame, col: str, k: int, count_name: str = "heat_count") -> DataFrame:
    """The ``k`` most frequent non-NULL values, ties by value ascending."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc(col))
        .limit(k)
    )


def top_sections_by_count(heats: DataFrame, grades: DataFrame, k: int = 10) -> DataFrame:
    """Sections (from the grade list) with the most heats."""
    per_id = heats.where(F.col("grade_id").isNotNull()).groupBy("grade_id").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_id.join(grades.select("grade_id", "section"), "grade_id")
        .where(F.col("section").isNotNull())
        .groupBy("section")
        .agg(F.sum("c").alias("heat_count"))
        .orderBy(F.desc("heat_count"), F.asc("section"))
        .limit(k)
    )


def category_counts(df: DataFrame, cols: Sequence[str] = ("sen_open", "section_ic")) -> DataFrame:
    """Rows per non-NULL value of each column, long form ``(column_name, value, row_count)``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def category_share(df: DataFrame, col: str = "hot_cold", places: int = 1) -> DataFrame:
    """Count and percentage of every non-NULL value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    # One row per distinct value: the total over this small table runs in one task.
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select(col, "row_count", round_half_even(F.col("row_count") / total * 100, places).alias("percentage"))


def pair_counts(df: DataFrame, a: str = "grade", b: str = "hot_cold", count_name: str = "heat_count") -> DataFrame:
    """Rows per occurring pair of non-NULL values."""
    return (
        df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(a, b)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def group_mean(df: DataFrame, by: str = "section_ic", col: str = PROD, out: str = "avg_production_mt") -> DataFrame:
    """Mean of non-NULL ``col`` per non-NULL group."""
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(F.avg(col).alias(out))


def top_section_means(heats: DataFrame, grades: DataFrame, col: str = PROD, k: int = 15) -> DataFrame:
    """Sections (from the grade list) with the highest mean ``col``."""
    per_id = (
        heats.where(F.col("grade_id").isNotNull())
        .groupBy("grade_id")
        .agg(F.sum(col).alias("s"), F.count(col).alias("n"))
    )
    return (
        per_id.join(grades.select("grade_id", "section"), "grade_id")
        .where(F.col("section").isNotNull())
        .groupBy("section")
        .agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        .where(F.col("n") > 0)
        .select("section", (F.col("s") / F.col("n")).alias("avg_production_mt"))
        .orderBy(F.desc("avg_production_mt"), F.asc("section"))
        .limit(k)
    )


# --------------------------------------------------------------------------
# Group totals
# --------------------------------------------------------------------------


def group_totals(df: DataFrame, by: str = "grade", col: str = PROD, out: str = "total_production_mt") -> DataFrame:
    """Sum of non-NULL ``col`` per non-NULL group (0 when all are NULL)."""
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(F.coalesce(F.sum(col), F.lit(0.0)).alias(out))


def top_group_totals(df: DataFrame, by: str = "grade", col: str = PROD, k: int = 20, out: str = "total_production_mt") -> DataFrame:
    """The ``k`` largest group sums, ties by group ascending."""
    return group_totals(df, by, col, out).orderBy(F.desc(out), F.asc(by)).limit(k)


def top_with_others(df: DataFrame, by: str = "grade", col: str = PROD, k: int = 10, out: str = "total_production_mt") -> DataFrame:
    """Top ``k`` group sums plus one ``OTHERS`` row summing every remaining group."""
    totals = group_totals(df, by, col, out)
    top = totals.orderBy(F.desc(out), F.asc(by)).limit(k)
    rest = totals.join(F.broadcast(top.select(by)), by, "left_anti").agg(
        F.lit(OTHERS).alias(by), F.coalesce(F.sum(out), F.lit(0.0)).alias(out)
    )
    return top.unionByName(rest)


def top_share(df: DataFrame, by: str = "grade", col: str = PROD, k: int = 8, places: int = 1) -> DataFrame:
    """Share of each of the top ``k`` groups within the top-``k`` total."""
    out = "total_production_mt"
    top = top_group_totals(df, by, col, k, out)
    # At most k rows: the top-k total runs in one task.
    total = F.sum(out).over(Window.partitionBy())
    return top.select(by, out, round_half_even(F.col(out) / total * 100, places).alias("share_percentage"))


def filter_top_groups(df: DataFrame, by: str = "grade", col: str = PROD, k: int = 10) -> DataFrame:
    """Every row of the ``k`` groups with the largest sums, columns unchanged."""
    top = top_group_totals(df, by, col, k).select(by)
    return df.join(F.broadcast(top), by, "left_semi").select(*df.columns)


# --------------------------------------------------------------------------
# Distributions
# --------------------------------------------------------------------------


def histogram(df: DataFrame, cols: Sequence[str] = (PROD, "pour_back_metal"), bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column; the maximum falls in the last bin.

    A constant column is widened by 0.5 on each side.  Empty bins have count 0.
    """
    spark = df.sparkSession
    row = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)], *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    edges, structs = [], []
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / bins
        edges += [(c, b, lo + b * w, lo + (b + 1) * w) for b in range(bins)]
        x = F.col(c)
        b = F.least(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
        structs.append(F.struct(F.lit(c).alias("column_name"), F.when(x.isNotNull(), b).alias("bin")))
    grid_schema = "column_name string, bin int, lower double, upper double"
    grid = spark.createDataFrame(edges, grid_schema)
    if not structs:
        return grid.withColumn("row_count", F.lit(0).cast("long"))
    counts = (
        df.select(F.inline(F.array(*structs)))
        .where(F.col("bin").isNotNull())
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


#: Bandwidths from a value beyond which exp(-u^2 / 2) is 0 as a double.
KERNEL_REACH = 38.7


def _kde(values: DataFrame, keys: list[str], col: str, params: DataFrame, grid: int) -> DataFrame:
    """Gaussian density on ``grid`` points per group.

    ``params`` has the group keys and ``start``, ``step``, ``h``, ``n`` per
    group.  Equal values are counted first, and each meets only the grid points
    where its kernel is above 0 in double precision.  The bandwidth shrinks as a
    group grows, and with it the number of these points.
    """
    distinct = values.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("c"))
    g = F.col("start") + F.col("grid_index") * F.col("step")
    u = (g - F.col(col)) / F.col("h")
    at, reach = (F.col(col) - F.col("start")) / F.col("step"), KERNEL_REACH * F.col("h") / F.col("step")
    first = F.greatest(F.ceil(at - reach), F.lit(0)).cast("int")
    last = F.least(F.floor(at + reach), F.lit(grid - 1)).cast("int")
    sums = (
        distinct.join(F.broadcast(params), keys)
        .where(first <= last)
        .select(*keys, "c", col, "start", "step", "h", F.explode(F.sequence(first, last)).alias("grid_index"))
        .groupBy(*keys, "grid_index")
        .agg(F.sum(F.col("c") * F.exp(-(u * u) / 2)).alias("s"))
    )
    points = params.withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))))
    return points.join(sums, [*keys, "grid_index"], "left").select(
        *keys,
        "grid_index",
        g.alias("x"),
        (F.coalesce("s", F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def _bandwidth_params(rows: list, keys: list[str], grid: int, cut: float) -> list[tuple]:
    out = []
    for r in rows:
        n, sd = r["n"], r["sd"]
        if n is None or n < 2 or not sd:
            continue
        h = sd * n ** (-0.2)
        start, end = r["lo"] - cut * h, r["hi"] + cut * h
        out.append((*[r[k] for k in keys], start, (end - start) / (grid - 1), h, n))
    return out


def density_curve(df: DataFrame, col: str = PROD, grid: int = 200, cut: float = 0.0) -> DataFrame:
    """Gaussian kernel density with bandwidth ``sd * n^(-1/5)`` on an even grid."""
    values = df.where(F.col(col).isNotNull()).select(F.lit(0).alias("__g"), F.col(col).cast("double").alias(col))
    stats = values.groupBy("__g").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(col).alias("sd"), F.min(col).alias("lo"), F.max(col).alias("hi")
    ).collect()
    params = _bandwidth_params(stats, ["__g"], grid, cut)
    schema = "__g int, start double, step double, h double, n long"
    p = df.sparkSession.createDataFrame(params, schema)
    return _kde(values, ["__g"], col, p, grid).drop("__g")


QUARTILES = ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))


def _quartile_requests():
    reqs = []
    for p, tag in QUARTILES:
        reqs += interpolation_ranks(p, tag)
    return reqs


def _quartiles(rows: list, keys: list[str]) -> dict[tuple, dict[str, float]]:
    by_group: dict[tuple, dict] = {}
    for r in rows:
        g = tuple(r[k] for k in keys)
        d = by_group.setdefault(g, {"n": r["n"]})
        d[r["tag"]] = r["value"]
    out = {}
    for g, d in by_group.items():
        out[g] = {"n": d["n"], **{tag: interpolate(p, d["n"], d[f"{tag}_a"], d[f"{tag}_b"]) for p, tag in QUARTILES}}
    return out


def box_stats(df: DataFrame, col: str = PROD, by: Sequence[str] = ("hot_cold", "section_ic")) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts, overall and per group column."""
    spark = df.sparkSession
    parts = [F.struct(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("group_value"), F.col(col).alias("x"))]
    parts += [F.struct(F.lit(b).alias("grouping"), F.col(b).cast("string").alias("group_value"), F.col(col).alias("x")) for b in by]
    long = (
        df.select(F.inline(F.array(*parts)))
        .where(F.col("x").isNotNull() & ((F.col("grouping") == "all") | F.col("group_value").isNotNull()))
        .withColumn("x", F.col("x").cast("double"))
    )
    keys = ["grouping", "group_value"]
    q = _quartiles(exact_ranks(long, keys, "x", _quartile_requests()), keys)
    fences = []
    for (grouping, value), d in q.items():
        iqr = d["q3"] - d["q1"]
        fences.append((grouping, value, d["n"], d["q1"], d["median"], d["q3"], d["q1"] - 1.5 * iqr, d["q3"] + 1.5 * iqr))
    schema = "grouping string, group_value string, n long, q1 double, median double, q3 double, f_lo double, f_hi double"
    f = spark.createDataFrame(fences, schema)
    cond = (long["grouping"] == f["grouping"]) & long["group_value"].eqNullSafe(f["group_value"])
    x = long["x"]
    inside = (x >= f["f_lo"]) & (x <= f["f_hi"])
    return (
        long.join(F.broadcast(f), cond)
        .groupBy(f["grouping"], f["group_value"], "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(inside, x)).alias("whisker_low"),
            F.max(F.when(inside, x)).alias("whisker_high"),
            F.count_if(~inside).alias("outlier_count"),
        )
        .select("grouping", "group_value", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outlier_count")
    )


def violin_stats(
    df: DataFrame, col: str = "lm_wt", by: str = "grade", rank_col: str = PROD, k: int = 10, grid: int = 100, cut: float = 2.0
) -> DataFrame:
    """Density and quartiles of ``col`` overall and for the ``k`` largest groups by ``rank_col``."""
    spark = df.sparkSession
    top = top_group_totals(df, by, rank_col, k).select(F.col(by).alias("group_value"))
    overall = df.select(F.lit(None).cast("string").alias("group_value"), F.col(col).cast("double").alias("x"))
    per_group = df.join(F.broadcast(top.withColumnRenamed("group_value", by)), by, "left_semi").select(
        F.col(by).cast("string").alias("group_value"), F.col(col).cast("double").alias("x")
    )
    values = overall.unionByName(per_group).where(F.col("x").isNotNull()).withColumn(
        "__g", F.coalesce(F.col("group_value"), F.lit("\u0000all"))
    )
    keys = ["__g"]
    stats = values.groupBy("__g").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi")
    ).collect()
    params = _bandwidth_params(stats, keys, grid, cut)
    if not params:
        schema = "group_value string, grid_index int, x double, density double, q1 double, median double, q3 double"
        return spark.createDataFrame([], schema)
    q = _quartiles(exact_ranks(values, keys, "x", _quartile_requests()), keys)
    rows = [(*p, q[(p[0],)]["q1"], q[(p[0],)]["median"], q[(p[0],)]["q3"]) for p in params]
    schema = "__g string, start double, step double, h double, n long, q1 double, median double, q3 double"
    pdf = spark.createDataFrame(rows, schema)
    dens = _kde(values.select("__g", "x"), keys, "x", pdf.select("__g", "start", "step", "h", "n"), grid)
    return dens.join(F.broadcast(pdf.select("__g", "q1", "median", "q3")), "__g").select(
        F.when(F.col("__g") == "\u0000all", F.lit(None).cast("string")).otherwise(F.col("__g")).alias("group_value"),
        "grid_index", "x", "density", "q1", "median", "q3",
    )


# --------------------------------------------------------------------------
# Bootstrap interval of a group mean
# --------------------------------------------------------------------------

# Rows of a group are dealt into this many cells, which are drawn as a whole.
BOOTSTRAP_CELLS = 4096
POISSON_TERMS = 14


def poisson_cdf(terms: int = POISSON_TERMS) -> list[float]:
    """P(K <= j) for j < terms, K ~ Poisson(1)."""
    return [min(1.0, sum(math.exp(-1) / math.factorial(i) for i in range(j + 1))) for j in range(terms)]


def group_mean_ci(
    df: DataFrame,
    by: str = "sen_open",
    col: str = PROD,
    n_boot: int = 1000,
    seed: int = 0,
    level: float = 0.95,
) -> DataFrame:
    """Exact group mean with a percentile bootstrap interval of the mean.

    Rows are dealt by a hash into a fixed number of cells per group, which keep their
    count and sum.  In every replicate each cell is drawn a Poisson(1) number of
    times.  The work is groups times cells times replicates at any row count.
    """
    row = F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))
    base = df.withColumn("cell", F.pmod(row, F.lit(BOOTSTRAP_CELLS))).where(F.col(by).isNotNull() & F.col(col).isNotNull())
    base = base.select(by, "cell", F.col(col).cast("double").alias("x"))
    stats = base.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean_production"))
    cells = base.groupBy(by, "cell").agg(F.count(F.lit(1)).alias("c"), F.sum("x").alias("s"))
    # Cells times replicates is CPU work: spread it over every core with an explicit
    # partition count, which adaptive execution keeps.
    spread = cells.repartition(df.sparkSession.sparkContext.defaultParallelism, by, "cell")
    reps = spread.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_boot - 1))).alias("b"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(by), "cell", "b"), 11).cast("double") / float(1 << 53)
    means = (
        reps.withColumn("u", draw)
        .withColumn("w", sum(((F.col("u") > F.lit(t)).cast("int") for t in poisson_cdf()), F.lit(0)))
        .where("w > 0")
        .groupBy(by, "b")
        .agg(F.sum(F.col("w") * F.col("c")).alias("sw"), F.sum(F.col("w") * F.col("s")).alias("sx"))
        .select(by, (F.col("sx") / F.col("sw")).alias("m"))
    )
    alpha = (1 - level) / 2
    ci = means.groupBy(by).agg(F.percentile("m", [alpha, 1 - alpha]).alias("q"))
    mean = F.col("mean_production")
    enough = F.col("n") >= 2
    return stats.join(ci, by, "left").select(
        by,
        "n",
        "mean_production",
        F.when(enough, F.least(F.col("q")[0], mean)).alias("ci_low"),
        F.when(enough, F.greatest(F.col("q")[1], mean)).alias("ci_high"),
    )


# --------------------------------------------------------------------------
# Cross-tabs
# --------------------------------------------------------------------------


def crosstab_long(
    df: DataFrame, row: str, col: str, row_values: DataFrame | None = None, col_values: Sequence | None = None,
    count_name: str = "heat_count",
) -> DataFrame:
    """Zero-filled frequency matrix of ``row`` by ``col`` in long form.

    The matrix columns are the given ``col_values`` or every non-NULL value
    of ``col`` in the rows; its rows are every row value present (restricted
    to ``row_values`` when given).  Every pair of the two is a row of the result.
    """
    pairs = df.where(F.col(row).isNotNull()).select(row, col)
    if row_values is not None:
        pairs = pairs.join(row_values.select(row), row, "left_semi")
    if col_values is None:
        pairs = pairs.where(F.col(col).isNotNull())
        columns = pairs.select(col).distinct()
    else:
        columns = df.sparkSession.createDataFrame([(v,) for v in col_values], T.StructType([df.schema[col]]))
    counts = pairs.groupBy(row, col).agg(F.count(F.lit(1)).alias(count_name))
    grid = pairs.select(row).distinct().crossJoin(columns)
    return grid.join(counts, [row, col], "left").select(row, col, F.coalesce(count_name, F.lit(0)).cast("long").alias(count_name))


def crosstab_wide(df: DataFrame, row: str, col: str, col_values: Sequence) -> DataFrame:
    """The frequency matrix with one column per value in ``col_values``, for display.

    The values are fixed beforehand, so Spark needs no pass to find them and the width is known.
    """
    counts = df.where(F.col(row).isNotNull()).groupBy(row).pivot(col, list(col_values)).agg(F.count(F.lit(1)))
    return counts.fillna(0, subset=counts.columns[1:])


def top_crosstab(heats: DataFrame, grades: DataFrame, row: str = "grade", col: str = "section", k_rows: int = 15, k_cols: int = 10) -> DataFrame:
    """Counts for the most frequent row values by the most frequent column values, zeros included."""
    with_col = with_section(heats, grades)
    top_rows = top_value_counts(with_col, row, k_rows).select(row)
    top_cols = [r[0] for r in top_value_counts(with_col, col, k_cols).collect()]
    return crosstab_long(with_col, row, col, row_values=top_rows, col_values=sorted(top_cols))


# --------------------------------------------------------------------------
# Point sets
# --------------------------------------------------------------------------


def scatter_points(
    df: DataFrame, xs: Sequence[str] = ("lm_wt", "pour_back_metal"), y: str = PROD, id_col: str = "heat_id", max_rows: int | None = None
) -> DataFrame:
    """``(id, x_column, x, y)`` for every row and x column with both values present.

    With ``max_rows``, each x column keeps a fixed sample of that many points.
    """
    pts = F.array(*[F.struct(F.lit(x).alias("x_column"), F.col(x).cast("double").alias("x")) for x in xs])
    found = (
        df.select(id_col, F.col(y).cast("double").alias("y"), F.inline(pts))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .select(id_col, "x_column", "x", "y")
    )
    return found if max_rows is None else sample_rows(found, max_rows, ["x_column"])


PAIR_COLUMNS = ("lm_wt", PROD, "pour_back_metal", "sen_open")


def pairwise_points(df: DataFrame, cols: Sequence[str] = PAIR_COLUMNS, id_col: str = "heat_id") -> DataFrame:
    """Points of the lower-triangle pair-plot panels: every pair with both values present."""
    pts = F.array(
        *[
            F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
            for i, a in enumerate(cols)
            for b in cols[i + 1:]
        ]
    )
    return df.select(id_col, F.inline(pts)).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def positive_points(df: DataFrame, id_col: str = "heat_id") -> DataFrame:
    return df.where((F.col("lm_wt") > 0) & (F.col(PROD) > 0)).select(id_col, "lm_wt", PROD, "pour_back_metal")


def facet_points(
    df: DataFrame, id_col: str = "heat_id", facet: str = "hot_cold", hue: str = "grade", max_rows: int | None = None
) -> DataFrame:
    """Points of each panel ``facet``, coloured by ``hue``; with ``max_rows``, a fixed sample of that many per panel."""
    cols = [id_col, facet, hue, "lm_wt", PROD]
    present = functools.reduce(operator.and_, [F.col(c).isNotNull() for c in cols[1:]])
    found = df.where(present).select(*cols)
    return found if max_rows is None else sample_rows(found, max_rows, [facet])


def production_trend(df: DataFrame, ts: str = "heat_ts", col: str = PROD) -> DataFrame:
    """Mean ``col`` per distinct non-NULL timestamp, in time order."""
    return df.where(F.col(ts).isNotNull()).groupBy(ts).agg(F.avg(col).alias("avg_production_mt")).orderBy(ts)
