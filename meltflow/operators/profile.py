"""Profiling of a wide table: one pass per question, one small row per column.

A question with one or two statistics per column is a single wide ``agg``
with an expression per column, turned into rows with ``inline``; the full
column summary, with nine statistics per column, groups the long form
``(column_name, value)`` instead.  Results come in table order.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meltflow.functions.exprs import is_blank
from meltflow.operators.ranks import RankRequest, exact_ranks, unpivot_columns

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING = (T.FloatType, T.DoubleType)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def floating_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, FLOATING) and f.name not in exclude]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _per_column(df: DataFrame, fields: dict[str, dict[str, Column]], order: Sequence[str]) -> DataFrame:
    """One row per column from one wide aggregate.

    ``fields[c]`` maps output field names to aggregate expressions of column
    ``c``; every column must give the same field names.
    """
    aggs, structs = [], []
    for pos, c in enumerate(order, start=1):
        parts = [F.lit(pos).alias("position"), F.lit(c).alias("column_name")]
        for k, e in fields[c].items():
            alias = f"{k}__{pos}"
            aggs.append(e.alias(alias))
            parts.append(F.col(alias).alias(k))
        structs.append(F.struct(*parts))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def schema_report(df: DataFrame) -> DataFrame:
    """Position, name, lower-case type name and numeric flag of every column."""
    rows = [
        (i, f.name, f.dataType.simpleString(), is_numeric(f.dataType))
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    schema = "position int, column_name string, data_type string, is_numeric boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def all_null_columns(df: DataFrame) -> DataFrame:
    """Columns in which every row is NULL (NaN and blank strings are values)."""
    fields = {c: {"values": F.count(F.col(c))} for c in df.columns}
    return (
        _per_column(df, fields, df.columns)
        .where(F.col("values") == 0)
        .orderBy("position")
        .select("column_name")
    )


def all_null_column_names(df: DataFrame) -> list[str]:
    return [r.column_name for r in all_null_columns(df).collect()]


def blank_columns(df: DataFrame) -> DataFrame:
    """Columns that are NULL in every row ('null') or blank text in every row ('blank')."""
    strings = set(string_columns(df))
    fields = {
        c: {
            "values": F.count(F.col(c)),
            "blanks": F.count_if(is_blank(c)) if c in strings else F.lit(0).cast("long"),
            "rows": F.count(F.lit(1)),
        }
        for c in df.columns
    }
    reason = (
        F.when(F.col("values") == 0, F.lit("null"))
        .when((F.col("blanks") == F.col("rows")), F.lit("blank"))
    )
    return (
        _per_column(df, fields, df.columns)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .orderBy("position")
        .select("column_name", "reason")
    )


def distinct_values(df: DataFrame, col: str = "grade") -> DataFrame:
    """Every distinct value exactly as stored (NULL is one value) and its row count."""
    return df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows with a NULL in any column that holds at least one value."""
    empty = set(all_null_column_names(df))
    considered = [c for c in df.columns if c not in empty]
    any_null = functools.reduce(operator.or_, [F.col(c).isNull() for c in considered], F.lit(False))
    return df.agg(
        F.count_if(any_null).alias("rows_with_null"), F.count(F.lit(1)).alias("total_rows")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """NULL count per column, for columns with at least one NULL."""
    fields = {c: {"null_count": F.count_if(F.col(c).isNull())} for c in df.columns}
    return (
        _per_column(df, fields, df.columns)
        .where(F.col("null_count") > 0)
        .orderBy("position")
        .select("column_name", "null_count")
    )


def duplicate_row_count(df: DataFrame, exclude: Sequence[str] = ("srno",)) -> DataFrame:
    """Rows equal to an earlier row on every column but ``exclude`` (NULL equals NULL)."""
    keys = [c for c in df.columns if c not in exclude]
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
    )


def column_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """``{column: (mean, population sd, n)}`` over non-NULL values, one pass."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}"), F.count(c).alias(f"n{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"], row[f"n{i}"]) for i, c in enumerate(cols)}


def zscore_flag(c: str, mean: float | None, sd: float | None, z: float) -> Column:
    """True where ``|x - mean| / sd > z``; never true for zero or unknown deviation."""
    if mean is None or sd is None or sd == 0:
        return F.lit(False)
    return F.abs(F.col(c) - F.lit(mean)) / F.lit(sd) > F.lit(z)


def zscore_outlier_counts(df: DataFrame, cols: Sequence[str] | None = None, z: float = 3.0) -> DataFrame:
    """Per column, non-NULL values more than ``z`` population deviations from the mean."""
    cols = list(cols) if cols is not None else floating_columns(df, exclude=("heat_no",))
    moments = column_moments(df, cols)
    fields = {c: {"outlier_count": F.count_if(zscore_flag(c, *moments[c][:2], z))} for c in cols}
    return _per_column(df, fields, cols).orderBy("position").select("column_name", "outlier_count")


def all_zero_columns(df: DataFrame) -> DataFrame:
    """Numeric columns equal to 0 in every row (a NULL disqualifies)."""
    cols = numeric_columns(df)
    fields = {c: {"zeros": F.count_if(F.col(c) == 0), "rows": F.count(F.lit(1))} for c in cols}
    return (
        _per_column(df, fields, cols)
        .where((F.col("zeros") == F.col("rows")) & (F.col("rows") > 0))
        .orderBy("position")
        .select("column_name")
    )


MAIN_MEASURES = (
    "production_mt", "tt_time", "melt_time", "ta_time", "energy", "kwh_per_min",
    "total_charge", "scrap_qty_mt", "tot_dri_qty", "hot_metal", "lm_wt",
)


def _deviations(x: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean and deviations from it; equal values deviate by exactly 0."""
    shifted = x - x[0]
    mean = shifted.mean()
    return float(x[0] + mean), shifted - mean


def _pair_r(df: DataFrame, pairs: Sequence[tuple[int, str, int, str]]) -> DataFrame:
    """Pearson r per listed pair ``(pos_a, col_a, pos_b, col_b)`` of positions and names.

    NULL with fewer than two rows that hold both values, or when either is constant
    there.  Each batch of rows is reduced to one row per pair, with the means of both
    columns and the sums of their squared deviations and products; these are then
    combined by pair around the means of all rows.
    """
    cols = list(dict.fromkeys(c for _, a, _, b in pairs for c in (a, b)))
    places = [(cols.index(a), cols.index(b)) for _, a, _, b in pairs]

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            known = [c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]
            values = [c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in batch.columns]
            rows = []
            for k, (i, j) in enumerate(places):
                both = known[i] & known[j]
                n = int(both.sum())
                row = {"k": k, "n": n}
                if n:
                    (x, dx), (y, dy) = _deviations(values[i][both]), _deviations(values[j][both])
                    row |= {"x": x, "y": y, "xx": float(dx @ dx), "yy": float(dy @ dy), "xy": float(dx @ dy)}
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("k", pa.int32()), ("n", pa.int64()), *((c, pa.float64()) for c in ("x", "y", "xx", "yy", "xy"))])
    doubles = df.select(*(F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)))
    parts = doubles.mapInArrow(moments, "k int, n long, x double, y double, xx double, yy double, xy double")
    pair = Window.partitionBy("k")
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    parts = parts.withColumns({"x": x - F.min(x).over(pair), "y": y - F.min(y).over(pair)})
    parts = parts.withColumns({c: F.col(c) - F.try_divide(F.sum(n * F.col(c)).over(pair), F.sum(n).over(pair)) for c in ("x", "y")})
    found = parts.groupBy("k").agg(
        F.sum(n).alias("n"), F.sum(F.col("xx") + n * x * x).alias("xx"), F.sum(F.col("yy") + n * y * y).alias("yy"), F.sum(F.col("xy") + n * x * y).alias("xy")
    )
    names = [F.get(F.array(*(F.lit(p[i]) for p in pairs)), F.col("k")) for i in range(4)]
    pos_a, col_a, pos_b, col_b = (n.alias(x) for n, x in zip(names, ("pos_a", "col_a", "pos_b", "col_b")))
    itself = F.when((F.col("n") >= 2) & (F.col("xx") > 0), F.lit(1.0))
    other = F.try_divide(F.col("xy"), F.sqrt(F.col("xx") * F.col("yy")))
    return found.select(pos_a, col_a, pos_b, col_b, F.when(names[1] == names[3], itself).otherwise(other).alias("r"))


def correlation_matrix(df: DataFrame, cols: Sequence[str] = MAIN_MEASURES) -> DataFrame:
    """Pearson r of every ordered pair of ``cols`` (diagonal included), long form, row-major."""
    cols = list(cols)
    half = _pair_r(df, [(i, a, j, b) for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i])
    either = [
        F.struct(*(F.col(c).alias(n) for c, n in zip(order, ("pos_a", "col_a", "pos_b", "col_b"))), "r")
        for order in (("pos_a", "col_a", "pos_b", "col_b"), ("pos_b", "col_b", "pos_a", "col_a"))
    ]
    both = half.select(F.inline(F.when(F.col("col_a") != F.col("col_b"), F.array(*either)).otherwise(F.array(either[0]))))
    return both.orderBy("pos_a", "pos_b").select("col_a", "col_b", "r")


def target_correlation(df: DataFrame, target: str = "production_mt", exclude: Sequence[str] = ("srno",)) -> DataFrame:
    """Every numeric column's r with ``target``, ranked by r descending, NULLs last."""
    cols = numeric_columns(df, exclude=exclude)
    ranked = _pair_r(df, [(i, c, -1, target) for i, c in enumerate(cols)])
    # One row per column: ranking this tiny table in one task is bounded by the schema width.
    w = Window.orderBy(F.desc_nulls_last("r"))
    return ranked.select(F.col("col_a").alias("column_name"), "r", F.rank().over(w).alias("rank"))


# --------------------------------------------------------------------------
# Descriptive summary
# --------------------------------------------------------------------------


def _median_requests() -> list[RankRequest]:
    return [
        RankRequest("mid_a", 0.5, lambda n: F.floor((n + 1) / 2)),
        RankRequest("mid_b", 0.5, lambda n: F.ceil((n + 1) / 2)),
    ]


def medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Exact median (mean of the two middle values when even) of each column."""
    if not cols:
        return {}
    rows = exact_ranks(unpivot_columns(df, cols), ["column_name"], "v", _median_requests())
    mids: dict[str, dict[str, float]] = {}
    for r in rows:
        mids.setdefault(r["column_name"], {})[r["tag"]] = r["value"]
    return {c: (v["mid_a"] + v["mid_b"]) / 2 for c, v in mids.items()}


def format_double(v: Column) -> Column:
    """Shortest round-trip text of a double, with '.0' on whole numbers."""
    whole = (v == F.floor(v)) & (F.abs(v) < F.lit(1e16))
    return F.when(whole, F.concat(v.cast("long").cast("string"), F.lit(".0"))).otherwise(v.cast("string"))


def modes(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Most frequent non-NULL value per column as text, the smallest on ties.

    All columns are unpivoted into one long table with a typed value slot per
    type family, counted per (column, value) with map-side combining, and
    reduced per column to the value with the largest count.
    """
    cols = list(cols) if cols is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    null = {"l": T.LongType(), "d": T.DoubleType(), "s": T.StringType(), "t": T.TimestampNTZType()}

    def slot(c: str) -> str:
        dt = types[c]
        if isinstance(dt, INTEGRAL):
            return "l"
        if isinstance(dt, (T.NumericType,)):
            return "d"
        if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
            return "t"
        return "s"

    structs = []
    for c in cols:
        k = slot(c)
        vals = {
            s: (F.col(c).cast(t) if s == k else F.lit(None).cast(t)).alias(f"v_{s}")
            for s, t in null.items()
        }
        structs.append(F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("kind"), *vals.values()))
    long = df.select(F.inline(F.array(*structs))).where(
        F.col("v_l").isNotNull()
        | F.col("v_d").isNotNull()
        | F.col("v_s").isNotNull()
        | F.col("v_t").isNotNull()
    )
    counted = long.groupBy("column_name", "kind", "v_l", "v_d", "v_s", "v_t").agg(F.count(F.lit(1)).alias("c"))
    best = counted.groupBy("column_name", "kind").agg(
        F.min(F.struct((-F.col("c")).alias("neg"), "v_l", "v_d", "v_s", "v_t")).alias("b")
    )
    text = (
        F.when(F.col("kind") == "l", F.col("b.v_l").cast("string"))
        .when(F.col("kind") == "d", format_double(F.col("b.v_d")))
        .when(F.col("kind") == "t", F.date_format(F.col("b.v_t"), "yyyy-MM-dd HH:mm:ss"))
        .otherwise(F.col("b.v_s"))
    )
    return best.select("column_name", text.alias("mode"))


def column_summary(df: DataFrame) -> DataFrame:
    """Descriptive statistics per column.

    Numeric columns get min, max, mean, median, sample deviation and variance,
    range, and bias-corrected skewness (G1) and excess kurtosis (G2); all
    columns get the mode as text.  The moments come from the long form
    ``(column_name, v)`` grouped by column: partial aggregates combine map-side
    and the row stays narrow enough for whole-stage code generation, which a
    single aggregate with nine expressions per column would exceed.
    """
    num = [c for c in df.columns if c in set(numeric_columns(df))]
    med = medians(df, num)
    n, var_pop = F.col("n"), F.col("var_pop")
    skew = (
        F.when(n < 3, F.lit(None))
        .when(var_pop == 0, F.lit(0.0))
        .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    )
    kurt = (
        F.when(n < 4, F.lit(None))
        .when(var_pop == 0, F.lit(0.0))
        .otherwise(((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )
    v = F.col("v")
    moments = (
        unpivot_columns(df, num)
        .groupBy("column_name")
        .agg(
            F.count(v).alias("n"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.var_samp(v).alias("variance"),
            F.var_pop(v).alias("var_pop"),
            F.skewness(v).alias("g1"),
            F.kurtosis(v).alias("g2"),
        )
        .select(
            "column_name", "min", "max", "mean", "std", "variance",
            (F.col("max") - F.col("min")).alias("value_range"),
            skew.cast("double").alias("skewness"),
            kurt.cast("double").alias("kurtosis"),
        )
    )
    rows = [
        (i, f.name, f.dataType.simpleString(), med.get(f.name))
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    columns = df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, median double"
    )
    return (
        columns.join(moments, "column_name", "left")
        .join(modes(df), "column_name", "left")
        .orderBy("position")
        .select(
            "column_name", "data_type",
            "min", "max", "mean", "median", "mode", "std", "variance", "value_range", "skewness", "kurtosis",
        )
    )
