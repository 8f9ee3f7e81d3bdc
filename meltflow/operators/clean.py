"""Cleaning steps for the wide heat log.

Each step takes and returns a DataFrame.  Steps that need a fitted value
(a mean, a pair of caps, a list of columns) compute it with one aggregate
pass and bring back only those scalars.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meltflow.functions.exprs import clamp, is_blank
from meltflow.operators.profile import all_null_column_names, floating_columns
from meltflow.operators.ranks import exact_ranks, lower_cap, unpivot_columns, upper_cap

SPARSE_COLUMNS = ("sen_open", "hot_cold", "temp_time")
# Refractory and flux columns the shop never fills.
UNUSED_COLUMNS = ("spinning", "ramming1", "ramming2", "cpc", "dolomit")
LABEL_COLUMNS = ("section", "shift_incharge", "section_ic")
UNKNOWN_GRADE = "Unknown"


def fill_blanks(df: DataFrame, cols: Sequence[str] = SPARSE_COLUMNS, value: int = 0) -> DataFrame:
    """NULL, or text made only of white space, becomes ``value`` in the column's type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in cols:
        if isinstance(types[c], T.StringType):
            out[c] = F.when(F.col(c).isNull() | is_blank(c), F.lit(str(value))).otherwise(F.col(c))
        else:
            out[c] = F.coalesce(F.col(c), F.lit(value).cast(types[c]))
    return df.withColumns(out)


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are NULL in every row; blank-text columns stay."""
    empty = all_null_column_names(df)
    return df.drop(*empty) if empty else df


def drop_columns(df: DataFrame, cols: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    return df.drop(*cols)


def cast_heat_no(df: DataFrame, col: str = "heat_no") -> DataFrame:
    """Typed heat numbers to integers, truncating toward zero; NULL stays NULL."""
    return df.withColumn(col, F.col(col).try_cast("long"))


def uppercase_columns(df: DataFrame, cols: Sequence[str] = ("grade", "shift_incharge")) -> DataFrame:
    """Unicode upper-casing; spaces, digits and punctuation stay."""
    return df.withColumns({c: F.upper(F.col(c)) for c in cols})


def normalize_grade(df: DataFrame, col: str = "grade") -> DataFrame:
    """Upper-case, keep only ASCII A-Z and 0-9; empty or 'NAN' becomes NULL."""
    code = F.regexp_replace(F.upper(F.col(col)), "[^A-Z0-9]", "")
    return df.withColumn(col, F.when((code == "") | (code == "NAN"), F.lit(None)).otherwise(code))


def fill_constant(df: DataFrame, col: str = "grade", value: str = UNKNOWN_GRADE) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def impute_mean(df: DataFrame, col: str = "production_mt") -> DataFrame:
    """NULL becomes the mean of the non-NULL values; all-NULL stays NULL."""
    mean = df.agg(F.avg(col)).first()[0]
    if mean is None:
        return df
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(float(mean))))


def measurement_columns(df: DataFrame, exclude: Sequence[str] = ("heat_no",)) -> list[str]:
    """Floating columns that hold measurements (identifiers excluded)."""
    return floating_columns(df, exclude=exclude)


def winsor_caps(df: DataFrame, cols: Sequence[str], limit: float) -> dict[str, tuple[float, float]]:
    """``{column: (lo, hi)}``: the (k+1)-th smallest and largest, k = floor(limit * n)."""
    if not cols:
        return {}
    rows = exact_ranks(unpivot_columns(df, cols), ["column_name"], "v", [lower_cap(limit), upper_cap(limit)])
    caps: dict[str, dict[str, float]] = {}
    for r in rows:
        caps.setdefault(r["column_name"], {})[r["tag"]] = r["value"]
    return {c: (v["lo"], v["hi"]) for c, v in caps.items()}


def apply_caps(df: DataFrame, caps: dict[str, tuple[float, float]]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {c: clamp(c, F.lit(lo).cast(types[c]), F.lit(hi).cast(types[c])) for c, (lo, hi) in caps.items()}
    )


def winsorize(df: DataFrame, cols: Sequence[str] | None = None, limit: float = 0.05) -> DataFrame:
    """Clamp each column to its exact rank caps (no interpolation); NULLs stay."""
    cols = list(cols) if cols is not None else measurement_columns(df)
    return apply_caps(df, winsor_caps(df, cols, limit))


def outlier_columns(df: DataFrame, cols: Sequence[str], z: float = 3.0) -> list[str]:
    """Columns that still hold a value more than ``z`` population deviations out.

    The value farthest from the mean is the column's minimum or maximum, so a
    single pass for mean, deviation and extremes decides every column.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()

    def out(i: int) -> bool:
        mean, sd = row[f"m{i}"], row[f"s{i}"]
        if mean is None or sd is None or sd == 0:
            return False
        return any(abs(row[k] - mean) / sd > z for k in (f"lo{i}", f"hi{i}"))

    return [c for i, c in enumerate(cols) if out(i)]


def winsorize_flagged(
    df: DataFrame, cols: Sequence[str] | None = None, z: float = 3.0, limit: float = 0.10
) -> DataFrame:
    """Second capping pass at ``limit`` on columns that still show z-score outliers."""
    cols = list(cols) if cols is not None else measurement_columns(df)
    flagged = outlier_columns(df, cols, z)
    return winsorize(df, flagged, limit) if flagged else df


def winsorize_twice(
    df: DataFrame, cols: Sequence[str] | None = None, first: float = 0.05, z: float = 3.0, second: float = 0.10
) -> DataFrame:
    """``winsorize`` at ``first``, then ``winsorize_flagged`` at ``second``, with one selection of ranks.

    Capping at ``first`` moves no value past the ranks of the wider ``second``, so both
    pairs of caps can be read off the raw values.
    """
    cols = list(cols) if cols is not None else measurement_columns(df)
    if not cols:
        return df
    ends = [lower_cap(first), upper_cap(first), replace(lower_cap(second), tag="lo2"), replace(upper_cap(second), tag="hi2")]
    found = {(r["column_name"], r["tag"]): r["value"] for r in exact_ranks(unpivot_columns(df, cols), ["column_name"], "v", ends)}
    caps = {c: (found[c, "lo"], found[c, "hi"]) for c in cols if (c, "lo") in found}
    flagged = outlier_columns(apply_caps(df, caps), cols, z)
    return apply_caps(df, caps | {c: (found[c, "lo2"], found[c, "hi2"]) for c in flagged})


def label_codes(df: DataFrame, col: str) -> DataFrame:
    """``(value, code)``: 0-based place among the sorted distinct values, NULL last."""
    labels = df.select(F.col(f"`{col}`").cast("string").alias("value")).distinct()
    place = F.row_number().over(Window.partitionBy().orderBy(F.asc_nulls_last("value")))
    return labels.select("value", (place - 1).cast("int").alias("code"))


def label_encode(df: DataFrame, cols: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Replace each column by the code of its value in code-point order; NULL gets the count."""
    out = df
    for c in cols:
        codes = label_codes(df, c).toDF("__value", "__code")
        out = out.join(codes, F.col(f"`{c}`").cast("string").eqNullSafe(F.col("__value")), "left")
        out = out.withColumn(c, F.col("__code")).drop("__value", "__code")
    return out
