"""The whole cleaning job, column by column, against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from meltflow.operators import clean, profile
from meltflow.plans import jobs


def _codes(texts: pd.Series) -> pd.Series:
    labels = sorted(texts.dropna().unique())
    return texts.map({v: i for i, v in enumerate(labels)}).fillna(len(labels)).astype(int)


def _outlier(x: pd.Series) -> bool:
    return x.std(ddof=0) > 0 and ((x - x.mean()).abs() / x.std(ddof=0)).max() > 3


def _capped(x: pd.Series, limit: float) -> pd.Series:
    known = np.sort(x.dropna().to_numpy())
    k = int(np.floor(limit * len(known)))
    return x.clip(known[k], known[-1 - k])


def _expected(log: pd.DataFrame) -> pd.DataFrame:
    df = log.sort_values("srno", ignore_index=True)
    df["section"] = _codes(df["section"].str.strip(" ").str.lower())
    df["sen_open"] = df["sen_open"].where(df["sen_open"].fillna("").str.strip() != "", "0")
    df[["hot_cold", "temp_time"]] = df[["hot_cold", "temp_time"]].fillna(0)
    df = df.dropna(axis=1, how="all")
    df["shift_incharge"] = df["shift_incharge"].str.upper()
    grade = df["grade"].str.upper().str.replace("[^A-Z0-9]", "", regex=True)
    df["grade"] = grade.where(~grade.isin(["", "NAN"])).fillna("Unknown")
    for c in ("lab_rep_time", "prev_tap_time"):
        df[c] = df[c].ffill()
    df["production_mt"] = df["production_mt"].fillna(df["production_mt"].mean())
    df["down_time"] = (df["tt_time"] - (df["melt_time"] + df["ta_time"])).clip(lower=0)
    df["arcing_time"] = (df["melt_time"] - (df["ta_time"] + df["down_time"])).clip(lower=0)
    df["o2req"] = df["energy"] * 0.002
    df["kwh_per_min"] = df["kwh_per_min"].abs()
    df["power"] = df["kwh_per_min"] * df["melt_time"]
    df["lime2"] = df["tot_lime_qty"] - (df["lime"] + df["dolo"] + df["dolomit"])
    df["pigiron"] = df["total_charge"] - df[["scrap_qty_mt", "tot_dri_qty", "hot_metal", "remet", "shrad"]].sum(axis=1, skipna=False)
    for c in df.select_dtypes("float").columns.drop("heat_no"):
        df[c] = _capped(df[c], 0.05)
        if _outlier(df[c]):
            df[c] = _capped(df[c], 0.10)
    df["shift_incharge"], df["section_ic"] = _codes(df["shift_incharge"]), _codes(df["section_ic"])
    df = df.drop(columns=["spinning", "ramming1", "ramming2", "cpc", "dolomit"])
    charge, turn = df["total_charge"].replace(0, np.nan), df["ta_time"].replace(0, np.nan)
    df["dri_fraction"], df["scrap_fraction"] = df["tot_dri_qty"] / charge, df["scrap_qty_mt"] / charge
    df["metal_yield"] = df["lm_wt"] / charge
    df["melt_to_turnaround_ratio"], df["down_time_fraction"] = df["melt_time"] / turn, df["down_time"] / df["tt_time"].replace(0, np.nan)
    df["lm_wt_std"] = (df["lm_wt"] - df["lm_wt"].mean()) / df["lm_wt"].std(ddof=0)
    return df


def _transformed(x: pd.Series, power: float) -> pd.Series:
    """The Yeo-Johnson transform of non-negative values, standardised."""
    y = np.log1p(x) if abs(power) < 1e-12 else ((1 + x) ** power - 1) / power
    return (y - y.mean()) / y.std(ddof=0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_cleaned_column_matches_pandas(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = jobs.clean_heat_log(spark, root).toPandas().sort_values("srno", ignore_index=True)
    want = _expected(spark.read.parquet(f"{root}/heat_log.parquet").toPandas())
    for c in ("production_mt", "energy"):
        want[f"lambda_{c}"] = got[f"lambda_{c}"]
        want[f"{c}_pt"] = _transformed(want[c], got[f"lambda_{c}"][0])
    assert set(got.columns) == set(want.columns)
    for c in want.columns:
        if pd.api.types.is_numeric_dtype(want[c]):
            np.testing.assert_allclose(got[c].astype(float), want[c].astype(float), rtol=1e-9, atol=1e-7, err_msg=c)
        else:
            assert got[c].fillna("none").astype(str).tolist() == want[c].fillna("none").astype(str).tolist(), c


def test_one_selection_gives_both_pairs_of_caps(spark):
    draw = np.random.default_rng(8)
    rows = [(i, float(a), float(b), None if i % 5 else 1.0) for i, (a, b) in enumerate(zip(draw.standard_cauchy(3000), draw.integers(0, 4, 3000)))]
    df = spark.createDataFrame(rows, "n long, far double, few double, rare double")
    cols = ["far", "few", "rare"]
    for limits in ((0.05, 0.10), (0.0, 0.10)):
        first = clean.winsorize(df, cols, limits[0])
        apart = clean.winsorize_flagged(first, cols, 3.0, limits[1])
        assert clean.winsorize_twice(df, cols, limits[0], 3.0, limits[1]).exceptAll(apart).isEmpty()


def test_dropped_columns_schema_and_outlier_counts(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/heat_log.parquet")
    table = log.toPandas()
    kept = jobs.drop_columns(spark, sf0001)
    gone = {"spinning", "ramming1", "ramming2", "cpc", "dolomit"}
    assert kept.columns == [c for c in log.columns if c not in gone]
    assert kept.exceptAll(log.drop(*gone)).isEmpty()

    schema = {r.column_name: tuple(r)[1:] for r in profile.schema_report(log.select("srno", "grade", "heat_ts", "energy")).collect()}
    assert {c: v[-1] for c, v in schema.items()} == {"srno": True, "grade": False, "heat_ts": False, "energy": True}

    rows = {r[0]: r[1] for r in jobs.zscore_outlier_counts(spark, sf0001).collect()}
    for c, n in rows.items():
        x = table[c].astype(float)
        assert n == (((x - x.mean()).abs() / x.std(ddof=0)) > 3).sum(), c
    assert len(rows) > 10
