"""The whole cleaning job for the raw wide heat log.

Order of steps (it matters: derived columns are capped on their own, and
ratios see capped inputs):

1. unify case and outer spaces of ``section`` and encode it as a sorted label code
2. fill blank ``sen_open``, ``hot_cold`` and ``temp_time`` with 0; drop all-NULL columns
3. integer heat numbers; upper-case texts; canonical grade code, ``Unknown`` when unreadable
4. carry lab-report and previous-tap times down in line order; fill missing production with the mean
5. derive down time, arcing time, oxygen, furnace power, lime and pig-iron balances
6. cap every measurement at its 5% rank positions, then again at 10% where 3-sigma outliers remain
7. drop the never-filled refractory and flux columns
8. charge fractions, metal yield, time ratios, scaled liquid metal weight, Yeo-Johnson transforms
9. encode ``shift_incharge`` and ``section_ic``

Identifiers (``heat_no``, ``section`` codes, ``srno``) are never capped.  The
line number ``srno`` is kept as the key of the cleaned table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltflow.operators import clean, features
from meltflow.operators.fill import forward_fill

FILL_FORWARD = ("lab_rep_time", "prev_tap_time")
NEVER_CAP = ("heat_no", "section", "srno")


def materialize(df: DataFrame, held: list[DataFrame] | None = None) -> DataFrame:
    """Cut the lineage before several fitting passes reuse ``df``.

    With a cluster checkpoint folder configured this is a reliable
    checkpoint on shared storage; otherwise the rows are persisted to
    memory and local disk, recomputable from lineage if an executor is lost.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    if held is not None:
        held.append(kept)
    return kept


def preprocess_heats(
    raw: DataFrame, exclude: Sequence[str] = NEVER_CAP, held: list[DataFrame] | None = None
) -> DataFrame:
    """Clean the raw wide heat log into a modelling table (see module doc).

    Intermediate frames persisted on the way are appended to ``held`` so the
    caller can release them once the result is written.
    """
    df = clean.label_encode(raw.withColumn("section", F.lower(F.trim("section"))), ["section"])
    df = clean.fill_blanks(df)
    df = clean.drop_null_columns(df)
    df = clean.cast_heat_no(df)
    df = clean.uppercase_columns(df)
    df = clean.normalize_grade(df)
    df = clean.fill_constant(df)
    df = forward_fill(df, [c for c in FILL_FORWARD if c in df.columns], order_by="srno")
    df = clean.impute_mean(df, "production_mt")
    df = features.down_time(df)
    df = features.arcing_time(df)
    df = features.oxygen_required(df)
    df = features.furnace_power(df)
    df = features.lime_balance(df)
    df = features.pig_iron_balance(df)
    df = materialize(df, held)

    cap = clean.measurement_columns(df, exclude=exclude)
    df = clean.winsorize_twice(df, cap, 0.05, 3.0, 0.10)
    df = clean.drop_columns(df, [c for c in clean.UNUSED_COLUMNS if c in df.columns])
    df = features.charge_fractions(df)
    df = features.metal_yield(df)
    df = features.time_ratios(df)
    df = features.standard_scale(df, "lm_wt")
    df, lambdas = features.yeo_johnson(df, ["production_mt", "energy"])
    df = clean.label_encode(df, ["shift_incharge", "section_ic"])
    return df.withColumns({f"lambda_{c}": F.lit(lam) for c, lam in lambdas.items()})
