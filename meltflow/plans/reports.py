"""Production, profit, yield and energy reports over the seven-table model.

Conventions shared by all reports:

* Grades are identified by ``grade_master.grade`` text; several grade ids may
  share a name and then pool their heats.
* Heats are first aggregated per ``grade_id`` (and month where needed) and only
  then joined to the grade and price lists.  The join input is bounded by the
  number of distinct grade ids instead of the number of heats, and the hot
  grade is collapsed by Spark's map-side partial aggregation before any shuffle.
* Child tables keyed by ``heat_no`` are rolled up per heat number before they
  meet the heats (``rollup_children``); counts and sums are then weighted by
  the partner row counts, which reproduces the many-to-many pairing exactly.
* Rounding is half-to-even on doubles (``round_half_even``) unless stated.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meltflow.functions.exprs import (
    pearson,
    missing_number,
    month_int,
    round_half_even,
    safe_div,
    year_int,
)
from meltflow.operators.joins import rollup_children
from meltflow.sources.model import HeatModel

PROD = "production_mt"
PRICE_KEYS = ["grade", "section", "profit_per_mt", "revenue_per_mt"]
CHEMISTRY = ("c", "si", "mn", "p", "s")
TREND_WARNING = "WARNING: Volume up but margin down"


def _grades(m: HeatModel) -> DataFrame:
    return m.grade_master.select("grade_id", "grade", "section")


def _priced_grades(m: HeatModel) -> DataFrame:
    return _grades(m).join(
        m.profit_margin.select("grade_id", "profit_per_mt", "revenue_per_mt"), "grade_id"
    )


def _positive(c: str) -> Column:
    return F.col(c) > 0


def _by_grade_id(heats: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate heats per grade id (plus ``keys``), dropping NULL grade ids."""
    return heats.where(F.col("grade_id").isNotNull()).groupBy("grade_id", *keys).agg(*aggs)


# --------------------------------------------------------------------------
# Production per grade
# --------------------------------------------------------------------------


def production_by_grade(m: HeatModel) -> DataFrame:
    """Total production per grade name, rounded to 2 places, largest first."""
    per_id = _by_grade_id(m.heat_master, [], [F.sum(PROD).alias("p")])
    return (
        per_id.join(_grades(m), "grade_id")
        .groupBy("grade")
        .agg(round_half_even(F.sum("p"), 2).alias("total_production_mt"))
        .orderBy(F.desc_nulls_last("total_production_mt"), F.asc("grade"))
    )


def top_produced_grades(m: HeatModel, n: int = 5) -> DataFrame:
    """The first ``n`` rows of :func:`production_by_grade`."""
    return production_by_grade(m).limit(n)


def energy_by_grade(m: HeatModel) -> DataFrame:
    """Mean positive kWh per tonne over every metric record of a grade's heats."""
    energy = rollup_children(
        m.process_metrics, "heat_no", "e", where=_positive("kwh_per_ton"), sums=["kwh_per_ton"]
    )
    per_id = _by_grade_id(
        m.heat_master.select("heat_no", "grade_id").join(energy, "heat_no"),
        [],
        [F.sum("e_sum_kwh_per_ton").alias("s"), F.sum("e_rows").alias("n")],
    )
    return (
        per_id.join(_grades(m), "grade_id")
        .groupBy("grade")
        .agg(round_half_even(safe_div(F.sum("s"), F.sum("n")), 2).alias("avg_energy_per_ton"))
        .orderBy(F.asc_nulls_last("avg_energy_per_ton"), F.asc("grade"))
    )


# --------------------------------------------------------------------------
# Profit
# --------------------------------------------------------------------------


def _price_groups(m: HeatModel) -> DataFrame:
    """Positive-production heats per (grade, section, profit, revenue)."""
    per_id = _by_grade_id(
        m.heat_master.where(_positive(PROD)),
        [],
        [F.count(F.lit(1)).alias("c"), F.sum(PROD).alias("p")],
    )
    return (
        per_id.join(_priced_grades(m), "grade_id")
        .groupBy(*PRICE_KEYS)
        .agg(F.sum("c").alias("heat_count"), F.sum("p").alias("total_production"))
        .withColumn("total_profit", F.col("total_production") * F.col("profit_per_mt"))
        .withColumn("total_revenue", F.col("total_production") * F.col("revenue_per_mt"))
        .withColumnRenamed("section", "product_category")
    )


def _margin_of_totals() -> Column:
    return round_half_even(safe_div("total_profit", "total_revenue") * 100, 2)


def profit_contribution(m: HeatModel, n: int = 50) -> DataFrame:
    """The ``n`` price groups with the largest total profit."""
    margin = F.round(safe_div(F.col("profit_per_mt") * 100, F.col("revenue_per_mt")), 2)
    return (
        _price_groups(m)
        .select(
            "grade", "product_category", "heat_count", "total_production", "profit_per_mt",
            "revenue_per_mt", "total_profit",
            margin.cast("double").alias("profit_margin_percentage"),
        )
        .orderBy(
            F.desc_nulls_last("total_profit"), F.asc("grade"), F.asc("product_category"),
            F.asc("profit_per_mt"), F.asc("revenue_per_mt"),
        )
        .limit(n)
    )


def profitability_rank(m: HeatModel) -> DataFrame:
    """Every price group ranked by total profit within its product category."""
    w = Window.partitionBy("product_category").orderBy(F.desc_nulls_last("total_profit"))
    return (
        _price_groups(m)
        .withColumn("profitability_rank", F.rank().over(w))
        .select(
            "grade", "product_category", "total_production", "profit_per_mt", "total_profit",
            "total_revenue", "profitability_rank",
            _margin_of_totals().alias("profit_margin_percentage"),
        )
        .orderBy("product_category", "profitability_rank", "grade", "profit_per_mt")
    )


def top_bottom_performers(m: HeatModel, k: int = 3) -> DataFrame:
    """The best and worst ``k`` price groups per category, ties included."""
    by_cat = Window.partitionBy("product_category")
    top = F.rank().over(by_cat.orderBy(F.desc_nulls_last("total_profit")))
    low = F.rank().over(by_cat.orderBy(F.asc_nulls_first("total_profit")))
    return (
        _price_groups(m)
        .withColumn("top_rank", top)
        .withColumn("low_rank", low)
        .where((F.col("top_rank") <= k) | (F.col("low_rank") <= k))
        .select(
            "product_category", "grade", "total_production", "total_profit",
            _margin_of_totals().alias("profit_margin_percentage"),
            F.when(F.col("top_rank") <= k, "TOP Performer").otherwise("LOW Performer").alias(
                "performance_status"
            ),
        )
        .orderBy(
            "product_category", "performance_status", F.desc_nulls_last("total_profit"), "grade"
        )
    )


def volume_up_margin_down(m: HeatModel) -> DataFrame:
    """Grade-months whose production rose while mean profit per tonne fell.

    Each month is compared with the grade's previous month that has heats;
    the unknown-time group sorts before every month.
    """
    heats = m.heat_master.select(
        "grade_id", PROD, year_int("heat_ts").alias("year"), month_int("heat_ts").alias("month")
    )
    per_id = _by_grade_id(
        heats, ["year", "month"], [F.sum(PROD).alias("p"), F.count(F.lit(1)).alias("c")]
    )
    monthly = (
        per_id.join(_priced_grades(m), "grade_id")
        .groupBy("grade", "year", "month")
        .agg(
            F.sum("p").alias("monthly_production"),
            (F.sum(F.col("profit_per_mt") * F.col("c")) / F.sum("c"))
            .cast(T.DecimalType(14, 6))
            .alias("profit_margin"),
        )
    )
    w = Window.partitionBy("grade").orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    prev_p = F.lag("monthly_production").over(w)
    prev_m = F.lag("profit_margin").over(w)
    return (
        monthly.withColumn("prev_p", prev_p)
        .withColumn("prev_m", prev_m)
        .where(
            F.col("prev_p").isNotNull()
            & F.col("prev_m").isNotNull()
            & (F.col("monthly_production") > F.col("prev_p"))
            & (F.col("profit_margin") < F.col("prev_m"))
        )
        .select(
            "grade", "year", "month", "monthly_production", "profit_margin",
            (F.col("monthly_production") - F.col("prev_p")).alias("production_change"),
            (F.col("profit_margin") - F.col("prev_m")).alias("profit_margin_change"),
            F.lit(TREND_WARNING).alias("trend_status"),
        )
        .orderBy(F.desc_nulls_last("production_change"), "grade", "year", "month")
    )


# --------------------------------------------------------------------------
# Charge, yield and energy (heat ⋈ child tables on heat_no)
# --------------------------------------------------------------------------


def scrap_rate_by_grade(m: HeatModel, n: int = 10) -> DataFrame:
    """The ``n`` heat grades charging the most scrap per tonne produced."""
    raw = rollup_children(m.raw_material_log, "heat_no", "r", sums=["scrap_qty_mt"])
    per_grade = (
        m.heat_master.select("heat_no", "grade", PROD)
        .join(raw, "heat_no")
        .groupBy("grade")
        .agg(
            F.sum("r_sum_scrap_qty_mt").alias("s"),
            F.sum(F.col(PROD) * F.col("r_rows")).alias("p"),
        )
    )
    return (
        per_grade.select(
            "grade",
            round_half_even("s", 2).alias("total_scrap_mt"),
            round_half_even("p", 2).alias("total_production_mt"),
            round_half_even(safe_div("s", "p") * 100, 2).alias("scrap_percentage"),
        )
        .orderBy(F.desc_nulls_last("scrap_percentage"), F.asc_nulls_first("grade"))
        .limit(n)
    )


def _positive_charge(m: HeatModel) -> DataFrame:
    return rollup_children(
        m.raw_material_log,
        "heat_no",
        "r",
        where=_positive("total_charge"),
        sums=["total_charge"],
        extra={"r_inv": F.sum(1.0 / F.col("total_charge"))},
    )


def yield_by_grade(m: HeatModel, min_heats: int = 3) -> DataFrame:
    """Mean per-pairing metal yield per heat grade, given ``min_heats`` pairings."""
    per_grade = (
        m.heat_master.where(_positive(PROD))
        .select("heat_no", "grade", PROD)
        .join(_positive_charge(m), "heat_no")
        .groupBy("grade")
        .agg(
            F.sum("r_rows").alias("heat_count"),
            F.sum(F.col(PROD) * F.col("r_inv") * 100).alias("ratio_sum"),
            F.sum(F.col(PROD) * F.col("r_rows")).alias("total_production"),
            F.sum("r_sum_total_charge").alias("total_input"),
        )
        .where(F.col("heat_count") >= min_heats)
    )
    return per_grade.select(
        "grade",
        round_half_even(F.col("ratio_sum") / F.col("heat_count"), 2).alias("avg_yield_percentage"),
        "heat_count",
        "total_production",
        "total_input",
    ).orderBy(F.desc_nulls_last("avg_yield_percentage"), F.asc_nulls_first("grade"))


RESOURCES = {
    "scrap_ratio": "scrap_qty_mt",
    "coke_ratio": "coke_req",
    "dri_ratio": "tot_dri_qty",
    "lime_ratio": "tot_lime_qty",
}


def resource_ratios(m: HeatModel) -> DataFrame:
    """Scrap, coke, DRI and lime charged per tonne produced, per heat grade."""
    raw = rollup_children(m.raw_material_log, "heat_no", "r", sums=list(RESOURCES.values()))
    per_grade = (
        m.heat_master.select("heat_no", "grade", PROD)
        .join(raw, "heat_no")
        .groupBy("grade")
        .agg(
            F.sum(F.col(PROD) * F.col("r_rows")).alias("p"),
            *[F.sum(f"r_sum_{c}").alias(c) for c in RESOURCES.values()],
        )
    )
    return per_grade.select(
        "grade", *[round_half_even(safe_div(c, "p"), 4).alias(n) for n, c in RESOURCES.items()]
    ).orderBy(F.asc_nulls_first("grade"))


def charge_vs_output(m: HeatModel) -> DataFrame:
    """Total output over total charge per grade (a ratio of sums)."""
    per_id = _by_grade_id(
        m.heat_master.where(_positive(PROD)).join(_positive_charge(m), "heat_no"),
        [],
        [
            F.sum("r_sum_total_charge").alias("tin"),
            F.sum(F.col(PROD) * F.col("r_rows")).alias("tout"),
        ],
    )
    return (
        per_id.join(_grades(m), "grade_id")
        .groupBy("grade")
        .agg(F.sum("tin").alias("total_charge_input"), F.sum("tout").alias("total_production_output"))
        .withColumn(
            "yield_efficiency_percentage",
            round_half_even(safe_div("total_production_output", "total_charge_input") * 100, 2),
        )
        .orderBy(F.desc_nulls_last("yield_efficiency_percentage"), "grade")
    )


def _energy_pairs_by_grade_id(m: HeatModel) -> DataFrame:
    """Per grade id over (positive heat, positive kWh record) pairs."""
    energy = rollup_children(
        m.process_metrics, "heat_no", "e", where=_positive("kwh_per_ton"), sums=["kwh_per_ton"]
    )
    return _by_grade_id(
        m.heat_master.where(_positive(PROD)).select("heat_no", "grade_id", PROD).join(energy, "heat_no"),
        [],
        [
            F.sum("e_rows").alias("pairs"),
            F.sum("e_sum_kwh_per_ton").alias("kwh"),
            F.sum(F.col(PROD) * F.col("e_rows")).alias("prod"),
        ],
    )


def energy_intensive_grades(m: HeatModel, min_samples: int = 5, n: int = 50) -> DataFrame:
    """The ``n`` grades with the highest mean kWh per tonne, given ``min_samples``."""
    return (
        _energy_pairs_by_grade_id(m)
        .join(_grades(m), "grade_id")
        .groupBy("grade")
        .agg(F.sum("kwh").alias("kwh"), F.sum("pairs").alias("sample_count"))
        .where(F.col("sample_count") >= min_samples)
        .select(
            "grade",
            round_half_even(F.col("kwh") / F.col("sample_count"), 2).alias("avg_energy_per_ton"),
            "sample_count",
        )
        .orderBy(F.desc_nulls_last("avg_energy_per_ton"), "grade")
        .limit(n)
    )


def segment_of(grade: Column) -> Column:
    """Market segment from a grade name, tested in this order, ignoring case."""
    g = F.upper(grade)
    return (
        F.when(g.contains("AUTO"), "Automotive")
        .when(g.contains("CONST"), "Construction")
        .when(g.contains("IND"), "Industrial")
        .otherwise("Other")
    )


def segment_comparison(m: HeatModel, min_heats: int = 5, n: int = 50) -> DataFrame:
    """Heats, output and energy per market segment."""
    return (
        _energy_pairs_by_grade_id(m)
        .join(_grades(m), "grade_id")
        .groupBy(segment_of(F.col("grade")).alias("segment"))
        .agg(F.sum("pairs").alias("h"), F.sum("prod").alias("p"), F.sum("kwh").alias("e"))
        .where(F.col("h") >= min_heats)
        .select(
            "segment",
            F.col("h").alias("total_heats"),
            round_half_even("p", 2).alias("total_production"),
            round_half_even(F.col("p") / F.col("h"), 2).alias("avg_production_per_heat"),
            round_half_even(F.col("e") / F.col("h"), 2).alias("avg_energy_per_ton"),
        )
        .orderBy(F.desc_nulls_last("total_production"), "segment")
        .limit(n)
    )


def monthly_grade_summary(m: HeatModel) -> DataFrame:
    """Monthly production, profit, energy, yield and cycle time per price group.

    Each heat pairs with every positive-charge raw-material record (inner) and
    with every metric and shift record of its heat number (outer: a heat
    without them keeps one NULL partner).  Pair counts are the product of
    the partner counts, so no pair is ever materialised.
    """
    energy = rollup_children(m.process_metrics, "heat_no", "e", sums=["kwh_per_ton"], counts=["kwh_per_ton"])
    shift = rollup_children(m.shift_performance, "heat_no", "s", sums=["tt_time"], counts=["tt_time"])
    heats = (
        m.heat_master.where(_positive(PROD) & F.col("grade_id").isNotNull())
        .select("heat_no", "grade_id", PROD, year_int("heat_ts").alias("year"), month_int("heat_ts").alias("month"))
        .join(_positive_charge(m), "heat_no")
        .join(energy, "heat_no", "left")
        .join(shift, "heat_no", "left")
    )
    we = F.coalesce(F.col("e_rows"), F.lit(1))
    ws = F.coalesce(F.col("s_rows"), F.lit(1))
    r = F.col("r_rows")
    w = r * we * ws
    per_id = heats.groupBy("grade_id", "year", "month").agg(
        F.sum(w).alias("n"),
        F.sum(F.col(PROD) * w).alias("p"),
        F.sum(F.coalesce(F.col("e_sum_kwh_per_ton"), F.lit(0.0)) * r * ws).alias("e_sum"),
        F.sum(F.coalesce(F.col("e_nn_kwh_per_ton"), F.lit(0)) * r * ws).alias("e_nn"),
        F.sum(F.coalesce(F.col("s_sum_tt_time"), F.lit(0.0)) * r * we).alias("t_sum"),
        F.sum(F.coalesce(F.col("s_nn_tt_time"), F.lit(0)) * r * we).alias("t_nn"),
        F.sum(F.col(PROD) * F.col("r_inv") * 100 * we * ws).alias("y_sum"),
    )
    grouped = (
        per_id.join(_priced_grades(m), "grade_id")
        .groupBy("grade", "section", "year", "month", "profit_per_mt", "revenue_per_mt")
        .agg(*[F.sum(c).alias(c) for c in ("n", "p", "e_sum", "e_nn", "t_sum", "t_nn", "y_sum")])
    )
    return grouped.select(
        "grade",
        F.col("section").alias("product_category"),
        "year",
        "month",
        F.col("n").alias("heat_count"),
        F.col("p").alias("total_production"),
        "profit_per_mt",
        "revenue_per_mt",
        (F.col("p") * F.col("profit_per_mt")).alias("total_profit"),
        (F.col("p") * F.col("revenue_per_mt")).alias("total_revenue"),
        safe_div("e_sum", "e_nn").alias("avg_energy_per_ton"),
        safe_div("y_sum", "n").alias("avg_yield_percentage"),
        safe_div("t_sum", "t_nn").alias("avg_total_cycle_time"),
    )


# --------------------------------------------------------------------------
# Months
# --------------------------------------------------------------------------


def _dated_positive(m: HeatModel) -> DataFrame:
    return m.heat_master.where(_positive(PROD) & F.col("heat_ts").isNotNull()).select(
        "grade_id", PROD, year_int("heat_ts").alias("year"), month_int("heat_ts").alias("month")
    )


def _grade_months(m: HeatModel) -> DataFrame:
    per_id = _by_grade_id(
        _dated_positive(m), ["year", "month"], [F.sum(PROD).alias("p"), F.count(F.lit(1)).alias("c")]
    )
    return (
        per_id.join(_grades(m), "grade_id")
        .groupBy("grade", "year", "month")
        .agg(F.sum("p").alias("p"), F.sum("c").alias("c"))
    )


def month_over_month(m: HeatModel, min_heats: int = 3) -> DataFrame:
    """Change against the grade's previous month with at least ``min_heats`` heats."""
    months = _grade_months(m).where(F.col("c") >= min_heats)
    w = Window.partitionBy("grade").orderBy("year", "month")
    prev = F.col("prev_month_production")
    change = F.col("total_production") - prev
    return (
        months.select(
            "grade", "year", "month", F.col("p").alias("total_production"), F.col("c").alias("heat_count")
        )
        .withColumn("prev_month_production", F.lag("total_production").over(w))
        .where(prev.isNotNull())
        .select(
            "grade", "year", "month", "total_production", "prev_month_production",
            round_half_even(F.when(prev > 0, change / prev * 100), 2).alias("mom_change_percent"),
            round_half_even(change, 2).alias("mom_change_absolute"),
            "heat_count",
        )
        .orderBy("grade", F.desc("year"), F.desc("month"))
    )


def grade_mix(m: HeatModel) -> DataFrame:
    """Each grade's share of its month's production.

    Month totals include heats whose grade id is NULL or unknown.
    """
    totals = (
        _dated_positive(m)
        .groupBy("year", "month")
        .agg(F.sum(PROD).alias("total_monthly_production"))
    )
    return (
        _grade_months(m)
        .join(totals, ["year", "month"])
        .select(
            "grade", "year", "month",
            F.col("p").alias("grade_production"),
            "total_monthly_production",
            round_half_even(safe_div("p", "total_monthly_production") * 100, 2).alias("grade_mix_percentage"),
            F.col("c").alias("heat_count"),
        )
        .orderBy(F.desc("year"), F.desc("month"), F.desc_nulls_last("grade_mix_percentage"), "grade")
    )


def latest_grade_mix(m: HeatModel, n: int = 100) -> DataFrame:
    """The first ``n`` rows of :func:`grade_mix`, newest months first."""
    return grade_mix(m).limit(n)


def _midnight(d: dt.date | str) -> dt.datetime:
    day = dt.date.fromisoformat(d) if isinstance(d, str) else d
    return dt.datetime(day.year, day.month, day.day)


def grade_summary_between(
    m: HeatModel,
    start_date: dt.date | str = "2023-09-01",
    end_date: dt.date | str = "2023-09-10",
    min_heats: int = 3,
) -> DataFrame:
    """Heats and production per grade from ``start_date`` 00:00 to ``end_date`` 00:00.

    The filter is on the bare timestamp so that it reaches the Parquet scan.
    """
    lo = F.lit(_midnight(start_date)).cast("timestamp_ntz")
    hi = F.lit(_midnight(end_date)).cast("timestamp_ntz")
    heats = m.heat_master.where(F.col("heat_ts").between(lo, hi) & _positive(PROD))
    per_id = _by_grade_id(heats, [], [F.count(F.lit(1)).alias("c"), F.sum(PROD).alias("p")])
    return (
        per_id.join(_grades(m), "grade_id")
        .groupBy("grade")
        .agg(F.sum("c").alias("total_heats"), F.sum("p").alias("total_production"))
        .where(F.col("total_heats") >= min_heats)
        .withColumn(
            "avg_production_per_heat",
            round_half_even(F.col("total_production") / F.col("total_heats"), 2),
        )
        .orderBy(F.desc_nulls_last("total_production"), "grade")
    )


def stable_grades(m: HeatModel, min_heats: int = 10, max_cv: float = 30, n: int = 50) -> DataFrame:
    """Grades whose heat-to-heat production varies least (population deviation)."""
    names = m.grade_master.select("grade_id", "grade")
    stats = (
        m.heat_master.where(_positive(PROD))
        .select("grade_id", PROD)
        .join(names, "grade_id")
        .groupBy("grade")
        .agg(
            F.count(F.lit(1)).alias("total_heats"),
            F.avg(PROD).alias("mu"),
            F.stddev_pop(PROD).alias("sd"),
        )
        .withColumn("cv", safe_div("sd", "mu") * 100)
        .where((F.col("total_heats") >= min_heats) & (F.col("cv") < max_cv))
    )
    return (
        stats.select(
            "grade",
            "total_heats",
            round_half_even("mu", 2).alias("avg_production"),
            round_half_even("sd", 2).alias("std_production"),
            round_half_even("cv", 2).alias("production_variation_percent"),
        )
        .orderBy("production_variation_percent", "grade")
        .limit(n)
    )


# --------------------------------------------------------------------------
# Lab chemistry audit
# --------------------------------------------------------------------------


def missing_fields(names: tuple[str, ...] = CHEMISTRY) -> Column:
    """Upper-case names of the missing chemistry values, joined by ', '."""
    return F.concat_ws(", ", *[F.when(missing_number(c), F.lit(c.upper())) for c in names])


def composition_audit(quality: DataFrame, heats: DataFrame) -> DataFrame:
    """One row per heat sharing the heat number of each incomplete lab report."""
    incomplete = quality.where(
        functools.reduce(operator.or_, [missing_number(c) for c in CHEMISTRY])
    ).select("heat_no", missing_fields().alias("missing_fields"))
    return incomplete.join(heats.select("grade_id", "grade", "heat_no"), "heat_no").select(
        "grade_id", "grade", "heat_no", "missing_fields"
    )


# --------------------------------------------------------------------------
# Chemistry against energy
# --------------------------------------------------------------------------


def composition_energy_correlation(m: HeatModel) -> DataFrame:
    """Pearson r between each chemistry value and energy per tonne, across heat numbers.

    Lab reports sent twice as identical rows count once.  Per heat number the
    mean of each present element (NULL and 0 mean missing) meets the mean
    positive kWh per tonne of its metric records; only heat numbers that some
    heat carries take part.  Both sides are reduced to one row per heat
    number before the join, so the join is one-to-one whatever the repeats.
    Out: ``element``, ``heat_no_count`` (heat numbers with both values),
    ``correlation``; strongest absolute correlation first.
    """
    known = m.heat_master.select("heat_no")
    reports = m.quality_analysis.dropDuplicates().join(known, "heat_no", "left_semi")
    chemistry = reports.groupBy("heat_no").agg(
        *[F.avg(F.when(~missing_number(c), F.col(c))).alias(c) for c in CHEMISTRY]
    )
    energy = (
        m.process_metrics.where(_positive("kwh_per_ton"))
        .join(known, "heat_no", "left_semi")
        .groupBy("heat_no")
        .agg(F.avg("kwh_per_ton").alias("kwh_per_ton"))
    )
    pairs = chemistry.join(energy, "heat_no").select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c.upper()).alias("element"), F.col(c).alias("x"), F.col("kwh_per_ton").alias("y"))
                    for c in CHEMISTRY
                ]
            )
        )
    )
    return (
        pairs.groupBy("element")
        .agg(
            F.count_if(F.col("x").isNotNull() & F.col("y").isNotNull()).alias("heat_no_count"),
            pearson("x", "y").alias("correlation"),
        )
        .orderBy(F.desc_nulls_last(F.abs("correlation")), F.asc("element"))
    )


# --------------------------------------------------------------------------
# Crews
# --------------------------------------------------------------------------


def crew_performance(m: HeatModel) -> DataFrame:
    """Monthly output and cycle times per furnace crew.

    A heat (a heat-master row with positive production and a timestamp)
    counts for every crew with a shift record of its heat number, once per
    crew.  The crew's times average its shift records of those heats
    (identical resent records count once, NULL times are skipped); energy per
    tonne averages each heat's mean positive ``kwh_per_ton``.  Shift and
    metric records are reduced to one row per heat number (and crew) before
    the join, so repeated child keys never multiply heat rows.
    """
    times = ("tt_time", "melt_time", "ta_time")
    crews = (
        m.shift_performance.where(F.col("heat_no").isNotNull() & F.col("shift").isNotNull())
        .distinct()
        .groupBy("heat_no", F.col("shift").alias("crew"))
        .agg(*[a for t in times for a in (F.sum(t).alias(f"s_{t}"), F.count(t).alias(f"n_{t}"))])
    )
    energy = (
        m.process_metrics.where(F.col("heat_no").isNotNull() & (F.col("kwh_per_ton") > 0))
        .groupBy("heat_no")
        .agg(F.avg("kwh_per_ton").alias("heat_kwh_per_ton"))
    )
    heats = m.heat_master.where(_positive(PROD) & F.col("heat_ts").isNotNull()).select(
        "heat_no", PROD, year_int("heat_ts").alias("year"), month_int("heat_ts").alias("month")
    )
    grouped = (
        heats.join(crews, "heat_no")
        .join(energy, "heat_no", "left")
        .groupBy("crew", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("heat_count"),
            F.sum(PROD).alias("total_production"),
            *[F.sum(f"s_{t}").alias(f"s_{t}") for t in times],
            *[F.sum(f"n_{t}").alias(f"n_{t}") for t in times],
            F.avg("heat_kwh_per_ton").alias("avg_energy_per_ton"),
        )
    )
    return grouped.orderBy("crew", "year", "month").select(
        "crew",
        "year",
        "month",
        "heat_count",
        "total_production",
        safe_div("s_tt_time", "n_tt_time").alias("avg_tap_to_tap"),
        safe_div("s_melt_time", "n_melt_time").alias("avg_melt_time"),
        safe_div("s_ta_time", "n_ta_time").alias("avg_turnaround_time"),
        "avg_energy_per_ton",
    )
