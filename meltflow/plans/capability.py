"""Quality and time reports per grade: process capability, furnace time per tonne."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meltflow.functions.exprs import safe_div
from meltflow.operators.joins import rollup_children
from meltflow.sources.model import HeatModel

#: Element, its column in the lab reports, and the columns of its limits.
ELEMENTS = (
    ("C", "c", "c_min", "c_max"),
    ("SI", "si", "si_min", "si_max"),
    ("MN", "mn", "mn_min", "mn_max"),
    ("P", "p", None, "p_max"),
    ("S", "s", None, "s_max"),
)


def grade_capability(model: HeatModel, limits: DataFrame) -> DataFrame:
    """Cp and Cpk of each element of each grade with limits, over the lab reports of its heats.

    A report counts once for every grade among the heats of its number, however often
    it was sent.  NULL and 0 mean that nothing was measured.
    """
    # Partitioned by heat number once, reports need no other shuffle for copies and join.
    reports = model.quality_analysis.repartition("heat_no").dropDuplicates(["heat_no", "qa_id"])
    grades = model.heat_master.where("grade_id IS NOT NULL").select("heat_no", "grade_id").distinct()
    measured = F.array(*(F.struct(F.lit(e).alias("element"), F.col(c).cast("double").alias("x")) for e, c, _, _ in ELEMENTS))
    values = reports.join(grades, "heat_no").select("grade_id", F.inline(measured)).where("x <> 0")
    stats = values.groupBy("grade_id", "element").agg(
        F.count(F.lit(1)).alias("value_count"),
        F.avg("x").alias("mean_value"),
        F.when(F.min("x") == F.max("x"), F.when(F.count("x") > 1, F.lit(0.0))).otherwise(F.stddev_samp("x")).alias("std_dev"),
    )
    none = F.lit(None).cast("double")
    bounds = F.array(*(
        F.struct(F.lit(e).alias("element"), (F.col(lo) if lo else none).alias("lower_limit"), F.col(hi).alias("upper_limit")) for e, _, lo, hi in ELEMENTS
    ))
    low, high, sd = F.col("lower_limit"), F.col("upper_limit"), F.col("std_dev")
    usable = (sd > 0) & ~F.coalesce(low > high, F.lit(False))
    nearest = F.least(high - F.col("mean_value"), F.col("mean_value") - low)
    return (
        stats.join(limits.select("grade_id", F.inline(bounds)), ["grade_id", "element"])
        .join(model.grade_master.select("grade_id", "grade"), "grade_id", "left")
        .select(
            "grade_id", "grade", "element", "value_count", "mean_value", "std_dev", "lower_limit", "upper_limit",
            F.when(usable, (high - low) / (6 * sd)).alias("cp"),
            F.when(usable, nearest / (3 * sd)).alias("cpk"),
        )
    )


def furnace_time_per_ton(model: HeatModel) -> DataFrame:
    """Grades whose minutes per tonne exceed those of all heats together.

    Every heat counts with each cycle record of its number.  One aggregation gives both
    the grades and the total.
    """
    cycles = rollup_children(model.shift_performance, "heat_no", "cycle", F.col("tt_time") > 0, sums=["tt_time"])
    heats = (
        model.heat_master.where("production_mt > 0")
        .join(model.grade_master.select("grade_id", F.col("grade").alias("name")), "grade_id")
        .groupBy("heat_no", "name").agg(F.count(F.lit(1)).alias("heats"), F.sum("production_mt").alias("tons"))
    )
    pairs = heats.join(cycles, "heat_no")
    sums = pairs.rollup("name").agg(
        F.grouping("name").alias("is_total"),
        F.sum(F.col("heats") * F.col("cycle_rows")).alias("pair_count"),
        safe_div(F.sum(F.col("heats") * F.col("cycle_sum_tt_time")), F.sum(F.col("tons") * F.col("cycle_rows"))).alias("minutes_per_ton"),
    )
    # One row per grade and one for the total: the window stays as small as the grade list.
    overall = F.max(F.when(F.col("is_total") == 1, F.col("minutes_per_ton"))).over(Window.partitionBy())
    return (
        sums.withColumn("overall_minutes_per_ton", overall)
        .where("is_total = 0 AND minutes_per_ton > overall_minutes_per_ton")
        .select(F.col("name").alias("grade"), "pair_count", "minutes_per_ton", "overall_minutes_per_ton")
    )
