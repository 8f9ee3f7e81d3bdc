"""Breakdowns of a total: monthly profit changes by grade, delays by shift lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meltflow.sources.model import HeatModel


def profit_bridge(model: HeatModel) -> DataFrame:
    """Each month's change in profit by grade, split into an effect of volume and one of the grade mix.

    A month is compared with the latest earlier one that has heats.  The volume effect is
    what the grade would have gained had it grown like all production together.
    """
    made = (
        model.heat_master.where("production_mt > 0 AND heat_ts IS NOT NULL")
        .groupBy(F.trunc("heat_ts", "month").alias("month"), "grade_id").agg(F.sum("production_mt").alias("tons"))
        .join(model.profit_margin.select("grade_id", F.col("profit_per_mt").cast("double").alias("profit")), "grade_id")
    )
    # One row per month: the window stays as small as the calendar.
    calendar = Window.orderBy("month")
    months = made.groupBy("month").agg(F.sum("tons").alias("total")).select(
        "month", "total", F.lag("month").over(calendar).alias("before"), F.lag("total").over(calendar).alias("total_before"),
        F.lead("month").over(calendar).alias("after"),
    )
    nothing = F.lit(0.0)
    sides = F.array(
        F.struct(F.col("month").alias("m"), F.col("tons").alias("now"), nothing.alias("then")),
        F.struct(F.col("after").alias("m"), nothing.alias("now"), F.col("tons").alias("then")),
    )
    pairs = (
        made.join(months.select("month", "after"), "month")
        .select("grade_id", "profit", F.inline(sides))
        .groupBy(F.col("m").alias("month"), "grade_id", "profit").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    )
    change = (F.col("now") - F.col("then")) * F.col("profit")
    volume = F.col("then") * (F.col("total") / F.col("total_before") - 1) * F.col("profit")
    return (
        pairs.join(months.where("before IS NOT NULL"), "month")
        .join(model.grade_master.select("grade_id", "grade"), "grade_id", "left")
        .select(
            "month", "grade_id", "grade", F.col("now").alias("production_mt"), F.col("then").alias("prev_production_mt"),
            change.alias("profit_change"), volume.alias("volume_effect"), (change - volume).alias("mix_effect"),
        )
    )


def shift_lead_delays(log: DataFrame) -> DataFrame:
    """Lines, production and delay minutes per shift lead, whatever the case and outer spaces of the name.

    A delay is the part of a cycle that neither melting nor turnaround explains.
    """
    delay = F.col("tt_time") - (F.col("melt_time") + F.col("ta_time"))
    delay = F.when(delay < 0, 0.0).otherwise(delay)
    lead = F.upper(F.regexp_replace("shift_incharge", r"^\s+|\s+$", ""))
    return log.groupBy(lead.alias("shift_incharge")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("production_mt").alias("total_production_mt"),
        F.sum(delay).alias("total_delay_minutes"),
        F.avg(delay).alias("avg_delay_minutes"),
    )
