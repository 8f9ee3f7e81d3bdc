"""Turn the wide furnace log into keyed tables of the production model.

The log holds one line per typed entry.  Lines that agree in everything but their number
are one heat, entered again; its key is the lowest of these numbers.  The tables have
the model's columns, so every report that needs no prices or lab values runs on a new log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meltflow.functions.exprs import safe_div
from meltflow.operators.clean import UNKNOWN_GRADE, cast_heat_no, fill_constant, normalize_grade
from meltflow.plans.cleaning import materialize
from meltflow.sources.catalog import qualified, write_table
from meltflow.sources.model import SCHEMAS, HeatModel

DATABASE = "furnace_log"
HEAT_TABLES = ("heat_master", "raw_material_log", "process_metrics", "shift_performance")


def distinct_heats(log: DataFrame, key: str = "srno") -> DataFrame:
    """One row per heat with its lowest line number as ``heat_id``; NULL equals NULL."""
    rest = [c for c in log.columns if c != key]
    return log.groupBy(*rest).agg(F.min(key).alias("heat_id"))


def grade_ids(grades: DataFrame) -> DataFrame:
    """The lowest id of each cleaned grade name."""
    return normalize_grade(grades).where("grade IS NOT NULL").groupBy("grade").agg(F.min("grade_id").alias("grade_id"))


def split_heats(log: DataFrame, grades: DataFrame) -> dict[str, DataFrame]:
    """Heat, charge, energy and cycle-time tables, each with one row per heat.

    The keys of the three child tables are the heat's.  What the log does not record,
    coke and crew, is NULL; energy per tonne follows from energy and production.
    """
    heats = fill_constant(normalize_grade(cast_heat_no(log)))
    ids = grade_ids(grades).where(F.col("grade") != UNKNOWN_GRADE)
    number = F.regexp_extract("section_ic", r"\d+", 0)
    heats = heats.join(F.broadcast(ids), "grade", "left").withColumns(
        {
            "hot_cold": F.coalesce(F.col("hot_cold").try_cast("int"), F.lit(0)),
            "sen_open": F.coalesce(F.trim("sen_open").try_cast("int"), F.lit(0)),
            "section_ic": F.when(number != "", number.try_cast("int")),
            **{key: F.col("heat_id") for key in ("log_id", "metric_id", "shift_id")},
            "coke_req": F.lit(None).cast("double"),
            "kwh_per_ton": safe_div("energy", "production_mt"),
            "shift": F.lit(None).cast("string"),
        }
    )
    return {t: heats.select(*dict.fromkeys(["heat_id", *SCHEMAS[t].names])) for t in HEAT_TABLES}


def split_heat_log(log: DataFrame, grades: DataFrame, database: str = DATABASE) -> DataFrame:
    """Write the four tables to ``database``, from one grouping of the log, and return the heats."""
    held: list[DataFrame] = []
    heats = materialize(distinct_heats(log), held)
    try:
        for name, table in split_heats(heats, grades).items():
            write_table(table, name, database)
    finally:
        for df in held:
            df.unpersist()
    return log.sparkSession.table(qualified(database, "heat_master"))


def model_of_log(model: HeatModel, database: str = DATABASE) -> HeatModel:
    """``model`` with the heats, charges, energy and cycle times of a split log in place of its own."""
    table = model.grade_master.sparkSession.table
    own = {t: model.table(t) for t in ("grade_master", "profit_margin", "quality_analysis")}
    return HeatModel(**own, **{t: table(qualified(database, t)) for t in HEAT_TABLES})
