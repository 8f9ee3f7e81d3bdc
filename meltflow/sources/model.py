"""The seven-table production model and the wide heat log.

Tables are stored one per file or folder named ``<table>.parquet`` under a root
directory, or as delimited text named ``<table>.csv``.  ``HeatModel`` bundles the
seven DataFrames so that report functions can take one argument.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MODEL_TABLES = (
    "grade_master",
    "profit_margin",
    "heat_master",
    "raw_material_log",
    "process_metrics",
    "shift_performance",
    "quality_analysis",
)

# Declared key column of each model table.
PRIMARY_KEYS = {
    "grade_master": "grade_id",
    "profit_margin": "grade_id",
    "heat_master": "heat_id",
    "raw_material_log": "log_id",
    "process_metrics": "metric_id",
    "shift_performance": "shift_id",
    "quality_analysis": "qa_id",
}

# (child table, child column, parent table, parent column) of each reference.
FOREIGN_KEYS = (
    ("heat_master", "grade_id", "grade_master", "grade_id"),
    ("profit_margin", "grade_id", "grade_master", "grade_id"),
    ("raw_material_log", "heat_no", "heat_master", "heat_no"),
    ("process_metrics", "heat_no", "heat_master", "heat_no"),
    ("shift_performance", "heat_no", "heat_master", "heat_no"),
    ("quality_analysis", "heat_no", "heat_master", "heat_no"),
)

_L, _D, _I, _S = T.LongType(), T.DoubleType(), T.IntegerType(), T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "grade_master": _schema(("grade_id", _L), ("grade", _S), ("section", _I)),
    "profit_margin": _schema(
        ("grade_id", _L), ("profit_per_mt", T.DecimalType(10, 2)), ("revenue_per_mt", _L)
    ),
    "heat_master": _schema(
        ("heat_id", _L), ("heat_no", _L), ("grade_id", _L), ("grade", _S), ("heat_ts", _TS),
        ("production_mt", _D), ("lm_wt", _D), ("pour_back_metal", _D), ("hot_cold", _I),
        ("sen_open", _I), ("section_ic", _I),
    ),
    "raw_material_log": _schema(
        ("log_id", _L), ("heat_no", _L), ("total_charge", _D), ("scrap_qty_mt", _D),
        ("coke_req", _D), ("tot_dri_qty", _D), ("tot_lime_qty", _D),
    ),
    "process_metrics": _schema(
        ("metric_id", _L), ("heat_no", _L), ("kwh_per_ton", _D), ("energy", _D)
    ),
    "shift_performance": _schema(
        ("shift_id", _L), ("heat_no", _L), ("shift", _S), ("tt_time", _D),
        ("melt_time", _D), ("ta_time", _D),
    ),
    "quality_analysis": _schema(
        ("qa_id", _L), ("heat_no", _L), ("c", _D), ("si", _D), ("mn", _D), ("p", _D),
        ("s", _D), ("lab_rep_time", _TS),
    ),
    "heat_log": _schema(
        ("srno", _L), ("heat_no", _D), ("heat_ts", _TS), ("grade", _S), ("section", _S),
        ("section_ic", _S), ("shift_incharge", _S), ("sen_open", _S), ("hot_cold", _D),
        ("temp_time", _D), ("lab_rep_time", _TS), ("prev_tap_time", _TS),
        ("production_mt", _D), ("tt_time", _D), ("melt_time", _D), ("ta_time", _D),
        ("energy", _D), ("kwh_per_min", _D), ("tot_lime_qty", _D), ("lime", _D),
        ("dolo", _D), ("dolomit", _D), ("total_charge", _D), ("scrap_qty_mt", _D),
        ("tot_dri_qty", _D), ("hot_metal", _D), ("remet", _D), ("shrad", _D),
        ("lm_wt", _D), ("pour_back_metal", _D), ("spinning", _D), ("ramming1", _D),
        ("ramming2", _D), ("cpc", _D), ("remarks", _S), ("pow_on_time", _S),
    ),
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _declared(name: str, fmt: str) -> T.StructType | None:
    """Parquet files bring their own schema; other formats are read with the declared one."""
    return None if fmt == "parquet" else SCHEMAS[name]


@dataclass(frozen=True)
class HeatModel:
    """The seven related production tables."""

    grade_master: DataFrame
    profit_margin: DataFrame
    heat_master: DataFrame
    raw_material_log: DataFrame
    process_metrics: DataFrame
    shift_performance: DataFrame
    quality_analysis: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(n, self.table(n)) for n in MODEL_TABLES]


def load_model(spark: SparkSession, root: str, fmt: str = "parquet") -> HeatModel:
    """Read the seven model tables stored under ``root``."""
    from meltflow.sources.readers import load_table

    return HeatModel(
        **{n: load_table(spark, table_path(root, n, fmt), fmt, _declared(n, fmt)) for n in MODEL_TABLES}
    )


def load_heat_log(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw wide heat log stored under ``root``."""
    from meltflow.sources.readers import load_table

    return load_table(spark, table_path(root, "heat_log", fmt), fmt, _declared("heat_log", fmt))
