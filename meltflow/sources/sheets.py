"""The shop's sheets: delimited text under the headings that people type.

Every cell comes back as it was written: NULL and empty text, outer spaces, quotes,
delimiters and line breaks within texts.  A NULL is an empty cell, an empty text a pair
of quotes.  Cells may hold line breaks, so Spark reads each file in one task; deliver
large sheets as folders of many files.
"""

from __future__ import annotations

import functools
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meltflow.sources.catalog import qualified, write_table
from meltflow.sources.model import MODEL_TABLES, SCHEMAS

SHEETS = (*MODEL_TABLES, "heat_log")

#: Headings that differ from the upper-case column name.
HEADINGS = {
    "heat_ts": "DATETIME",
    "shift_incharge": "SI_EAF\n(Shift incharge Name)",
    "production_mt": "Production (MT)",
    "total_charge": "Total Charge",
    "pour_back_metal": "Pour_Back_Metal",
    "scrap_qty_mt": "SCRAP_QTY (MT)",
    "hot_metal": "HOT_METAL (HOT Metal from MBF)",
    "energy": "ENERGY (Energy Consumption)",
    "kwh_per_ton": "KWH_PER_TON (Energy Consumption Per Ton)",
    "tt_time": "TT_TIME (Total Cycle Time Including Breakdown)",
    "melt_time": "MELT_TIME (Melting Time)",
    "ta_time": "TA_TIME (Turn Around Time)",
    "heat_no": "HEATNO",
}

_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def heading(column: str) -> str:
    """The heading under which the shop delivers a column."""
    return HEADINGS.get(column, column.upper())


def _plain(text: str) -> str:
    return re.sub(r"\s+", " ", text).strip().casefold()


def write_sheet(df: DataFrame, path: str) -> None:
    """Save ``df`` as a new folder of delimited text under the shop's headings."""
    named = df.toDF(*map(heading, df.columns))
    named.write.options(**_TEXT, nullValue="", emptyValue='""', timestampNTZFormat=_TIME).csv(path)


def _typed(cell: Column, name: str, kind: T.DataType) -> Column:
    """The cell in its type; one that does not fit ends the job instead of turning into NULL."""
    if isinstance(kind, T.StringType):
        return cell
    value = cell.try_cast(kind)
    problem = F.concat(F.lit(f"column {name} must hold {kind.simpleString()}, not: "), cell)
    return F.when(cell.isNotNull() & value.isNull(), F.raise_error(problem).cast(kind)).otherwise(value)


def read_sheet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited text whose headings stand for the columns of ``schema``, in any order.

    Case and white space of headings do not matter.  Missing, repeated and unknown
    headings are errors, and so are files of one folder with different headings.
    """
    # A word that no cell can hold stands for NULL, which keeps empty texts apart from it.
    reader = spark.read.options(**_TEXT, multiLine=True, nullValue=uuid.uuid4().hex, emptyValue="")
    found = reader.csv(path).schema
    known = {_plain(name): f.name for f in schema for name in (f.name, heading(f.name))}
    columns = [known.get(_plain(name)) for name in found.names]
    unknown = [name for name, column in zip(found.names, columns) if column is None]
    missing = [f.name for f in schema if f.name not in columns]
    if unknown or missing or len(columns) > len(schema):
        raise ValueError(f"{path}: no column for the headings {unknown}, no heading for the columns {missing}, of {found.names}")
    cells = reader.schema(found).option("enforceSchema", False).csv(path).toDF(*columns)
    return cells.select(*(_typed(F.col(f.name), f.name, f.dataType).alias(f.name) for f in schema))


def column_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, data_type, row_count, filled_count, distinct_count)`` of each column.

    Equal values are counted together before anything is gathered by column.
    """
    spark = next(iter(tables.values())).sparkSession
    kinds = [(t, f.name, f.dataType.simpleString()) for t, df in tables.items() for f in df.schema]
    cells = []
    for name, df in tables.items():
        # Adding zero makes -0.0 and 0.0 one value.
        values = [F.col(f.name) + 0 if isinstance(f.dataType, T.FractionalType) else F.col(f.name) for f in df.schema]
        texts = df.select(*(v.cast("string").alias(f.name) for f, v in zip(df.schema, values)))
        cells.append(texts.unpivot([], df.columns, "column_name", "value").withColumn("table_name", F.lit(name)))
    pairs = functools.reduce(DataFrame.unionByName, cells)
    by_value = pairs.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = by_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled_count"), F.count("value").alias("distinct_count")
    )
    listed = spark.createDataFrame(kinds, "table_name string, column_name string, data_type string")
    numbers = (F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("row_count", "filled_count", "distinct_count"))
    return listed.join(counts, ["table_name", "column_name"], "left").select("table_name", "column_name", "data_type", *numbers)


def import_sheets(spark: SparkSession, folder: str, database: str = "shop_sheets") -> DataFrame:
    """Publish the sheets ``<folder>/<table>.csv`` as typed tables of ``database`` and describe their columns.

    Each table replaces an earlier one once it is complete.
    """
    for name in SHEETS:
        write_table(read_sheet(spark, f"{folder.rstrip('/')}/{name}.csv", SCHEMAS[name]), name, database)
    return column_report({name: spark.table(qualified(database, name)) for name in SHEETS})
