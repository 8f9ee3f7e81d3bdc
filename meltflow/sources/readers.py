"""Readers for the shop's tables.

Sheets arrive with headers such as ``Production (MT)`` or ``HEATNO``; they are
mapped to snake_case once, at load, so later code never needs quoting.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meltflow.sources.sheets import read_sheet


def snake_case(name: str) -> str:
    """``'Production (MT)'`` -> ``'production_mt'``; ``'HEATNO'`` -> ``'heatno'``."""
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name.strip()).strip("_").lower()
    return s or name


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its snake_case form (no-op for clean names)."""
    mapping = {c: snake_case(c) for c in df.columns if snake_case(c) != c}
    return df.withColumnsRenamed(mapping) if mapping else df


def load_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read one table.

    Parquet keeps its stored schema.  Delimited text (``csv``) needs a schema and may
    have the shop's headings in any order; see :mod:`meltflow.sources.sheets`.  Other
    headers are normalised to snake_case.
    """
    if fmt == "csv":
        if schema is None:
            raise ValueError(f"{path}: delimited text needs a schema")
        return read_sheet(spark, path, schema)
    reader = spark.read.format(fmt)
    return normalize_headers((reader.schema(schema) if schema is not None else reader).load(path))
