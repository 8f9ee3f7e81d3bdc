"""Delimited sheets come back as they were; tables are replaced whole or not at all.

The cells are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meltflow.plans import reports
from meltflow.sources.model import SCHEMAS, load_model, table_path
from meltflow.sources.sheets import SHEETS, column_report, heading, import_sheets, read_sheet, write_sheet
from tests.helpers import same_rows

CELLS = [
    None, "", " ", "  a ", "\\N", '"', '""', 'a"b', "a,b", "\n", "a\nb", "\r", "a\r\nb", "\\", '\\"', "\t", "#x", "null", "NaN", " x", "é z", ' "q" ',
]
SCHEMA = "srno long, shift_incharge string, remarks string, production_mt double, heat_ts timestamp_ntz, profit_per_mt decimal(10,2)"


def _sheet(spark):
    at = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    rows = [(i, text, text, 0.1 + i if i % 3 else None, at if i % 2 else None, None) for i, text in enumerate(CELLS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


def test_every_cell_survives_in_any_column_order(spark, tmp_path):
    df = _sheet(spark)
    for k, columns in enumerate([df.columns, df.columns[::-1]]):
        write_sheet(df.select(columns), f"{tmp_path}/{k}")
        back = read_sheet(spark, f"{tmp_path}/{k}", df.schema)
        assert back.schema == df.schema
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_headings_are_matched_by_words(spark, tmp_path):
    (tmp_path / "log.csv").write_text('"production  (mt)",SRNO,"SI_EAF\n(Shift Incharge Name)"\n1.5,7,"Lead ""1"""\n')
    schema = T.StructType([T.StructField(n, t) for n, t in (("srno", T.LongType()), ("shift_incharge", T.StringType()), ("production_mt", T.DoubleType()))])
    assert [tuple(r) for r in read_sheet(spark, str(tmp_path / "log.csv"), schema).collect()] == [(7, 'Lead "1"', 1.5)]


@pytest.mark.parametrize(
    "text, problem",
    [("SRNO,WEIGHT\n1,2\n", "WEIGHT"), ("SRNO\n1\n", "production_mt"), ("SRNO,PRODUCTION_MT,Production (MT)\n1,2,3\n", "no heading"), ("SRNO,PRODUCTION_MT\n1,heavy\n", "heavy")],
)
def test_wrong_sheets_are_refused(spark, tmp_path, text, problem):
    (tmp_path / "log.csv").write_text(text)
    schema = T.StructType([T.StructField("srno", T.LongType()), T.StructField("production_mt", T.DoubleType())])
    with pytest.raises(Exception, match=problem):
        read_sheet(spark, str(tmp_path / "log.csv"), schema).collect()


def test_published_tables_equal_their_source(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    for name in SHEETS:
        write_sheet(spark.read.parquet(table_path(root, name)), f"{tmp_path}/{name}.csv")
    report = {(r.table_name, r.column_name): r for r in import_sheets(spark, str(tmp_path), "sheets_test").collect()}
    assert len(report) == sum(len(SCHEMAS[n]) for n in SHEETS)
    for name in SHEETS:
        source, table = spark.read.parquet(table_path(root, name)), spark.table(f"sheets_test.{name}")
        assert source.dtypes == table.dtypes
        assert source.exceptAll(table).isEmpty() and table.exceptAll(source).isEmpty()
    assert same_rows(
        reports.production_by_grade(load_model(spark, str(tmp_path), "csv")).collect(), reports.production_by_grade(load_model(spark, root)).collect()
    )[0]
    heats = spark.read.parquet(table_path(root, "heat_master"))
    for column in heats.columns:
        row = report["heat_master", column]
        assert (row.row_count, row.filled_count, row.distinct_count) == tuple(heats.agg(F.count(F.lit(1)), F.count(column), F.countDistinct(column)).first())


def test_report_lists_columns_of_empty_tables(spark):
    rows = column_report({"t": spark.createDataFrame([], "a int"), "u": spark.createDataFrame([(-0.0,), (0.0,), (None,)], "b double")}).collect()
    assert sorted(map(tuple, rows)) == [("t", "a", "int", 0, 0, 0), ("u", "b", "double", 3, 2, 1)]
    assert heading("production_mt") == "Production (MT)" and heading("lime") == "LIME"
