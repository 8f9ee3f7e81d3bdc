"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs from ``root`` (``<root>/<table>.parquet``),
runs one operator or report with its default parameters and returns the
result DataFrame.  Jobs with side effects (publishing tables, writing files,
streaming) say so in their docstring.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meltflow.operators import chartdata as V
from meltflow.operators import clean as C
from meltflow.operators import features as Fe
from meltflow.operators import integrity
from meltflow.operators import profile as P
from meltflow.operators.bands import mean_bands
from meltflow.operators.fill import forward_fill
from meltflow.operators.regression import with_expected
from meltflow.plans import breakdowns, capability, log_split
from meltflow.plans import reports as R
from meltflow.plans.cleaning import preprocess_heats
from meltflow.sources.catalog import export_table, publish_tables, read_export, shared_dir, warehouse_dir, write_table
from meltflow.sources.model import MODEL_TABLES, SCHEMAS, HeatModel, load_heat_log, load_model, table_path
from meltflow.sources.readers import load_table
from meltflow.streaming import audit


# -- reports -----------------------------------------------------------------


def production_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Total production per grade name."""
    return R.production_by_grade(load_model(spark, root))


def top_produced_grades(spark: SparkSession, root: str) -> DataFrame:
    """The five grades with the largest total production."""
    return R.top_produced_grades(load_model(spark, root))


def energy_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Mean kWh per tonne per grade over all metric records of its heats."""
    return R.energy_by_grade(load_model(spark, root))


def profit_contribution(spark: SparkSession, root: str) -> DataFrame:
    """The fifty price groups contributing the most profit."""
    return R.profit_contribution(load_model(spark, root))


def volume_up_margin_down(spark: SparkSession, root: str) -> DataFrame:
    """Grade-months with rising production and falling margin."""
    return R.volume_up_margin_down(load_model(spark, root))


def scrap_rate_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Ten heat grades charging the most scrap per tonne produced."""
    return R.scrap_rate_by_grade(load_model(spark, root))


def yield_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-pairing metal yield per heat grade."""
    return R.yield_by_grade(load_model(spark, root))


def resource_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Scrap, coke, DRI and lime per tonne produced."""
    return R.resource_ratios(load_model(spark, root))


def monthly_grade_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly summary per price group, also published as temp view ``monthly_grade_summary``."""
    df = R.monthly_grade_summary(load_model(spark, root))
    df.createOrReplaceTempView("monthly_grade_summary")
    return spark.table("monthly_grade_summary")


def profitability_rank(spark: SparkSession, root: str) -> DataFrame:
    """Price groups ranked by profit within each category."""
    return R.profitability_rank(load_model(spark, root))


def top_bottom_performers(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst three price groups per category."""
    return R.top_bottom_performers(load_model(spark, root))


def charge_vs_output(spark: SparkSession, root: str) -> DataFrame:
    """Total output over total charge per grade."""
    return R.charge_vs_output(load_model(spark, root))


def energy_intensive_grades(spark: SparkSession, root: str) -> DataFrame:
    """Fifty grades with the highest mean kWh per tonne."""
    return R.energy_intensive_grades(load_model(spark, root))


def month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month production change per grade."""
    return R.month_over_month(load_model(spark, root))


def grade_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each grade's share of its month's production."""
    return R.grade_mix(load_model(spark, root))


def latest_grade_mix(spark: SparkSession, root: str) -> DataFrame:
    """The first hundred grade-mix rows, newest months first."""
    return R.latest_grade_mix(load_model(spark, root))


def grade_summary_between(spark: SparkSession, root: str) -> DataFrame:
    """Heats and production per grade from 2023-09-01 to 2023-09-10."""
    return R.grade_summary_between(load_model(spark, root))


def segment_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Heats, output and energy per market segment."""
    return R.segment_comparison(load_model(spark, root))


def stable_grades(spark: SparkSession, root: str) -> DataFrame:
    """Grades with the least heat-to-heat production variation."""
    return R.stable_grades(load_model(spark, root))


def composition_energy_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each lab chemistry value moves with energy per tonne."""
    return R.composition_energy_correlation(load_model(spark, root))


def crew_performance(spark: SparkSession, root: str) -> DataFrame:
    """Heats, production, cycle times and energy per tonne per crew and month."""
    return R.crew_performance(load_model(spark, root))


def composition_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit incomplete lab reports and append the findings to ``composition_audit_log``.

    Returns the rows of this run; the catalog table accumulates all runs.
    """
    m = load_model(spark, root)
    audit = R.composition_audit(m.quality_analysis, m.heat_master)
    write_table(audit, "composition_audit_log", mode="append")
    return audit


# -- model loading, keys and export ------------------------------------------


def load_heat_model(spark: SparkSession, root: str, database: str = "heat_model") -> DataFrame:
    """Read the seven tables with their declared schemas and publish them in ``database``.

    Each table is replaced, so a rerun leaves identical contents.  Returns
    ``(table_name, row_count)`` counted from the published tables.
    """
    tables = {n: load_table(spark, table_path(root, n), schema=SCHEMAS[n]) for n in MODEL_TABLES}
    return publish_tables(tables, database)


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL and repeated key values per model table."""
    return integrity.check_primary_keys(load_model(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows without a parent, per model relation."""
    return integrity.check_foreign_keys(load_model(spark, root))


def report_frames(m: HeatModel) -> dict[str, DataFrame]:
    """The twenty numbered reports with default parameters."""
    return {
        "production_by_grade": R.production_by_grade(m),
        "top_produced_grades": R.top_produced_grades(m),
        "energy_by_grade": R.energy_by_grade(m),
        "profit_contribution": R.profit_contribution(m),
        "volume_up_margin_down": R.volume_up_margin_down(m),
        "scrap_rate_by_grade": R.scrap_rate_by_grade(m),
        "yield_by_grade": R.yield_by_grade(m),
        "resource_ratios": R.resource_ratios(m),
        "monthly_grade_summary": R.monthly_grade_summary(m),
        "profitability_rank": R.profitability_rank(m),
        "top_bottom_performers": R.top_bottom_performers(m),
        "composition_audit": R.composition_audit(m.quality_analysis, m.heat_master),
        "charge_vs_output": R.charge_vs_output(m),
        "energy_intensive_grades": R.energy_intensive_grades(m),
        "month_over_month": R.month_over_month(m),
        "grade_mix": R.grade_mix(m),
        "grade_summary_between": R.grade_summary_between(m),
        "latest_grade_mix": R.latest_grade_mix(m),
        "segment_comparison": R.segment_comparison(m),
        "stable_grades": R.stable_grades(m),
    }


def export_reports(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write each report as header-first CSV to ``<out_dir>/<report>``, replacing old output.

    Every folder is read back and its row count compared with the report's;
    returns ``(report_name, row_count)``.  ``out_dir`` defaults to a
    ``reports`` folder on the cluster's shared storage.
    """
    out_dir = out_dir or f"{warehouse_dir(spark)}/reports"
    counts = []
    for name, df in report_frames(load_model(spark, root)).items():
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            expected = kept.count()
            path = f"{out_dir.rstrip('/')}/{name}"
            export_table(kept, path)
            written = read_export(spark, path).count()
        finally:
            kept.unpersist()
        if written != expected:
            raise RuntimeError(f"{name}: wrote {written} rows, expected {expected}")
        counts.append((name, written))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def composition_audit_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Audit the lab-report files under ``root`` incrementally; return the audit table.

    Progress and findings live in ``state_dir`` (default: a folder on the
    cluster's shared storage named after ``root``); a rerun processes only
    files that arrived since and appends nothing when none did.
    """
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    state = (state_dir or shared_dir(spark, f"composition_audit_stream/{key}")).rstrip("/")
    sink = f"{state}/composition_audit_log"
    query = audit.composition_audit_stream(
        spark,
        quality_source=f"{root.rstrip('/')}/quality_analysis*.parquet",
        heats_path=table_path(root, "heat_master"),
        sink=sink,
        checkpoint=f"{state}/checkpoint",
    )
    query.awaitTermination()
    return audit.publish_audit_log(spark, sink)


# -- wide heat log: profiling -------------------------------------------------


def schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the wide heat log with type and numeric flag."""
    return P.schema_report(load_heat_log(spark, root))


def all_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """Heat-log columns without any value."""
    return P.all_null_columns(load_heat_log(spark, root))


def blank_columns(spark: SparkSession, root: str) -> DataFrame:
    """Heat-log columns entirely NULL or entirely blank text."""
    return P.blank_columns(load_heat_log(spark, root))


def distinct_grade_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw grade texts and their counts."""
    return P.distinct_values(load_heat_log(spark, root), "grade")


def rows_with_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Heat-log rows with a missing value."""
    return P.rows_with_nulls(load_heat_log(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL count per heat-log column."""
    return P.null_counts(load_heat_log(spark, root))


def duplicate_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Heat-log lines repeating an earlier line."""
    return P.duplicate_row_count(load_heat_log(spark, root))


def zscore_outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Three-sigma outliers per heat-log measurement."""
    return P.zscore_outlier_counts(load_heat_log(spark, root))


def all_zero_columns(spark: SparkSession, root: str) -> DataFrame:
    """Numeric heat-log columns that are always 0."""
    return P.all_zero_columns(load_heat_log(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r between the main furnace measurements."""
    return P.correlation_matrix(load_heat_log(spark, root))


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Numeric heat-log columns ranked by correlation with production."""
    return P.target_correlation(load_heat_log(spark, root))


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics per heat-log column, written as catalog table ``column_summary``."""
    write_table(P.column_summary(load_heat_log(spark, root)), "column_summary")
    return spark.table("column_summary")


# -- wide heat log: cleaning and features ------------------------------------


def _log(spark: SparkSession, root: str) -> DataFrame:
    return load_heat_log(spark, root)


def fill_blanks(spark: SparkSession, root: str) -> DataFrame:
    """Zero for missing or blank sparse entries."""
    return C.fill_blanks(_log(spark, root)).select("srno", *C.SPARSE_COLUMNS)


def drop_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """The heat log without its all-NULL columns."""
    return C.drop_null_columns(_log(spark, root))


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """The heat log without the unused refractory and flux columns."""
    return C.drop_columns(_log(spark, root))


def cast_heat_no(spark: SparkSession, root: str) -> DataFrame:
    """Integer heat numbers."""
    return C.cast_heat_no(_log(spark, root)).select("srno", "heat_no")


def uppercase_columns(spark: SparkSession, root: str) -> DataFrame:
    """Upper-cased grade and shift-lead texts."""
    return C.uppercase_columns(_log(spark, root)).select("srno", "grade", "shift_incharge")


def normalize_grade(spark: SparkSession, root: str) -> DataFrame:
    """Canonical grade codes."""
    return C.normalize_grade(_log(spark, root)).select("srno", "grade")


def fill_unknown_grade(spark: SparkSession, root: str) -> DataFrame:
    """Canonical grade codes with Unknown for unreadable ones."""
    return C.fill_constant(C.normalize_grade(_log(spark, root))).select("srno", "grade")


def forward_fill_times(spark: SparkSession, root: str) -> DataFrame:
    """Lab-report and previous-tap times carried down in line order."""
    log = _log(spark, root).select("srno", "lab_rep_time", "prev_tap_time")
    return forward_fill(log, ["lab_rep_time", "prev_tap_time"], order_by="srno")


def impute_mean_production(spark: SparkSession, root: str) -> DataFrame:
    """Missing production filled with the mean."""
    return C.impute_mean(_log(spark, root).select("srno", "production_mt"), "production_mt")


def winsorize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every measurement capped at its 5% rank positions."""
    log = _log(spark, root)
    cols = C.measurement_columns(log)
    return C.winsorize(log.select("srno", *cols), cols, 0.05)


def winsorize_flagged(spark: SparkSession, root: str) -> DataFrame:
    """Second capping pass at 10% on columns with remaining outliers."""
    log = _log(spark, root)
    cols = C.measurement_columns(log)
    return C.winsorize_twice(log.select("srno", *cols), cols, 0.05, 3.0, 0.10)


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Sorted integer codes of section, shift lead and section in-charge."""
    return C.label_encode(_log(spark, root).select("srno", *C.LABEL_COLUMNS))


def down_time(spark: SparkSession, root: str) -> DataFrame:
    """Furnace down time per line."""
    return Fe.down_time(_log(spark, root)).select("srno", "down_time")


def arcing_time(spark: SparkSession, root: str) -> DataFrame:
    """Down and arcing time per line."""
    return Fe.arcing_time(_log(spark, root)).select("srno", "down_time", "arcing_time")


def oxygen_required(spark: SparkSession, root: str) -> DataFrame:
    """Oxygen requirement per line."""
    return Fe.oxygen_required(_log(spark, root)).select("srno", "o2req")


def furnace_power(spark: SparkSession, root: str) -> DataFrame:
    """Sign-corrected power rate and melting power per line."""
    return Fe.furnace_power(_log(spark, root)).select("srno", "kwh_per_min", "power")


def lime_balance(spark: SparkSession, root: str) -> DataFrame:
    """Unaccounted lime per line."""
    return Fe.lime_balance(_log(spark, root)).select("srno", "lime2")


def pig_iron_balance(spark: SparkSession, root: str) -> DataFrame:
    """Pig iron left by the other charge parts, per line."""
    return Fe.pig_iron_balance(_log(spark, root)).select("srno", "pigiron")


def charge_fractions(spark: SparkSession, root: str) -> DataFrame:
    """DRI and scrap shares of the charge per line."""
    return Fe.charge_fractions(_log(spark, root)).select("srno", "dri_fraction", "scrap_fraction")


def metal_yield(spark: SparkSession, root: str) -> DataFrame:
    """Liquid metal per tonne charged, per line."""
    return Fe.metal_yield(_log(spark, root)).select("srno", "metal_yield")


def time_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Melting-to-turnaround ratio and down-time share per line."""
    return Fe.time_ratios(_log(spark, root)).select("srno", "melt_to_turnaround_ratio", "down_time_fraction")


def standard_scale_lm_wt(spark: SparkSession, root: str) -> DataFrame:
    """Liquid metal weight as a population z-score."""
    return Fe.standard_scale(_log(spark, root).select("srno", "lm_wt"), "lm_wt").select("srno", "lm_wt_std")


def yeo_johnson_transform(spark: SparkSession, root: str) -> DataFrame:
    """Fitted and standardised Yeo-Johnson transforms of production and energy."""
    log = _log(spark, root).select("srno", "production_mt", "energy")
    out, lambdas = Fe.yeo_johnson(log, ["production_mt", "energy"])
    return out.select(
        "srno",
        "production_mt_pt",
        "energy_pt",
        F.lit(lambdas.get("production_mt")).cast("double").alias("lambda_production"),
        F.lit(lambdas.get("energy")).cast("double").alias("lambda_energy"),
    )


def clean_heat_log(spark: SparkSession, root: str) -> DataFrame:
    """The whole cleaning job, written as catalog table ``clean_heat_log``."""
    held: list[DataFrame] = []
    try:
        write_table(preprocess_heats(_log(spark, root), held=held), "clean_heat_log")
    finally:
        for df in held:
            df.unpersist()
    return spark.table("clean_heat_log")


def split_heat_log(spark: SparkSession, root: str) -> DataFrame:
    """Heats of the wide log, written with their charge, energy and cycle times to tables of the database ``furnace_log``."""
    return log_split.split_heat_log(_log(spark, root), _grade_list(spark, root))


#: What is known of a heat before its output is weighed.
PRODUCTION_INPUTS = (
    "total_charge", "scrap_qty_mt", "tot_dri_qty", "hot_metal", "remet", "shrad", "tot_lime_qty",
    "tt_time", "melt_time", "ta_time", "energy", "kwh_per_min",
)


def expected_production(spark: SparkSession, root: str) -> DataFrame:
    """What each line of the wide log should have produced, from models that saw neither it nor its copies."""
    log = _log(spark, root).where("production_mt > 0")
    found = with_expected(log, "production_mt", PRODUCTION_INPUTS, [c for c in log.columns if c != "srno"], "expected_mt")
    return found.select("srno", "production_mt", "expected_mt", (F.col("expected_mt") - F.col("production_mt")).alias("shortfall_mt"))


def grade_capability(spark: SparkSession, root: str) -> DataFrame:
    """Cp and Cpk of the lab chemistry of each grade."""
    return capability.grade_capability(load_model(spark, root), load_table(spark, table_path(root, "grade_chemistry")))


def furnace_time_per_ton(spark: SparkSession, root: str) -> DataFrame:
    """Grades that need more furnace time per tonne than all together."""
    return capability.furnace_time_per_ton(load_model(spark, root))


def profit_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Monthly profit changes by grade, from volume and from the grade mix."""
    return breakdowns.profit_bridge(load_model(spark, root))


def shift_lead_delays(spark: SparkSession, root: str) -> DataFrame:
    """Production and delay minutes per shift lead."""
    return breakdowns.shift_lead_delays(_log(spark, root))


# -- chart data ---------------------------------------------------------------


def _heats(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, table_path(root, "heat_master"))


def _grade_list(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, table_path(root, "grade_master"))


def enrich_heats(spark: SparkSession, root: str) -> DataFrame:
    """Heats with grade-list attributes joined by grade name."""
    return V.enrich_heats(_heats(spark, root), _grade_list(spark, root))


def top_grades_by_count(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen grades with the most heats."""
    return V.top_value_counts(_heats(spark, root), "grade", 15)


def top_sections_by_count(spark: SparkSession, root: str) -> DataFrame:
    """The ten sections with the most heats."""
    return V.top_sections_by_count(_heats(spark, root), _grade_list(spark, root), 10)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Heats per nozzle-opening and section in-charge code."""
    return V.category_counts(_heats(spark, root))


def hot_cold_share(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of hot and cold charged heats."""
    return V.category_share(_heats(spark, root), "hot_cold")


def value_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-bin histograms of production and poured-back metal."""
    return V.histogram(_heats(spark, root))


def production_density(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of heat production."""
    return V.density_curve(_heats(spark, root), "production_mt", grid=200, cut=0.0)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of production overall, by charge type and by section in-charge."""
    return V.box_stats(_heats(spark, root))


def violin_stats(spark: SparkSession, root: str) -> DataFrame:
    """Density and quartiles of liquid metal weight, overall and for the top grades."""
    return V.violin_stats(_heats(spark, root))


def mean_production_by_section_ic(spark: SparkSession, root: str) -> DataFrame:
    """Mean production per section in-charge code."""
    return V.group_mean(_heats(spark, root), "section_ic")


def top_sections_by_mean_production(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen sections with the highest mean production."""
    return V.top_section_means(_heats(spark, root), _grade_list(spark, root), k=15)


def production_mean_ci_by_sen_open(spark: SparkSession, root: str) -> DataFrame:
    """Mean production per nozzle-opening code with a bootstrap interval."""
    return V.group_mean_ci(_heats(spark, root), "sen_open", "production_mt", n_boot=1000, seed=0)


def grade_hot_cold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Heats per grade and charge type."""
    return V.pair_counts(_heats(spark, root), "grade", "hot_cold")


def grade_section_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled heats by grade and section, long form."""
    return V.crosstab_long(V.with_section(_heats(spark, root), _grade_list(spark, root)), "grade", "section")


def top_grades_by_production(spark: SparkSession, root: str) -> DataFrame:
    """The twenty grades with the largest production."""
    return V.top_group_totals(_heats(spark, root), "grade", "production_mt", 20)


def top_grades_with_others(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest grades plus all others together."""
    return V.top_with_others(_heats(spark, root), "grade", "production_mt", 10)


def top_grades_share(spark: SparkSession, root: str) -> DataFrame:
    """Shares of the eight largest grades within their total."""
    return V.top_share(_heats(spark, root), "grade", "production_mt", 8)


def filter_top_grades(spark: SparkSession, root: str) -> DataFrame:
    """All heats of the ten largest grades."""
    return V.filter_top_groups(_heats(spark, root), "grade", "production_mt", 10)


def production_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean production per tapping time."""
    return V.production_trend(_heats(spark, root))


def production_trend_band(spark: SparkSession, root: str) -> DataFrame:
    """Mean production per tapping time with the 95% bootstrap band around it."""
    return mean_bands(_heats(spark, root), "heat_ts", "production_mt").withColumnRenamed("mean", "avg_production_mt")


def scatter_points(spark: SparkSession, root: str) -> DataFrame:
    """Production against liquid metal weight and poured-back metal."""
    return V.scatter_points(_heats(spark, root))


def pairwise_points(spark: SparkSession, root: str) -> DataFrame:
    """Pair-plot points among four heat measures."""
    return V.pairwise_points(_heats(spark, root))


def positive_points(spark: SparkSession, root: str) -> DataFrame:
    """Heats with positive liquid metal weight and production."""
    return V.positive_points(_heats(spark, root))


def facet_points(spark: SparkSession, root: str) -> DataFrame:
    """Liquid metal weight against production by charge type and grade."""
    return V.facet_points(_heats(spark, root))


def top_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Heats of the fifteen commonest grades by the ten commonest sections."""
    return V.top_crosstab(_heats(spark, root), _grade_list(spark, root))
