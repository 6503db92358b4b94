"""The eight standard reports, run against a stored warehouse."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from yeartwo.errors import YearTwoError
from yeartwo.jobs.load import REQUIRED_INPUTS, build_star, extract_inputs, store_star
from yeartwo.operators.joins import union_all
from yeartwo.plans import academics, feedback, retention
from yeartwo.session import new_run_folder, run_concurrently
from yeartwo.sources.tables import Tables
from yeartwo.sources.warehouse import Warehouse

# Report name -> (report builder, key columns).
STANDARD_REPORTS = {
    "retention_by_cohort": (retention.retention_by_cohort, ["cohort_year"]),
    "retention_by_program": (
        retention.retention_by_program,
        ["college", "program_name"],
    ),
    "retention_by_first_generation": (
        retention.retention_by_first_generation,
        ["first_generation"],
    ),
    "first_term_gpa_by_pell": (academics.first_term_gpa_by_pell, ["pell_eligible"]),
    "retention_by_lms_quartile": (
        academics.retention_by_lms_quartile,
        ["lms_quartile"],
    ),
    "rating_by_program": (feedback.rating_by_program, ["program_code"]),
    "response_by_segment": (
        feedback.response_by_segment,
        ["first_generation", "pell_eligible"],
    ),
    "retention_by_unmet_need": (retention.retention_by_unmet_need, ["unmet_need_band"]),
}


def run_reports(
    spark: SparkSession, warehouse: str, names: Sequence[str] = ()
) -> DataFrame:
    """Run the named reports (all eight by default) and union them in long format, one row per measure value.

    Also registers the warehouse tables as views for ad hoc SQL queries.
    """
    unknown_names = [name for name in names if name not in STANDARD_REPORTS]
    if unknown_names:
        raise YearTwoError(
            f"No such report: {', '.join(unknown_names)}. Choose from {', '.join(STANDARD_REPORTS)}."
        )
    Warehouse(spark, warehouse).register_views()
    tasks = [
        partial(_unpivot_report, spark, warehouse, name)
        for name in names or STANDARD_REPORTS
    ]
    return union_all(run_concurrently(spark, tasks))


def _unpivot_report(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    build_report, key_cols = STANDARD_REPORTS[name]
    report_df = build_report(spark, warehouse)
    measures = [
        f.name
        for f in report_df.schema
        if isinstance(f.dataType, NumericType) and f.name not in key_cols
    ]
    label_1, label_2, *_ = [*map(col, key_cols), lit(None)]
    return report_df.select(
        lit(name).alias("report"),
        label_1.cast("string").alias("label_1"),
        label_2.cast("string").alias("label_2"),
        *[col(measure).cast("double").alias(measure) for measure in measures],
    ).unpivot(["report", "label_1", "label_2"], measures, "measure", "measure_value")


def run_warehouse_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extracts in ``folder`` as is into a new warehouse and run all eight reports on it."""
    Tables(spark, folder).require(*REQUIRED_INPUTS)
    warehouse = new_run_folder(spark, "reports")
    with Warehouse(spark, warehouse).new_load() as staged:
        store_star(build_star(spark, extract_inputs(spark, folder)), staged)
    return run_reports(spark, warehouse)
