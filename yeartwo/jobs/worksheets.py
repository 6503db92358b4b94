"""The four BI worksheets, pre-aggregated for every combination of their shared cohort and college filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, when

from yeartwo.functions.arrays import explode_records
from yeartwo.functions.bands import fixed_width_bin
from yeartwo.jobs.export import STUDENT_VIEW, export_student_view
from yeartwo.operators.facets import facet_filter
from yeartwo.plans.sentiment import SENTIMENT_BIN_WIDTH
from yeartwo.sources.results import Results, StageResult
from yeartwo.sources.schemas import OUTCOME, TableSpec

# Worksheet name -> row label columns.
WORKSHEETS = {
    "trend": ("cohort_year", "college"),
    "triage": ("risk_band", None),
    "equity": ("first_generation", "pell_eligible"),
    "voice": ("bin_index", None),
}

_EXPORTED_VIEW = StageResult(
    TableSpec(
        STUDENT_VIEW,
        {
            "cohort_year": "int",
            **dict.fromkeys(
                ["college", "first_generation", "pell_eligible", "risk_band"], "string"
            ),
            "mean_sentiment": "double",
            OUTCOME: "int",
        },
        optional=("risk_band", "mean_sentiment"),
    ),
    stage="export",
)


def build_worksheets(
    students: DataFrame, cohorts: Sequence[int] = (), colleges: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the student view into ``n`` and ``retention_rate`` per filter combination, worksheet and label pair.

    A filter combination is one ``filter_cohort`` and one ``filter_college``, where null means all. A null label is
    an ordinary grouping value. In the equity sheet, ``gap`` is the retention rate minus that of students who are
    neither first-generation nor Pell-eligible, under the same filters. ``cohorts`` and ``colleges`` filter all sheets.

    Students are pre-aggregated by label combination, so only the aggregated rows are exploded.
    """
    counts_df = (
        facet_filter(
            _EXPORTED_VIEW.spec.conform(students),
            {"cohort_year": cohorts, "college": colleges},
        )
        .withColumn(
            "bin_index", fixed_width_bin(col("mean_sentiment"), SENTIMENT_BIN_WIDTH)
        )
        .groupBy(
            *[label for labels in WORKSHEETS.values() for label in labels if label]
        )
        .agg(count("*").alias("n"), F.sum(OUTCOME).alias("returned"))
    )
    worksheet_labels = explode_records(
        {
            "worksheet": name,
            "label_1": col(label_1).cast("string"),
            "label_2": label_2 and col(label_2),
        }
        for name, (label_1, label_2) in WORKSHEETS.items()
    )
    filter_cols = ["filter_cohort", "filter_college"]
    is_baseline = expr("worksheet = 'equity' AND label_1 = 'No' AND label_2 = 'No'")
    baseline = F.max(when(is_baseline, col("retention_rate"))).over(
        Window.partitionBy(*filter_cols, "worksheet")
    )
    return (
        counts_df.withColumn("filter_cohort", explode(array("cohort_year", lit(None))))
        .withColumn("filter_college", explode(array("college", lit(None))))
        .select(*filter_cols, worksheet_labels, "n", "returned")
        .groupBy(*filter_cols, "worksheet", "label_1", "label_2")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("returned") / F.sum("n")).alias("retention_rate"),
        )
        .withColumn("gap", col("retention_rate") - baseline)
    )


def worksheets_from_export(
    spark: SparkSession,
    export_folder: str,
    cohorts: Sequence[int] = (),
    colleges: Sequence[str] = (),
) -> DataFrame:
    """Build the worksheets from the student view that the export stage wrote to ``export_folder``."""
    return build_worksheets(
        Results(spark, export_folder).read(_EXPORTED_VIEW), cohorts, colleges
    )


def bi_worksheets(
    spark: SparkSession,
    folder: str,
    cohorts: Sequence[int] = (),
    colleges: Sequence[str] = (),
) -> DataFrame:
    """Export the student view for ``folder`` and build the worksheets from the exported file."""
    return build_worksheets(export_student_view(spark, folder), cohorts, colleges)
