"""Second-year retention reports by cohort, program and student background.

Values are not normalized before grouping, so ``Yes`` and ``yes`` differ and data quality issues stay visible.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc, lit

from yeartwo.functions.bands import band_left_closed
from yeartwo.functions.numeric import indicator, percent
from yeartwo.operators.facets import (
    filter_latest,
    unpivot_attributes,
    distinct_values,
    facet_filter,
)
from yeartwo.operators.ordering import rank_report, with_band_order
from yeartwo.operators.rates import percent_by, rate_by, with_gap
from yeartwo.plans.views import cohort_view, student_view, students_with_outcomes
from yeartwo.sources.schemas import OUTCOME
from yeartwo.sources.tables import Tables

EQUITY_FLAGS = ["first_generation", "pell_eligible"]

# Bands of annual unmet financial need. Each cut point is the inclusive lower bound of the next band.
NEED_BANDS = ("0-5k", "5-15k", "15-25k", "25k+")
NEED_CUTS = (5000, 15000, 25000)


def retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, retained count and retention rate of each cohort, using only the outcomes table."""
    return (
        Tables(spark, folder)
        .outcomes.groupBy("cohort_year")
        .agg(
            count("*").alias("cohort_n"),
            F.sum(OUTCOME).alias("retained_n"),
            percent(avg(OUTCOME)).alias("retention_rate_pct"),
        )
        .orderBy("cohort_year")
    )


def retention_by_program(spark: SparkSession, folder: str) -> DataFrame:
    """Rank programs by descending retention rate, merging codes with the same college and program name."""
    rates = percent_by(
        cohort_view(spark, folder), ["college", "program_name"], count_as="cohort_n"
    )
    return rank_report(rates, [desc("retention_rate_pct"), "college", "program_name"])


def retention_by_first_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retention rate by first-generation status."""
    students = students_with_outcomes(Tables(spark, folder))
    return percent_by(students, ["first_generation"], count_as="cohort_n").orderBy(
        asc_nulls_last("first_generation")
    )


def retention_by_unmet_need(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retention rate by unmet need band. A null ``unmet_need`` falls in the highest band."""
    band = band_left_closed(col("unmet_need"), NEED_CUTS, NEED_BANDS).alias(
        "unmet_need_band"
    )
    rates = percent_by(students_with_outcomes(Tables(spark, folder)), [band])
    return with_band_order(rates, "unmet_need_band", NEED_BANDS)


def latest_cohort_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the year, size and retention rate of the latest cohort that has outcomes."""
    return filter_latest(Tables(spark, folder).outcomes, "cohort_year").select(
        F.max("cohort_year").alias("cohort_year"),
        count("*").alias("cohort_n"),
        percent(avg(OUTCOME)).alias("retention_pct"),
    )


def latest_cohort_equity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest cohort's retention rate for each combination of first-generation and Pell status."""
    tables = Tables(spark, folder)
    latest = (
        filter_latest(tables.outcomes, "cohort_year")
        .drop("cohort_year")
        .join(tables.students, "student_id")
    )
    return percent_by(latest, EQUITY_FLAGS, percent_as="retention_pct")


def cohort_college_trend(
    spark: SparkSession,
    folder: str,
    cohorts: Sequence[int] = (),
    colleges: Sequence[str] = (),
) -> DataFrame:
    """Return the retention rate by cohort and college for the students in ``student_view``."""
    return rate_by(
        student_view(spark, folder, cohorts, colleges), ["cohort_year", "college"]
    )


def equity_gaps(
    spark: SparkSession,
    folder: str,
    cohorts: Sequence[int] = (),
    colleges: Sequence[str] = (),
) -> DataFrame:
    """Return the retention gap between each first-generation/Pell group and students with neither status."""
    is_baseline = (col("first_generation") == "No") & (col("pell_eligible") == "No")
    return with_gap(
        rate_by(student_view(spark, folder, cohorts, colleges), EQUITY_FLAGS),
        is_baseline,
    )


def cohort_overview(
    spark: SparkSession, folder: str, cohorts: Sequence[int] = ()
) -> DataFrame:
    """Build the leadership overview in a single scan: a total row and five breakdowns of the same metrics.

    An empty ``cohorts`` selects all cohorts. The total row is returned even if no students match.
    """
    breakdowns = ["all", "cohort_year", "college", *EQUITY_FLAGS, "gender"]
    flags = {
        "pell_share": indicator(col("pell_eligible") == "Yes"),
        "first_generation_share": indicator(col("first_generation") == "Yes"),
    }
    students = facet_filter(cohort_view(spark, folder), {"cohort_year": cohorts})
    total_placeholder = spark.sql("SELECT 'all' AS attribute, 'all' AS group_value")
    return (
        unpivot_attributes(
            students.withColumns(flags | {"all": lit("all")}),
            breakdowns,
            [OUTCOME, *flags],
        )
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(col("attribute").alias("breakdown"), "group_value")
        .agg(
            count(OUTCOME).alias("n"),
            avg(OUTCOME).alias("retention_rate"),
            *[avg(flag).alias(flag) for flag in flags],
        )
    )


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct cohorts and colleges available as report filters, ordered within each facet."""
    return distinct_values(cohort_view(spark, folder), ["cohort_year", "college"])
