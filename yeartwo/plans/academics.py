"""Reports on first-term GPA and learning management system (LMS) engagement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count

from yeartwo.functions.numeric import correlation, round_half_away
from yeartwo.operators.distributions import (
    describe,
    approx_cut_points,
    with_approx_ntile,
)
from yeartwo.operators.joins import join_dimension
from yeartwo.operators.ordering import with_ntile
from yeartwo.operators.rates import percent_by
from yeartwo.plans.views import first_year_rollup
from yeartwo.sources.schemas import OUTCOME
from yeartwo.sources.tables import Tables


def _first_term_grades(terms: DataFrame, student_dim: DataFrame) -> DataFrame:
    """Join first-term GPAs to a student-level table.

    Filter ``terms`` beforehand: the salted join blocks predicate pushdown to the scan.
    """
    grades_df = terms.filter(col("term_seq") == 1).select("student_id", "term_gpa")
    return join_dimension(grades_df, student_dim, "student_id")


def first_term_gpa_by_pell(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, exact median and sample standard deviation of first-term GPA by Pell eligibility."""
    tables = Tables(spark, folder)
    return describe(
        _first_term_grades(tables.terms, tables.students), "term_gpa", ["pell_eligible"]
    ).select(
        "pell_eligible",
        round_half_away(col("mean"), 3).alias("avg_term_gpa"),
        round_half_away(col("median"), 3).alias("median_term_gpa"),
        round_half_away(col("stddev"), 3).alias("stddev_term_gpa"),
    )


def approx_gpa_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate first-term GPA quartiles by cohort and Pell status using mergeable sketches."""
    tables = Tables(spark, folder)
    cut_points = col("cuts")
    return (
        _first_term_grades(
            tables.terms.filter(col("term_gpa").isNotNull()), tables.students
        )
        .groupBy("cohort_year", "pell_eligible")
        .agg(count("*").alias("n"), approx_cut_points("term_gpa", 4).alias("cuts"))
        .withColumns(
            {
                "gpa_q1": cut_points[0],
                "gpa_median": cut_points[1],
                "gpa_q3": cut_points[2],
            }
        )
        .drop("cuts")
    )


def gpa_retention_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the Pearson correlation between first-term GPA and retention."""
    tables = Tables(spark, folder)
    return _first_term_grades(tables.terms, tables.outcomes).select(
        count("term_gpa").alias("n"),
        correlation(col("term_gpa"), col(OUTCOME)).alias("correlation"),
    )


def lms_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each student to an exact, equal-sized quartile of mean weekly logins.

    Ties are broken by student ID, so equal means may fall in different quartiles. Null means sort last.
    """
    means_df = first_year_rollup(spark, folder).select("student_id", "mean_lms")
    return with_ntile(
        means_df, [asc_nulls_last("mean_lms"), "student_id"], 4, "lms_quartile"
    )


def approx_lms_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign engagement quartiles from approximate cut points, without sorting. Equal means share a quartile."""
    means_df = first_year_rollup(spark, folder).select("student_id", "mean_lms")
    return with_approx_ntile(means_df, "mean_lms", 4, "lms_quartile")


def retention_by_lms_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention by engagement quartile. Quartiles are computed over all students, with or without an outcome."""
    quartile_outcomes_df = lms_quartiles(spark, folder).join(
        Tables(spark, folder).outcomes, "student_id"
    )
    return percent_by(quartile_outcomes_df, ["lms_quartile"]).orderBy("lms_quartile")
