"""Course evaluation reports: respondent counts, ratings and keyword mentions.

Evaluations can be heavily skewed toward one student_id, so they are aggregated per student before any join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    try_divide,
)

from yeartwo.functions.numeric import round_half_away
from yeartwo.functions.text import mentions
from yeartwo.operators.distributions import describe
from yeartwo.operators.ordering import rank_report
from yeartwo.plans.retention import EQUITY_FLAGS
from yeartwo.sources.tables import Tables

MONEY_KEYWORDS = ("tuition", "textbook", "fees", "loan", "rent", "money")

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def _ratings_per_student(tables: Tables) -> DataFrame:
    totals = tables.evaluations.groupBy("student_id").agg(
        count("*").alias("n"), F.sum("rating").alias("points")
    )
    return totals.join(tables.students, "student_id")


def _average_rating() -> Column:
    return round_half_away(F.sum("points") / F.sum("n"), 2).alias("avg_rating")


def rating_by_program(spark: SparkSession, folder: str) -> DataFrame:
    """Rank programs by the mean rating their students give across all courses."""
    tables = Tables(spark, folder)
    ratings = (
        _ratings_per_student(tables)
        .groupBy("program_code")
        .agg(F.sum("n").alias("n_evals"), _average_rating())
        .join(tables.programs, "program_code")
        .select("program_code", "program_name", "n_evals", "avg_rating")
    )
    return rank_report(ratings, [desc("avg_rating"), "program_code"])


def response_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return respondent count, evaluation count and mean rating by first-generation and Pell status."""
    return (
        _ratings_per_student(Tables(spark, folder))
        .groupBy(*EQUITY_FLAGS)
        .agg(
            count("*").alias("students"),
            F.sum("n").alias("evaluations"),
            _average_rating(),
        )
        .orderBy(*map(asc_nulls_last, EQUITY_FLAGS))
    )


def approx_respondents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct respondents per course and year, plus an all-years rollup with a null year.

    The rollup merges the yearly HyperLogLog sketches, so the evaluations are scanned only once.
    """
    yearly_sketches = (
        Tables(spark, folder)
        .evaluations.groupBy("course_code", "term_year")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("student_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        yearly_sketches.withColumn("term_year", explode(array("term_year", lit(None))))
        .groupBy("course_code", "term_year")
        .agg(
            F.sum("n").alias("evaluations"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("respondents"),
        )
    )


def comment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with the evaluation count, mean rating, and median and maximum comment length."""
    lengths = Tables(spark, folder).evaluations.select(
        length("comment").alias("length"), "rating"
    )
    return describe(lengths, "length", sums={"points": "rating"}).select(
        col("n").alias("n_evals"),
        try_divide("points", "n").alias("mean_rating"),
        col("median").alias("median_length"),
        col("max").alias("max_length"),
    )


def financial_stress_pilot(
    spark: SparkSession, folder: str, keywords: Sequence[str] = MONEY_KEYWORDS
) -> DataFrame:
    """Return aid counselling candidates: first-generation, Pell-eligible students whose comments match ``keywords``."""
    tables = Tables(spark, folder)
    eligible = tables.students.filter(
        "first_generation = 'Yes' AND pell_eligible = 'Yes'"
    )
    return (
        tables.evaluations.groupBy("student_id")
        .agg(
            count("*").alias("n_evals"),
            count_if(mentions("comment", keywords)).alias("money_comments"),
        )
        .filter(col("money_comments") > 0)
        .join(eligible, "student_id")
        .select("student_id", "cohort_year", "unmet_need", "n_evals", "money_comments")
    )
