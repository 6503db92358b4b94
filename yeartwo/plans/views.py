"""Joined views used by the reports, the model and the exports.

Join keys are matched exactly, without normalization. Term rows are aggregated before joining, and joins on
``student_id`` run consecutively to reuse the same partitioning. Warehouse tables are already bucketed on that
key, so the views need no shuffle when reading from the warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import count, expr

from yeartwo.functions.calendar import term_key
from yeartwo.operators.facets import facet_filter
from yeartwo.operators.joins import join_dimension
from yeartwo.operators.sizing import broadcast_if_small
from yeartwo.sources.schemas import (
    DIM_STUDENT,
    GIVEN_SCORE,
    OUTCOME,
    PROTECTED_ATTRIBUTES,
    TERM_ENROLLMENT,
)
from yeartwo.sources.tables import Tables

FIRST_YEAR_MEASURES = {
    "mean_term_gpa": "avg(term_gpa)",
    "total_credits_earned": "sum(credits_earned)",
    "mean_lms": "avg(lms_logins_per_week)",
    "total_advising": "sum(advising_meetings)",
    "ever_on_campus": "max(on_campus_housing)",
}
_PROGRAM = ["program_code", "program_name", "college"]

STUDENT_VIEW_COLUMNS = [
    "student_id",
    "cohort_year",
    *PROTECTED_ATTRIBUTES,
    "hs_gpa",
    "sat_total",
    *_PROGRAM,
    "institutional_aid",
    "federal_aid",
    "unmet_need",
    "distance_from_home_mi",
    *FIRST_YEAR_MEASURES,
    OUTCOME,
    GIVEN_SCORE,
]


def first_year_aggregations() -> list[Column]:
    return [
        expr(agg_expr).alias(name) for name, agg_expr in FIRST_YEAR_MEASURES.items()
    ]


def roll_up_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy("student_id").agg(*first_year_aggregations())


def distinct_terms(terms: DataFrame) -> DataFrame:
    return (
        terms.select("term_year", "term_season", "term_seq")
        .distinct()
        .select(term_key().alias("term_key"), "*")
    )


def students_with_outcomes(tables: Tables) -> DataFrame:
    """Inner join students to outcomes, keeping ``cohort_year`` from the students table even if the two differ."""
    return tables.students.join(tables.outcomes.drop("cohort_year"), "student_id")


def with_program(students: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add ``program_name`` and ``college``, broadcasting programs if small to avoid shuffling on a skewed key."""
    return students.join(broadcast_if_small(tables.programs), "program_code", how)


def enrolled_students(tables: Tables) -> DataFrame:
    """Return students with at least one term row, joined to their first-year measures."""
    return tables.students.join(roll_up_terms(tables.terms), "student_id")


def join_terms_with_students(students: DataFrame, tables: Tables) -> DataFrame:
    """Join term rows to students. Bucketed tables have no hot keys, so only unbucketed inputs are salted."""
    if tables.is_bucketed(TERM_ENROLLMENT):
        return tables.terms.join(students, "student_id")
    return join_dimension(tables.terms, students, "student_id")


def first_year_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all term rows into five measures per student, ignoring nulls and without credit weighting."""
    return roll_up_terms(Tables(spark, folder).terms)


def modeling_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training table with each enrolled student's attributes, first-year measures and label.

    The source-provided probability is excluded to avoid target leakage, since the label was sampled from it.
    """
    tables = Tables(spark, folder)
    return enrolled_students(tables).join(
        tables.outcomes.select("student_id", OUTCOME), "student_id"
    )


def cohort_view(spark: SparkSession, folder: str) -> DataFrame:
    """Build the base view for cohort reports by inner joining outcomes, students and programs."""
    tables = Tables(spark, folder)
    joined = with_program(students_with_outcomes(tables), tables)
    return joined.select(
        *DIM_STUDENT.columns, "program_name", "college", GIVEN_SCORE, OUTCOME
    )


def student_view(
    spark: SparkSession,
    folder: str,
    cohorts: Sequence[int] = (),
    colleges: Sequence[str] = (),
) -> DataFrame:
    """Return one denormalized row per student with a matching program, an outcome and at least one term row.

    An empty ``cohorts`` or ``colleges`` disables that filter.
    """
    tables = Tables(spark, folder)
    enrolled = students_with_outcomes(tables).join(
        roll_up_terms(tables.terms), "student_id"
    )
    view = with_program(enrolled, tables).select(*STUDENT_VIEW_COLUMNS)
    return facet_filter(view, {"cohort_year": cohorts, "college": colleges})


def term_view(spark: SparkSession, folder: str) -> DataFrame:
    """Join each term row to the student's demographics, program and outcome."""
    attributes = ["cohort_year", *PROTECTED_ATTRIBUTES, *_PROGRAM, OUTCOME]
    students = cohort_view(spark, folder).select("student_id", *attributes)
    return join_terms_with_students(students, Tables(spark, folder))


def student_term_view(spark: SparkSession, folder: str) -> DataFrame:
    """Join each term row to the student's full-year measures to support drill-down from student to term."""
    joined = join_terms_with_students(
        student_view(spark, folder), Tables(spark, folder)
    )
    return joined.select(
        *STUDENT_VIEW_COLUMNS, *TERM_ENROLLMENT.without("student_id").columns
    )


def term_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table's distinct terms. ``key_conflict`` flags duplicate keys that would block a load."""
    is_duplicate_key = count("*").over(Window.partitionBy("term_key")) > 1
    return distinct_terms(Tables(spark, folder).terms).withColumn(
        "key_conflict", is_duplicate_key
    )
