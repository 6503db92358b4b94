"""Data quality checks for the input tables. They report violations without modifying the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from yeartwo.functions.arrays import explode_records
from yeartwo.functions.calendar import term_key
from yeartwo.operators import quality
from yeartwo.operators.joins import union_all
from yeartwo.sources.schemas import (
    COURSE_EVALUATIONS,
    PROGRAMS,
    RETENTION_OUTCOMES,
    STUDENT_UPDATES,
    STUDENTS,
    TERM_ENROLLMENT,
)
from yeartwo.sources.tables import Tables

# Key constraints as (table, unique column, non-nullable columns).
KEY_CHECKS = (
    (STUDENTS, "student_id", STUDENTS.not_null),
    (PROGRAMS, "program_code", PROGRAMS.not_null),
    (TERM_ENROLLMENT, None, TERM_ENROLLMENT.not_null),
    (RETENTION_OUTCOMES, "student_id", RETENTION_OUTCOMES.not_null),
    (
        COURSE_EVALUATIONS,
        "evaluation_id",
        [c for c in COURSE_EVALUATIONS.not_null if c != "evaluation_id"],
    ),
    (STUDENT_UPDATES, "student_id", STUDENTS.not_null),
)

# Foreign keys as (child table, parent table); the child references the parent's key.
RELATIONSHIPS = (
    (TERM_ENROLLMENT, STUDENTS),
    (RETENTION_OUTCOMES, STUDENTS),
    (COURSE_EVALUATIONS, STUDENTS),
    (STUDENTS, PROGRAMS),
)

# SQL predicates that valid values must satisfy, by table and column.
VALUE_RULES = (
    (
        STUDENTS,
        {
            "hs_gpa": "hs_gpa BETWEEN 2 AND 4.5",
            "sat_total": "sat_total BETWEEN 800 AND 1600",
            "unmet_need": "unmet_need >= 0",
            "institutional_aid": "institutional_aid >= 0",
            "first_generation": "first_generation IN ('Yes', 'No')",
            "pell_eligible": "pell_eligible IN ('Yes', 'No')",
        },
    ),
    (
        TERM_ENROLLMENT,
        {
            "term_season": "term_season IN ('Fall', 'Spring')",
            "term_gpa": "term_gpa BETWEEN 0 AND 4",
            "credits_attempted": "credits_attempted BETWEEN 12 AND 18",
            "credits_earned": "credits_earned <= credits_attempted",
        },
    ),
    (
        RETENTION_OUTCOMES,
        {
            "returned_year_2": "returned_year_2 IN (0, 1)",
            "retention_probability_true": "retention_probability_true BETWEEN 0 AND 1",
        },
    ),
    (
        COURSE_EVALUATIONS,
        {
            "rating": "rating BETWEEN 1 AND 5",
            "comment": "length(comment) BETWEEN 6 AND 499",
        },
    ),
)

# Expected row counts per student as (table, minimum, maximum).
ROWS_PER_STUDENT = ((TERM_ENROLLMENT, 2, 2), (COURSE_EVALUATIONS, 2, 4))

# First-year terms as (sequence number, season, offset from the cohort year).
FIRST_YEAR_TERMS = ((1, "Fall", 0), (2, "Spring", 1))


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*[lit(value).alias(name) for name, value in labels.items()], "*")


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys and nulls in required columns. Student updates are checked only if present."""
    tables = Tables(spark, folder)
    return union_all(
        _with_labels(
            quality.key_violations(tables.read(spec), unique_key, not_null),
            table_name=spec.name,
        )
        for spec, unique_key, not_null in KEY_CHECKS
        if spec is not STUDENT_UPDATES or tables.has(spec)
    )


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan rows (no matching student or program) for each foreign key in the star schema."""
    tables = Tables(spark, folder)
    return union_all(
        _with_labels(
            quality.orphan_counts(tables.read(child), tables.read(parent), parent.key),
            child_table=child.name,
            parent_table=parent.name,
        )
        for child, parent in RELATIONSHIPS
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the unmatched foreign key values that drop rows from reports, so they can be corrected."""
    tables = Tables(spark, folder)
    return union_all(
        _with_labels(
            quality.find_orphan_keys(
                tables.read(child), tables.read(parent), parent.key
            ),
            child_table=child.name,
        )
        for child, parent in RELATIONSHIPS
    )


def check_value_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of range, allowed-value, length and cross-column rules. Nulls count as violations."""
    tables = Tables(spark, folder)
    return union_all(
        _with_labels(
            quality.rule_violations(
                tables.read(spec), {name: expr(rule) for name, rule in rules.items()}
            ),
            table_name=spec.name,
        )
        for spec, rules in VALUE_RULES
    )


def check_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count students with an unexpected row count; each should have two term rows and two to four evaluations."""
    tables = Tables(spark, folder)
    return union_all(
        _with_labels(
            quality.group_size_violations(tables.read(spec), "student_id", *bounds),
            table_name=spec.name,
        )
        for spec, *bounds in ROWS_PER_STUDENT
    ).withColumnRenamed("groups", "students")


def expected_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's two expected terms with ``rows_found``: 0 if missing, greater than 1 if duplicated."""
    tables = Tables(spark, folder)
    join_keys = ["student_id", "term_year", "term_season"]
    first_year_terms = explode_records(
        {
            "term_seq": seq,
            "term_year": col("cohort_year") + year_offset,
            "term_season": season,
        }
        for seq, season, year_offset in FIRST_YEAR_TERMS
    )
    return (
        tables.students.select("student_id", first_year_terms)
        .join(tables.terms.groupBy(*join_keys).count(), join_keys, "left")
        .select(
            "student_id",
            "term_seq",
            "term_year",
            "term_season",
            term_key().alias("term_key"),
            coalesce("count", lit(0)).alias("rows_found"),
        )
    )
