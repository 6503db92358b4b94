"""Explicit schemas for all input and warehouse tables. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from yeartwo.errors import ColumnError

PERSONAL_NAMES = ("first_name", "last_name")
PROTECTED_ATTRIBUTES = ("gender", "race_ethnicity", "first_generation", "pell_eligible")
OUTCOME = "returned_year_2"
GIVEN_SCORE = "retention_probability_true"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, plus the constraints that Parquet cannot enforce.

    A table with a ``bucket_by`` column is bucketed once a load has set ``n_buckets`` based on its size.
    """

    name: str
    types: Mapping[str, str]
    not_null: tuple[str, ...] = ()
    key: str | None = None
    optional: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    n_buckets: int | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    def without(self, *columns: str) -> "TableSpec":
        return replace(
            self,
            types={
                name: dtype for name, dtype in self.types.items() if name not in columns
            },
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns by name, filling missing optional columns with null."""
        input_columns = set(df.columns)
        missing = [
            name
            for name in self.types
            if name not in input_columns and name not in self.optional
        ]
        if missing:
            raise ColumnError(f"{self.name} lacks the columns: {', '.join(missing)}.")
        source_exprs = {
            name: f"`{name}`" if name in input_columns else "NULL"
            for name in self.types
        }
        return df.selectExpr(
            *[
                f"CAST({source_exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            ]
        )


STUDENTS = TableSpec(
    "students",
    {
        "student_id": "string",
        "first_name": "string",
        "last_name": "string",
        "cohort_year": "int",
        "gender": "string",
        "race_ethnicity": "string",
        "first_generation": "string",
        "pell_eligible": "string",
        "hs_gpa": "double",
        "sat_total": "int",
        "program_code": "string",
        "institutional_aid": "double",
        "federal_aid": "double",
        "unmet_need": "double",
        "distance_from_home_mi": "int",
    },
    not_null=("student_id", "cohort_year"),
    key="student_id",
    optional=PERSONAL_NAMES,
)

PROGRAMS = TableSpec(
    "programs",
    {"program_code": "string", "program_name": "string", "college": "string"},
    not_null=("program_code", "program_name", "college"),
    key="program_code",
)

_TERM = {"term_year": "int", "term_season": "string", "term_seq": "int"}
_TERM_MEASURES = {
    "term_gpa": "double",
    "credits_attempted": "int",
    "credits_earned": "int",
    "lms_logins_per_week": "int",
    "advising_meetings": "int",
    "on_campus_housing": "int",
}

TERM_ENROLLMENT = TableSpec(
    "term_enrollment",
    {"student_id": "string", **_TERM, **_TERM_MEASURES},
    not_null=("student_id", *_TERM),
)

RETENTION_OUTCOMES = TableSpec(
    "retention_outcomes",
    {
        "student_id": "string",
        "cohort_year": "int",
        GIVEN_SCORE: "double",
        OUTCOME: "int",
    },
    not_null=("student_id", "cohort_year", OUTCOME),
    key="student_id",
)

COURSE_EVALUATIONS = TableSpec(
    "course_evaluations",
    {
        "evaluation_id": "bigint",
        "student_id": "string",
        "term_year": "int",
        "term_season": "string",
        "course_code": "string",
        "rating": "int",
        "comment": "string",
        "submitted_at": "timestamp",
    },
    not_null=(
        "evaluation_id",
        "student_id",
        "term_year",
        "term_season",
        "course_code",
        "rating",
        "comment",
    ),
    optional=("evaluation_id", "submitted_at"),
)

STUDENT_UPDATES = TableSpec(
    "student_updates",
    {"update_id": "bigint", "changed_at": "timestamp", **STUDENTS.types},
    not_null=("update_id",),
    optional=PERSONAL_NAMES,
)

CONTACTS = TableSpec(
    "contacts", {"student_id": "string", "arm": "string", "contacted_at": "timestamp"}
)

ENROLLMENT_LINES = TableSpec(
    "enrollment_lines",
    {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    key="line_id",
)

SENTIMENT_LEXICON = TableSpec(
    "sentiment_lexicon",
    {"token": "string", "kind": "string", "weight": "double"},
    not_null=("token", "kind", "weight"),
    key="token",
)

MOBILE_EVALUATIONS = replace(COURSE_EVALUATIONS, name="mobile_evaluations")
SENTIMENT_PHRASES = TableSpec(
    "sentiment_phrases", {"phrase": "string", "kind": "string", "weight": "double"}
)
EMOJI_DESCRIPTIONS = TableSpec(
    "emoji_descriptions", {"emoji": "string", "description": "string"}
)

MODEL_NODES = TableSpec(
    "model_nodes",
    {
        "node_id": "bigint",
        "tree_no": "int",
        "slot": "int",
        "feature": "string",
        "threshold": "double",
        "missing_left": "boolean",
        "leaf_value": "double",
        "cover": "bigint",
    },
    key="node_id",
)

DIM_STUDENT = replace(
    STUDENTS.without(*PERSONAL_NAMES),
    name="dim_student",
    partition_by=("cohort_year",),
    bucket_by="student_id",
)
# A student's current record is the one with the latest ``changed_at``; the highest ``update_id`` breaks ties.
RECENCY_COLUMNS = ("changed_at", "update_id")
STUDENT_CHANGES = TableSpec(
    "student_changes",
    {**DIM_STUDENT.types, "changed_at": "timestamp", "update_id": "bigint"},
    optional=RECENCY_COLUMNS,
)
DIM_PROGRAM = replace(PROGRAMS, name="dim_program")
DIM_TERM = TableSpec(
    "dim_term", {"term_key": "string", **_TERM}, ("term_key", *_TERM), key="term_key"
)
FACT_TERM_ENROLLMENT = TableSpec(
    "fact_term_enrollment",
    {"student_id": "string", **DIM_TERM.types, **_TERM_MEASURES},
    not_null=("student_id", *DIM_TERM.types),
    partition_by=("term_year",),
    bucket_by="student_id",
)
FACT_RETENTION = replace(
    RETENTION_OUTCOMES,
    name="fact_retention",
    partition_by=("cohort_year",),
    bucket_by="student_id",
)
FACT_COURSE_EVALUATION = replace(
    COURSE_EVALUATIONS, name="fact_course_evaluation", partition_by=("term_year",)
)

STAR_SCHEMA = {
    spec.name: spec
    for spec in (
        DIM_STUDENT,
        DIM_PROGRAM,
        DIM_TERM,
        FACT_TERM_ENROLLMENT,
        FACT_RETENTION,
        FACT_COURSE_EVALUATION,
    )
}

# Maps each source table to its target warehouse table.
WAREHOUSE_SPEC_BY_SOURCE = {
    STUDENTS.name: DIM_STUDENT,
    PROGRAMS.name: DIM_PROGRAM,
    TERM_ENROLLMENT.name: FACT_TERM_ENROLLMENT,
    RETENTION_OUTCOMES.name: FACT_RETENTION,
    COURSE_EVALUATIONS.name: FACT_COURSE_EVALUATION,
    SENTIMENT_LEXICON.name: SENTIMENT_LEXICON,
}
