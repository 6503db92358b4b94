"""DuckDB SQL equivalent of the load report, computed from the input tables."""

from yeartwo.plans.views_sql import MODELING_TABLE, TERM_DIMENSION

# Warehouse table -> (source relation, unique key or None, non-nullable columns).
_TABLES = {
    "dim_student": ("students", "student_id", "student_id, cohort_year"),
    "dim_program": ("programs", "program_code", "program_code, program_name, college"),
    "dim_term": (f"({TERM_DIMENSION})", "term_key", "term_key, term_seq"),
    "fact_term_enrollment": (
        "term_enrollment",
        None,
        "student_id, term_year, term_season, term_seq",
    ),
    "fact_retention": (
        "retention_outcomes",
        "student_id",
        "student_id, cohort_year, returned_year_2",
    ),
    "fact_course_evaluation": (
        "course_evaluations",
        None,
        "evaluation_id, student_id, term_year, term_season, course_code, rating, comment",
    ),
}

TABLE_CHECKS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS input_rows,
               count(*) FILTER (sharers > 1 OR {required_cols.replace(",", " IS NULL OR")} IS NULL) AS violations
        FROM (SELECT *, {f"count(*) OVER (PARTITION BY {key})" if key else 1} AS sharers FROM {source})"""
    for name, (source, key, required_cols) in _TABLES.items()
)

LOAD_REPORT = f"""
    SELECT *, CASE WHEN sum(violations) OVER () = 0 THEN input_rows END AS stored_rows FROM ({TABLE_CHECKS})
"""

LOADED_MODELING_TABLE = (
    f"FROM ({MODELING_TABLE}) WHERE (SELECT sum(violations) FROM ({TABLE_CHECKS})) = 0"
)
