"""DuckDB SQL equivalents of the data quality checks. Rules are duplicated to expose errors in either version."""

_UNIQUE = {
    "students": "student_id",
    "programs": "program_code",
    "retention_outcomes": "student_id",
    "course_evaluations": "evaluation_id",
    "student_updates": "student_id",
}
_NOT_NULL = {
    "students": "student_id cohort_year",
    "programs": "program_code program_name college",
    "term_enrollment": "student_id term_year term_season term_seq",
    "retention_outcomes": "student_id cohort_year returned_year_2",
    "course_evaluations": "student_id term_year term_season course_code rating comment",
    "student_updates": "student_id cohort_year",
}
_FOREIGN_KEYS = (
    ("term_enrollment", "students", "student_id"),
    ("retention_outcomes", "students", "student_id"),
    ("course_evaluations", "students", "student_id"),
    ("students", "programs", "program_code"),
)
_VIOLATION_CONDITIONS = (
    ("students", "hs_gpa", "hs_gpa < 2 OR hs_gpa > 4.5"),
    ("students", "sat_total", "sat_total < 800 OR sat_total > 1600"),
    ("students", "unmet_need", "unmet_need < 0"),
    ("students", "institutional_aid", "institutional_aid < 0"),
    ("students", "first_generation", "first_generation NOT IN ('Yes', 'No')"),
    ("students", "pell_eligible", "pell_eligible NOT IN ('Yes', 'No')"),
    ("term_enrollment", "term_season", "term_season NOT IN ('Fall', 'Spring')"),
    ("term_enrollment", "term_gpa", "term_gpa < 0 OR term_gpa > 4"),
    (
        "term_enrollment",
        "credits_attempted",
        "credits_attempted < 12 OR credits_attempted > 18",
    ),
    ("term_enrollment", "credits_earned", "credits_earned > credits_attempted"),
    ("retention_outcomes", "returned_year_2", "returned_year_2 NOT IN (0, 1)"),
    (
        "retention_outcomes",
        "retention_probability_true",
        "abs(retention_probability_true - 0.5) > 0.5",
    ),
    ("course_evaluations", "rating", "rating < 1 OR rating > 5"),
    ("course_evaluations", "comment", "length(comment) < 6 OR length(comment) > 499"),
)

KEY_VIOLATIONS = " UNION ALL ".join(
    [
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, 'unique' AS rule,
                   count({column}) - count(DISTINCT {column}) AS violations FROM {table}"""
        for table, column in _UNIQUE.items()
    ]
    + [
        f"SELECT '{table}', '{column}', 'not_null', count(*) - count({column}) FROM {table}"
        for table, columns in _NOT_NULL.items()
        for column in columns.split()
    ]
)

ORPHAN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS child_rows,
               count(*) - count(parent.{key}) AS violations
        FROM {child} child LEFT JOIN {parent} parent ON child.{key} = parent.{key}"""
    for child, parent, key in _FOREIGN_KEYS
)

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, {key} AS missing_key, count(*) AS row_count
        FROM {child} ANTI JOIN {parent} USING ({key}) GROUP BY {key}"""
    for child, parent, key in _FOREIGN_KEYS
)

VALUE_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked_rows,
               count(*) FILTER (coalesce({condition}, true)) AS violations FROM {table}"""
    for table, rule, condition in _VIOLATION_CONDITIONS
)

GROUP_SIZE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS students, count(*) FILTER (n < 2) AS too_few,
               count(*) FILTER (n > {max_rows}) AS too_many, too_few + too_many AS violations
        FROM (SELECT count(*) AS n FROM {table} GROUP BY student_id)"""
    for table, max_rows in (("term_enrollment", 2), ("course_evaluations", 4))
)

EXPECTED_TERMS = """
    WITH expected AS (
        SELECT student_id, 1 AS term_seq, cohort_year AS term_year, 'Fall' AS term_season FROM students
        UNION ALL
        SELECT student_id, 2, cohort_year + 1, 'Spring' FROM students
    )
    SELECT expected.*, term_year || '-' || term_season AS term_key, count(found.term_seq) AS rows_found
    FROM expected LEFT JOIN term_enrollment found USING (student_id, term_year, term_season)
    GROUP BY ALL
"""
