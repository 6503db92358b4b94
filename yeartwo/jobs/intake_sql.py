"""DuckDB SQL that parses the raw term lines in the input tables into typed records."""

from yeartwo.sources.schemas import TERM_ENROLLMENT

_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * len(TERM_ENROLLMENT.columns))
_INTEGER_COLUMNS = [
    name for name, data_type in TERM_ENROLLMENT.types.items() if data_type == "int"
]
_BAD_INTEGER = " OR ".join(
    rf"NOT regexp_full_match({name}, '-?[0-9]+(\.0+)?')"
    f" OR try_cast({name} AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647"
    for name in _INTEGER_COLUMNS
)
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
    for name in TERM_ENROLLMENT.columns
)

TYPED_TERM_LINES = rf"""
    WITH split AS (
        SELECT line_id, regexp_full_match(raw_line, '{_LINE_PATTERN}') AS well_formed,
               regexp_extract(raw_line, '^{_LINE_PATTERN}$', {TERM_ENROLLMENT.columns}) AS f
        FROM enrollment_lines WHERE raw_line <> '' AND NOT starts_with(raw_line, 'student_id,')
    ), judged AS (
        SELECT *, CASE
            WHEN NOT well_formed THEN 'bad_shape'
            WHEN {_BAD_INTEGER} OR NOT regexp_full_match(term_gpa, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
            WHEN student_id || term_year || term_season || term_seq IS NULL THEN 'missing_value'
            ELSE 'ok' END AS status
        FROM (SELECT line_id, well_formed, {_UNQUOTED_FIELDS} FROM split)
    ), typed AS (
        SELECT line_id, student_id, term_season, try_cast(term_gpa AS DOUBLE) AS term_gpa,
               {", ".join(f"try_cast({name} AS INT) AS {name}" for name in _INTEGER_COLUMNS)}
        FROM judged WHERE status = 'ok'
    )
    SELECT line_id, status, student_id, term_year || '-' || term_season AS term_key,
           {", ".join(TERM_ENROLLMENT.columns[1:])}
    FROM (SELECT line_id, status FROM judged) LEFT JOIN typed USING (line_id)
"""

ALL_EVALUATIONS = "SELECT * FROM course_evaluations"
