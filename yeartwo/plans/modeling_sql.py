"""DuckDB SQL equivalent of the model's feature matrix, run against the input tables."""

from yeartwo.ml.features import NUMERIC_FEATURES
from yeartwo.plans.views_sql import ENROLLED_STUDENTS

ENCODED_FEATURES = f"""
    WITH enrolled AS ({ENROLLED_STUDENTS}),
    codes AS (
        SELECT program_code, (10 + row_number() OVER (ORDER BY program_code))::INT AS feature_index
        FROM enrolled SEMI JOIN retention_outcomes USING (student_id)
        WHERE program_code IS NOT NULL GROUP BY program_code
    )
    SELECT student_id, feature_index, 'program_code_' || program_code AS feature, 1::DOUBLE AS feature_value
    FROM enrolled JOIN codes USING (program_code)
""" + "".join(
    f" UNION ALL SELECT student_id, {index}, '{name}', {name} FROM enrolled"
    for index, name in enumerate(NUMERIC_FEATURES)
)
