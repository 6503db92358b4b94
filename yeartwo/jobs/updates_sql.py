"""DuckDB SQL equivalent of the student dimension after all updates, computed from the input tables."""

CURRENT_STUDENTS = """
    WITH winners AS (
        SELECT * EXCLUDE (update_id, changed_at, first_name, last_name), update_id
        FROM student_updates
        WHERE student_id IS NOT NULL AND cohort_year IS NOT NULL AND changed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY changed_at DESC, update_id DESC) = 1
    )
    SELECT * FROM winners
    UNION ALL
    SELECT * EXCLUDE (first_name, last_name), NULL FROM students ANTI JOIN winners USING (student_id)
"""
