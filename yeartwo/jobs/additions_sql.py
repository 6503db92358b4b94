"""DuckDB SQL that finds null, duplicate or already stored IDs in the mobile app responses."""

ID_CONFLICTS = """
    SELECT evaluation_id, count(*) AS n_rows,
           coalesce(evaluation_id IN (SELECT evaluation_id FROM course_evaluations), false) AS is_stored
    FROM mobile_evaluations
    GROUP BY evaluation_id
    HAVING count(*) > 1 OR evaluation_id IS NULL OR evaluation_id IN (SELECT evaluation_id FROM course_evaluations)
"""
