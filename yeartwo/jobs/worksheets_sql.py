"""DuckDB SQL equivalent of the BI worksheets, computed from the input tables."""

from yeartwo.jobs.export_sql import STUDENT_VIEW_WITH_RESULTS

WORKSHEET_ROWS = f"""
    WITH viewed AS ({STUDENT_VIEW_WITH_RESULTS}),
    labelled AS (
        SELECT 'trend' AS worksheet, cohort_year::VARCHAR AS label_1, college AS label_2, * FROM viewed
        UNION ALL SELECT 'triage', risk_band, NULL, * FROM viewed
        UNION ALL SELECT 'equity', first_generation, pell_eligible, * FROM viewed
        UNION ALL SELECT 'voice', floor(mean_sentiment * 10)::INT::VARCHAR, NULL, * FROM viewed
    ), rates AS (
        SELECT cohort_year AS filter_cohort, college AS filter_college, worksheet, label_1, label_2,
               count(*) AS n, avg(returned_year_2) AS retention_rate
        FROM labelled
        GROUP BY CUBE (cohort_year, college), worksheet, label_1, label_2
    )
    SELECT own.*, own.retention_rate - neither.retention_rate AS gap
    FROM rates own
    LEFT JOIN (FROM rates WHERE worksheet = 'equity' AND label_1 = 'No' AND label_2 = 'No') neither
        ON own.worksheet = neither.worksheet
        AND own.filter_cohort IS NOT DISTINCT FROM neither.filter_cohort
        AND own.filter_college IS NOT DISTINCT FROM neither.filter_college
"""
