"""DuckDB reference queries over the input tables for the GPA and engagement reports."""

from yeartwo.plans.retention_sql import RETENTION_RATE_PCT
from yeartwo.plans.views_sql import FIRST_YEAR_ROLLUP

FIRST_TERM_GPA_BY_PELL = """
    SELECT pell_eligible,
           round(avg(term_gpa) * 1000) / 1000 AS avg_term_gpa,
           round(median(term_gpa) * 1000) / 1000 AS median_term_gpa,
           round(stddev_samp(term_gpa) * 1000) / 1000 AS stddev_term_gpa
    FROM term_enrollment JOIN students USING (student_id) WHERE term_seq = 1 GROUP BY ALL
"""

GPA_RETENTION_CORRELATION = """
    SELECT count(*) AS n,
           CASE WHEN min(term_gpa) < max(term_gpa) AND min(returned_year_2) < max(returned_year_2)
                THEN corr(term_gpa, returned_year_2) END AS correlation
    FROM term_enrollment JOIN retention_outcomes USING (student_id)
    WHERE term_seq = 1 AND term_gpa IS NOT NULL
"""

LMS_QUARTILES = f"""
    SELECT student_id, mean_lms, ntile(4) OVER (ORDER BY mean_lms NULLS LAST, student_id)::INT AS lms_quartile
    FROM ({FIRST_YEAR_ROLLUP})
"""

RETENTION_BY_LMS_QUARTILE = f"""
    SELECT lms_quartile, count(*) AS n, {RETENTION_RATE_PCT} AS retention_rate_pct
    FROM ({LMS_QUARTILES}) JOIN retention_outcomes USING (student_id) GROUP BY ALL
"""

# Ground truth for validating the approximate quartiles.
SORTED_FIRST_TERM_GRADES = """
    SELECT cohort_year, pell_eligible, list(term_gpa ORDER BY term_gpa) AS grades
    FROM term_enrollment JOIN students USING (student_id)
    WHERE term_seq = 1 AND term_gpa IS NOT NULL GROUP BY ALL
"""
