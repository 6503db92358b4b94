"""DuckDB SQL equivalents of the joined views, run against the input tables."""

STUDENT_COLUMNS = """
    student_id, students.cohort_year, gender, race_ethnicity, first_generation, pell_eligible, hs_gpa,
    sat_total, program_code, institutional_aid, federal_aid, unmet_need, distance_from_home_mi
"""

FIRST_YEAR_ROLLUP = """
    SELECT student_id,
           avg(term_gpa) AS mean_term_gpa,
           sum(credits_earned)::BIGINT AS total_credits_earned,
           sum(lms_logins_per_week)::DOUBLE / count(lms_logins_per_week) AS mean_lms,
           sum(advising_meetings)::BIGINT AS total_advising,
           max(on_campus_housing) AS ever_on_campus
    FROM term_enrollment
    GROUP BY student_id
"""

ENROLLED_STUDENTS = f"""
    SELECT {STUDENT_COLUMNS}, measures.* EXCLUDE (student_id)
    FROM students JOIN ({FIRST_YEAR_ROLLUP}) measures USING (student_id)
"""

MODELING_TABLE = f"""
    SELECT enrolled.*, returned_year_2
    FROM ({ENROLLED_STUDENTS}) enrolled JOIN retention_outcomes USING (student_id)
"""

STUDENTS_WITH_OUTCOMES = f"""
    SELECT {STUDENT_COLUMNS}, retention_probability_true, returned_year_2
    FROM students JOIN retention_outcomes USING (student_id)
"""

COHORT_VIEW = f"""
    SELECT {STUDENT_COLUMNS}, program_name, college, retention_probability_true, returned_year_2
    FROM students JOIN retention_outcomes USING (student_id) JOIN programs USING (program_code)
"""

STUDENT_VIEW = f"""
    SELECT student_id, cohort_year, gender, race_ethnicity, first_generation, pell_eligible, hs_gpa,
           sat_total, program_code, program_name, college, institutional_aid, federal_aid, unmet_need,
           distance_from_home_mi, measures.* EXCLUDE (student_id), returned_year_2,
           retention_probability_true
    FROM ({COHORT_VIEW}) JOIN ({FIRST_YEAR_ROLLUP}) measures USING (student_id)
"""

TERM_VIEW = f"""
    SELECT term_enrollment.*, cohort_year, gender, race_ethnicity, first_generation, pell_eligible,
           program_code, program_name, college, returned_year_2
    FROM term_enrollment JOIN ({COHORT_VIEW}) USING (student_id)
"""

STUDENT_TERM_VIEW = (
    f"SELECT * FROM ({STUDENT_VIEW}) JOIN term_enrollment USING (student_id)"
)

TERM_DIMENSION = """
    SELECT term_year || '-' || term_season AS term_key, term_year, term_season, term_seq,
           count(*) OVER (PARTITION BY term_year, term_season) > 1 AS key_conflict
    FROM (SELECT DISTINCT term_year, term_season, term_seq FROM term_enrollment)
"""
