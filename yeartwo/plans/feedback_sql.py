"""DuckDB SQL equivalents of the course evaluation reports, run against the input tables."""

_AVERAGE_RATING = "round(sum(rating)::DOUBLE / count(*) * 100) / 100"

RATING_BY_PROGRAM = f"""
    SELECT *, row_number() OVER (ORDER BY avg_rating DESC, program_code)::INT AS row_rank
    FROM (
        SELECT program_code, program_name, count(*) AS n_evals, {_AVERAGE_RATING} AS avg_rating
        FROM course_evaluations JOIN students USING (student_id) JOIN programs USING (program_code)
        GROUP BY ALL
    )
"""

RESPONSE_BY_SEGMENT = f"""
    SELECT first_generation, pell_eligible, count(DISTINCT student_id) AS students,
           count(*) AS evaluations, {_AVERAGE_RATING} AS avg_rating
    FROM course_evaluations JOIN students USING (student_id) GROUP BY ALL
"""

COMMENT_PROFILE = """
    SELECT count(*) AS n_evals, avg(rating) AS mean_rating,
           median(length(comment))::DOUBLE AS median_length, max(length(comment))::INT AS max_length
    FROM course_evaluations
"""

FINANCIAL_STRESS_PILOT = """
    SELECT student_id, cohort_year, unmet_need, count(*) AS n_evals,
           count(*) FILTER (list_has_any(
               regexp_extract_all(lower(comment), '[a-z]+'),
               ['tuition', 'textbook', 'fees', 'loan', 'rent', 'money']
           )) AS money_comments
    FROM students JOIN course_evaluations USING (student_id)
    WHERE first_generation = 'Yes' AND pell_eligible = 'Yes'
    GROUP BY ALL HAVING money_comments > 0
"""

EXACT_RESPONDENTS = """
    SELECT course_code, term_year, count(*) AS evaluations, count(DISTINCT student_id) AS respondents
    FROM course_evaluations GROUP BY GROUPING SETS ((course_code, term_year), (course_code))
"""
