"""DuckDB reference queries over the input tables, giving the expected final output of the evaluation streams."""

DISTINCT_EVALUATIONS = "SELECT DISTINCT * FROM course_evaluations"

COURSE_WEEKS = """
    SELECT course_code, date_trunc('week', make_timestamp(epoch_us(submitted_at)))::DATE AS week_start,
           count(*) AS n_evals, avg(rating) AS mean_rating
    FROM (SELECT DISTINCT * FROM course_evaluations WHERE submitted_at IS NOT NULL)
    GROUP BY ALL
"""
