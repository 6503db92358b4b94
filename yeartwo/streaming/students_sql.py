"""DuckDB SQL over the input tables for the live risk scores expected after the stream processes all input."""

from yeartwo.plans.risk_sql import SAVED_MODEL_SCORES

LIVE_SCORES = f"""
    SELECT student_id, count(*) AS term_rows, retention_probability, risk_score, risk_band
    FROM ({SAVED_MODEL_SCORES}) JOIN term_enrollment USING (student_id)
    GROUP BY ALL
"""
