"""DuckDB SQL equivalent of the exported student view, computed from the input tables."""

from yeartwo.plans.risk_sql import RISK_SCORES
from yeartwo.plans.sentiment_sql import STUDENT_SENTIMENT
from yeartwo.plans.views_sql import STUDENT_VIEW

STUDENT_VIEW_WITH_RESULTS = f"""
    SELECT student.*, retention_probability, risk_score, risk_band,
           n_evals, mean_rating, mean_sentiment, share_negative
    FROM ({STUDENT_VIEW}) student
    LEFT JOIN ({RISK_SCORES}) USING (student_id)
    LEFT JOIN ({STUDENT_SENTIMENT}) USING (student_id)
"""
