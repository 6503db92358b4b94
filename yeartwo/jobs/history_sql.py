"""DuckDB SQL comparing the provided risk scores with the saved model's scores, computed from the input tables."""

from yeartwo.plans.risk_sql import RISK_SCORES, SAVED_MODEL_SCORES

RISK_CHANGES = f"""
    SELECT student_id, old.risk_score AS score_before, old.risk_band AS band_before,
           new.risk_score AS score_after, new.risk_band AS band_after,
           round(score_after - score_before, 4) AS score_change,
           CASE WHEN band_before IS NULL THEN 'new' WHEN band_after IS NULL THEN 'gone'
                WHEN band_before = band_after THEN 'same' WHEN score_change > 0 THEN 'up' ELSE 'down' END AS movement,
           CASE WHEN score_before > 0.4 AND score_after > 0.4 THEN 'stays'
                WHEN score_before > 0.4 THEN 'leaves' WHEN score_after > 0.4 THEN 'joins' END AS worklist
    FROM ({RISK_SCORES}) AS old FULL JOIN ({SAVED_MODEL_SCORES}) AS new USING (student_id)
"""
