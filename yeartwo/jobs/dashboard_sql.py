"""DuckDB SQL that computes the dashboard panels from the input tables."""

from yeartwo.plans.monitoring_sql import FAIRNESS_AUDIT
from yeartwo.plans.risk_sql import FEATURE_IMPORTANCE, round_half_even
from yeartwo.plans.sentiment_sql import SENTIMENT_VS_RETENTION

PANEL_CELLS = f"""
    WITH features AS (
        SELECT feature, mean_abs_shap, row_rank::DOUBLE AS row_rank FROM ({FEATURE_IMPORTANCE}) WHERE row_rank <= 15
    ), fairness AS (
        SELECT * REPLACE (n::DOUBLE AS n) FROM ({FAIRNESS_AUDIT})
    ), bands AS (
        SELECT sentiment_band, n::DOUBLE AS n, retention_rate FROM ({SENTIMENT_VS_RETENTION})
    ), cells AS (
        SELECT 'features' AS panel, feature AS label_1, NULL::VARCHAR AS label_2, measure, measure_value
        FROM features UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (mean_abs_shap, row_rank))
        UNION ALL
        SELECT 'fairness', attribute, group_value, measure, measure_value
        FROM fairness UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (
            n, roc_auc, actual_retention_rate, predicted_positive_rate, selection_rate_at_risk,
            false_negative_rate, false_positive_rate
        ))
        UNION ALL
        SELECT 'sentiment', sentiment_band, NULL, measure, measure_value
        FROM bands UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (n, retention_rate))
    )
    SELECT *, CASE
        WHEN measure = 'roc_auc' THEN coalesce(printf('%.3f', {round_half_even("measure_value * 1000")} / 1000), '—')
        WHEN measure = 'retention_rate' THEN printf('%.0f%%', {round_half_even("measure_value * 100")})
        WHEN measure LIKE '%rate%' THEN printf('%.1f%%', {round_half_even("measure_value * 1000")} / 10)
    END AS shown
    FROM cells
"""
