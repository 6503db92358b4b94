"""DuckDB SQL equivalent of the provided score's transparency table, computed from the input tables."""

from yeartwo.plans.monitoring_sql import FAIRNESS_AUDIT, SCORE_METRICS
from yeartwo.plans.risk_sql import round_half_even

TRANSPARENCY_TABLE = f"""
    WITH overall AS ({SCORE_METRICS})
    SELECT attribute, group_value, n,
           {round_half_even("actual_retention_rate * 100 * 10")} / 10 AS retention_pct,
           {round_half_even("roc_auc * 1000")} / 1000 AS roc_auc,
           {round_half_even("false_negative_rate * 100 * 100")} / 100 AS fnr_pct,
           {round_half_even("false_positive_rate * 100 * 10")} / 10 AS fpr_pct,
           (SELECT {round_half_even("roc_auc * 1000")} / 1000 FROM overall) AS overall_roc_auc,
           (SELECT {round_half_even("pr_auc * 1000")} / 1000 FROM overall) AS overall_pr_auc,
           (SELECT {round_half_even("brier * 1000")} / 1000 FROM overall) AS overall_brier,
           (SELECT n FROM overall) AS overall_n
    FROM ({FAIRNESS_AUDIT})
"""
