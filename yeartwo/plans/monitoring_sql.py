"""DuckDB SQL equivalents of the monitoring plans, run against the input tables. ROC AUC is computed from rank sums."""

from yeartwo.ml.features import NUMERIC_FEATURES
from yeartwo.plans.risk_sql import (
    FEATURE_ATTRIBUTIONS,
    RETENTION_SCORECARD,
    SAVED_MODEL_SCORES,
    round_half_even,
)
from yeartwo.plans.views_sql import ENROLLED_STUDENTS, STUDENTS_WITH_OUTCOMES

_SCORED = """
    SELECT cohort_year, retention_probability_true AS p, returned_year_2 AS y
    FROM retention_outcomes WHERE p IS NOT NULL
"""

_BY_ATTRIBUTE = f"""
    UNPIVOT (
        SELECT cohort_year, retention_probability_true AS p, returned_year_2 AS y,
               gender, race_ethnicity, first_generation, pell_eligible
        FROM ({STUDENTS_WITH_OUTCOMES}) WHERE p IS NOT NULL
    )
    ON gender, race_ethnicity, first_generation, pell_eligible INTO NAME attribute VALUE group_value
"""

_RANK_SCORES = """
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank, avg(y) OVER downward AS hit_rate
    FROM ({rows}) WINDOW upward AS ({within} ORDER BY p), downward AS ({within} ORDER BY p DESC)
"""
_ROC_AUC = (
    "(sum(mid_rank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0)"
)
_AVERAGE_PRECISION = "avg(hit_rate) FILTER (y = 1)"
_FALSE_NEGATIVE_RATE = "coalesce(avg((p < 0.5)::INT) FILTER (y = 1), 0)"
_FALSE_POSITIVE_RATE = "coalesce(avg((p >= 0.5)::INT) FILTER (y = 0), 0)"

SCORE_METRICS = f"""
    SELECT {_ROC_AUC} AS roc_auc, {_AVERAGE_PRECISION} AS pr_auc, avg((p - y) ** 2) AS brier,
           avg(((p >= 0.5) = (y = 1))::INT) AS accuracy,
           count(*) FILTER (p >= 0.5 AND y = 1) AS true_positive,
           count(*) FILTER (p >= 0.5 AND y = 0) AS false_positive,
           count(*) FILTER (p < 0.5 AND y = 0) AS true_negative,
           count(*) FILTER (p < 0.5 AND y = 1) AS false_negative,
           count(*) AS n, avg(y) AS positive_rate
    FROM ({_RANK_SCORES.format(rows=_SCORED, within="")})
"""

SCORE_METRICS_BY_COHORT = f"""
    SELECT cohort_year, count(*) AS n, avg(y) AS positive_rate, avg(p) AS mean_score,
           avg((p - y) ** 2) AS brier, {_ROC_AUC} AS roc_auc, {_AVERAGE_PRECISION} AS pr_auc
    FROM ({_RANK_SCORES.format(rows=_SCORED, within="PARTITION BY cohort_year")})
    GROUP BY cohort_year
"""

CALIBRATION_BY_COHORT = f"""
    SELECT cohort_year, least(floor(10 * p), 9)::INT AS score_bin, count(*) AS n, avg(p) AS mean_score,
           avg(y) AS retention_rate
    FROM ({_SCORED}) GROUP BY ALL
"""

THRESHOLD_CURVE = f"""
    SELECT DISTINCT p AS threshold,
           (sum(y) OVER downward)::BIGINT AS true_positive,
           (sum(1 - y) OVER downward)::BIGINT AS false_positive,
           sum(y) OVER downward / nullif(sum(y) OVER (), 0) AS true_positive_rate,
           sum(1 - y) OVER downward / nullif(sum(1 - y) OVER (), 0) AS false_positive_rate,
           avg(y) OVER downward AS precision_rate,
           rank() OVER (ORDER BY p) - 1 AS flagged_at_risk
    FROM ({_SCORED}) WINDOW downward AS (ORDER BY p DESC)
"""

FAIRNESS_AUDIT = f"""
    SELECT attribute, group_value, count(*) AS n, avg(y) AS actual_retention_rate,
           avg((p >= 0.5)::INT) AS predicted_positive_rate, avg((p < 0.5)::INT) AS selection_rate_at_risk,
           {_ROC_AUC} AS roc_auc, {_FALSE_NEGATIVE_RATE} AS false_negative_rate,
           {_FALSE_POSITIVE_RATE} AS false_positive_rate
    FROM ({_RANK_SCORES.format(rows=_BY_ATTRIBUTE, within="PARTITION BY attribute, group_value")})
    GROUP BY attribute, group_value HAVING n >= 30
"""

FAIRNESS_INTERVALS = f"""
    WITH placed AS (
        SELECT *, (rank() OVER anyone + count(*) OVER anyone - rank() OVER alike - count(*) OVER alike) / 2
                  / nullif(count(*) OVER (PARTITION BY attribute, group_value)
                           - count(*) OVER (PARTITION BY attribute, group_value, y), 0) AS others_below
        FROM ({_BY_ATTRIBUTE})
        WINDOW anyone AS (PARTITION BY attribute, group_value ORDER BY p),
               alike AS (PARTITION BY attribute, group_value, y ORDER BY p)
    ), audited AS (
        FROM ({FAIRNESS_AUDIT}) JOIN (
            SELECT attribute, group_value, 1.959964::DOUBLE AS z,
                   count(*) FILTER (y = 1) AS returners, count(*) FILTER (y = 0) AS leavers,
                   sqrt(var_samp(others_below) FILTER (y = 1) / returners
                        + var_samp(others_below) FILTER (y = 0) / leavers) AS std_error
            FROM placed GROUP BY attribute, group_value
        ) USING (attribute, group_value)
    ), rates AS (
        SELECT attribute, group_value, z, unnest([n, returners, leavers]) AS among, nullif(among, 0) AS m,
               unnest(['selection_rate_at_risk', 'false_negative_rate', 'false_positive_rate']) AS measure,
               unnest([selection_rate_at_risk, false_negative_rate, false_positive_rate]) AS r
        FROM audited
    )
    SELECT attribute, group_value, 'roc_auc' AS measure, n, roc_auc AS estimate, std_error,
           if(roc_auc - z * std_error < 0, 0, roc_auc - z * std_error) AS ci_low,
           if(roc_auc + z * std_error > 1, 1, roc_auc + z * std_error) AS ci_high
    FROM audited
    UNION ALL
    SELECT attribute, group_value, measure, among, r, NULL,
           (2 * m * r + z * z - z * sqrt(z * z + 4 * m * r * (1 - r))) / (2 * (m + z * z)),
           (2 * m * r + z * z + z * sqrt(z * z + 4 * m * r * (1 - r))) / (2 * (m + z * z))
    FROM rates
"""

# DuckDB has no normal quantile function, so the Bonferroni-adjusted z uses Newton's method on the normal CDF series.
FAIRNESS_GAPS = f"""
    WITH RECURSIVE intervals AS MATERIALIZED ({FAIRNESS_INTERVALS}),
    largest AS (
        SELECT attribute, first(group_value ORDER BY n DESC, group_value) AS group_value FROM intervals GROUP BY ALL
    ), pairs AS MATERIALIZED (
        SELECT attribute, own.group_value, other.group_value AS compared_with, measure, own.n,
               own.estimate AS r, nullif(own.n, 0) AS m, other.estimate AS s, nullif(other.n, 0) AS k,
               if(m + k > 0, r - s, NULL) AS gap, sqrt(own.std_error ** 2 + other.std_error ** 2) AS gap_error
        FROM intervals AS own
        JOIN (FROM intervals SEMI JOIN largest USING (attribute, group_value)) AS other USING (attribute, measure)
        WHERE own.group_value <> other.group_value
    ), newton(step, z) AS (
        SELECT 0, 1.959964::DOUBLE
        UNION ALL
        SELECT step + 1, z + (0.5 - 0.025 / (SELECT greatest(count(*), 1) FROM pairs)) * sqrt(2 * pi() * exp(z * z))
               - list_sum([z ** (2 * i + 1) * 2 ** i * gamma(i + 1) / gamma(2 * i + 2) FOR i IN range(80)])
        FROM newton WHERE step < 30
    ), limits AS (
        SELECT *, (2 * m * r + z * z) / (2 * (m + z * z)) - r AS own_shift,
               (2 * k * s + z * z) / (2 * (k + z * z)) - s AS other_shift,
               z * sqrt(z * z + 4 * m * r * (1 - r)) / (2 * (m + z * z)) AS own_reach,
               z * sqrt(z * z + 4 * k * s * (1 - s)) / (2 * (k + z * z)) AS other_reach,
               gap - if(measure = 'roc_auc', z * gap_error,
                        sqrt((own_reach - own_shift) ** 2 + (other_reach + other_shift) ** 2)) AS low,
               gap + if(measure = 'roc_auc', z * gap_error,
                        sqrt((own_reach + own_shift) ** 2 + (other_reach - other_shift) ** 2)) AS high
        FROM (SELECT *, unnest((SELECT list(z) FROM newton WHERE step IN (0, 30))) AS z FROM pairs)
    )
    SELECT attribute, group_value, compared_with, measure, n, gap,
           max(if(low < -1, -1, low)) AS ci_low, min(if(high > 1, 1, high)) AS ci_high,
           coalesce(min(low) > 0 OR max(high) < 0, false) AS stands_out
    FROM limits GROUP BY ALL
"""

GAP_ATTRIBUTIONS = f"""
    WITH explained AS MATERIALIZED (
        UNPIVOT (
            SELECT feature, attribution, gender, race_ethnicity, first_generation, pell_eligible
            FROM ({FEATURE_ATTRIBUTIONS}) JOIN students USING (student_id)
        )
        ON gender, race_ethnicity, first_generation, pell_eligible INTO NAME attribute VALUE own_value
    ), sides AS (
        SELECT *, own_value = group_value AS is_member
        FROM explained JOIN (SELECT DISTINCT attribute, own_value AS group_value FROM explained) USING (attribute)
    )
    SELECT *, sum(gap) OVER (PARTITION BY attribute, group_value) AS margin_gap
    FROM (
        SELECT attribute, group_value, feature, count(*) FILTER (is_member) AS n,
               count(*) FILTER (NOT is_member) AS n_others, avg(attribution) FILTER (is_member) AS mean_attribution,
               mean_attribution - avg(attribution) FILTER (NOT is_member) AS gap,
               sqrt(var_samp(attribution) FILTER (is_member) / n
                    + var_samp(attribution) FILTER (NOT is_member) / n_others) AS std_error
        FROM sides GROUP BY attribute, group_value, feature HAVING least(n, n_others) >= 30
    )
"""

PARITY_GAPS_BY_COHORT = f"""
    SELECT cohort_year, attribute, count(*) AS n_groups, max(selected) - min(selected) AS selection_gap,
           max(fnr) - min(fnr) AS fnr_gap, max(fpr) - min(fpr) AS fpr_gap
    FROM (
        SELECT cohort_year, attribute, avg((p < 0.5)::INT) AS selected, {_FALSE_NEGATIVE_RATE} AS fnr,
               {_FALSE_POSITIVE_RATE} AS fpr
        FROM ({_BY_ATTRIBUTE}) GROUP BY cohort_year, attribute, group_value HAVING count(*) >= 30
    )
    GROUP BY ALL
"""

_THREE_SCORES = f"""
    UNPIVOT (
        SELECT returned_year_2 AS y, {round_half_even("retention_probability_true * 10000")} / 10000 AS given,
               {round_half_even("probability * 10000")} / 10000 AS scorecard, retention_probability AS saved_trees
        FROM retention_outcomes
        JOIN ({RETENTION_SCORECARD}) USING (student_id) JOIN ({SAVED_MODEL_SCORES}) USING (student_id)
        WHERE retention_probability_true + probability IS NOT NULL
    )
    ON given, scorecard, saved_trees INTO NAME model VALUE p
"""

SCORE_COMPARISON = f"""
    SELECT model, count(*) AS n, avg(y) AS positive_rate, avg(p) AS mean_score,
           avg((p - y) ** 2) AS brier, {_ROC_AUC} AS roc_auc, {_AVERAGE_PRECISION} AS pr_auc
    FROM ({_RANK_SCORES.format(rows=_THREE_SCORES, within="PARTITION BY model")})
    GROUP BY model
"""

FEATURE_DRIFT = " UNION ALL ".join(
    f"""SELECT *, (mean - lag(mean) OVER years) / nullif(lag(stddev) OVER years, 0) AS shift
        FROM (
            SELECT '{name}' AS feature, cohort_year, count(*) AS n, 1 - count({name}) / n AS missing_share,
                   avg({name}) AS mean, stddev_samp({name}) AS stddev
            FROM ({ENROLLED_STUDENTS}) GROUP BY cohort_year
        )
        WINDOW years AS (ORDER BY cohort_year)"""
    for name in NUMERIC_FEATURES
)

# Reference data for validating the isotonic fit and the approximate ROC AUC.
SCORE_COUNTS = f"SELECT p AS score, count(*) AS n, sum(y)::BIGINT AS retained_n FROM ({_SCORED}) GROUP BY p"

SCORES_BY_PROGRAM = f"""
    SELECT program_code, list([returned_year_2, retention_probability_true]) AS labels_and_scores
    FROM ({STUDENTS_WITH_OUTCOMES}) WHERE retention_probability_true IS NOT NULL AND program_code IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 30
"""
