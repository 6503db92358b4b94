"""DuckDB SQL equivalents of the risk scores and feature attributions, run against the input tables."""

from yeartwo.ml.features import NUMERIC_FEATURES
from yeartwo.plans.views_sql import (
    ENROLLED_STUDENTS,
    FIRST_YEAR_ROLLUP,
    STUDENTS_WITH_OUTCOMES,
)


def round_half_even(value: str) -> str:
    """Return a SQL expression that rounds ``value`` to the nearest integer, with ties to even."""
    return f"(CASE WHEN abs({value}) % 1 = 0.5 THEN 2 * round(({value}) / 2) ELSE round({value}) END)"


# The three risk columns, derived from a retention probability column named p.
RISK = f"""
    {round_half_even("p * 10000")} / 10000 AS retention_probability,
    {round_half_even("(1 - p) * 10000")} / 10000 AS risk_score,
    CASE WHEN risk_score > 0.6 THEN 'High' WHEN risk_score > 0.4 THEN 'Elevated'
         WHEN risk_score > 0.2 THEN 'Moderate' ELSE 'Low' END AS risk_band
"""

RISK_SCORES = f"""
    SELECT student_id, cohort_year, gender, race_ethnicity, first_generation, pell_eligible, program_code,
           {RISK}, returned_year_2 AS actual_returned_year_2
    FROM (SELECT *, retention_probability_true AS p FROM ({STUDENTS_WITH_OUTCOMES})) WHERE p IS NOT NULL
"""

RISK_BAND_LIFT = f"""
    SELECT risk_band, list_position(['Low', 'Moderate', 'Elevated', 'High'], risk_band) AS band_order,
           count(*) AS n, avg(actual_returned_year_2) AS retention_rate
    FROM ({RISK_SCORES}) GROUP BY risk_band
"""

RISK_HISTOGRAM = f"""
    WITH risks AS (
        SELECT round(risk_score * 10000)::BIGINT * 40 AS x FROM ({RISK_SCORES})
    ), extent AS (
        SELECT min(x) - 200000 * (min(x) = max(x))::INT AS low, max(x) + 200000 * (min(x) = max(x))::INT AS high
        FROM risks HAVING count(*) > 0
    ), bins AS (
        SELECT i, low + i * (high - low) // 40 AS opens, low + (i + 1) * (high - low) // 40 AS closes
        FROM (SELECT *, unnest(range(40)) AS i FROM extent)
    )
    SELECT i::INT AS bin_index, opens / 400000 AS bin_start, closes / 400000 AS bin_end, count(x) AS n
    FROM bins LEFT JOIN risks ON x >= opens AND x < closes + (i = 39)::INT
    GROUP BY ALL
"""

RETENTION_SCORECARD = f"""
    SELECT student_id, 1 / (1 + exp(-(
               0.7 + 1.6 * (mean_term_gpa - 2.7) + 0.04 * (total_credits_earned - 24) + 0.04 * (mean_lms - 6)
               + 0.2 * total_advising + 0.4 * ever_on_campus - 0.000035 * unmet_need
               - 0.3 * (first_generation IS NOT DISTINCT FROM 'Yes')::INT
               - 0.15 * (pell_eligible IS NOT DISTINCT FROM 'Yes')::INT
           ))) AS probability
    FROM students LEFT JOIN ({FIRST_YEAR_ROLLUP}) USING (student_id)
"""

_FEATURE_VALUE = f"""
    CASE feature {" ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in NUMERIC_FEATURES)}
         ELSE (feature IS NOT DISTINCT FROM 'program_code_' || program_code)::INT END
"""

SAVED_MODEL_SCORES = f"""
    WITH RECURSIVE enrolled AS MATERIALIZED ({ENROLLED_STUDENTS}),
    walk AS (
        SELECT student_id, unnest((SELECT list(DISTINCT tree_no) FROM model_nodes)) AS tree_no, 1 AS slot
        FROM enrolled
        UNION ALL
        SELECT student_id, tree_no, 2 * slot + 1 - coalesce({_FEATURE_VALUE} < threshold, missing_left)::INT
        FROM walk JOIN model_nodes USING (tree_no, slot) JOIN enrolled USING (student_id)
        WHERE feature <> 'leaf'
    ), margins AS (
        SELECT student_id, sum(leaf_value ORDER BY tree_no) AS margin, 1 / (1 + exp(-margin)) AS p
        FROM walk JOIN model_nodes USING (tree_no, slot) WHERE feature = 'leaf' GROUP BY student_id
    )
    SELECT student_id, cohort_year, margin, {RISK} FROM margins JOIN enrolled USING (student_id)
"""

# A leaf has at most four features, so its Shapley integrand is cubic and two-point Gaussian quadrature is exact.
FEATURE_ATTRIBUTIONS = f"""
    WITH steps AS (
        SELECT leaf.node_id AS leaf_id, leaf.leaf_value, split.feature, split.threshold, split.missing_left,
               child.slot % 2 = 0 AS goes_left, child.cover / split.cover AS cover_share
        FROM (SELECT *, unnest(range(4))::INT AS up FROM model_nodes WHERE feature = 'leaf') leaf
        JOIN model_nodes child ON child.tree_no = leaf.tree_no AND child.slot = leaf.slot >> up
        JOIN model_nodes split ON split.tree_no = leaf.tree_no AND split.slot = child.slot >> 1
    ), factors AS (
        SELECT student_id, leaf_id, leaf_value, feature, product(cover_share) AS unknown,
               bool_and(coalesce({_FEATURE_VALUE} < threshold, missing_left) = goes_left)::INT - unknown AS rise,
               unknown + rise * (0.5 - sqrt(1 / 12)) AS early, unknown + rise * (0.5 + sqrt(1 / 12)) AS late
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT feature) FROM steps)) AS feature FROM ({ENROLLED_STUDENTS})
        ) JOIN steps USING (feature)
        GROUP BY student_id, leaf_id, leaf_value, feature
    ), products AS (
        SELECT student_id, leaf_id, product(early) AS all_early, product(late) AS all_late
        FROM factors GROUP BY ALL
    )
    SELECT student_id, feature, sum(leaf_value * rise * (all_early / early + all_late / late) / 2) AS attribution,
           (
               SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
               FROM model_nodes leaf JOIN model_nodes root USING (tree_no)
               WHERE leaf.feature = 'leaf' AND root.slot = 1
           ) AS base_value
    FROM factors JOIN products USING (student_id, leaf_id)
    GROUP BY student_id, feature
"""

FEATURE_IMPORTANCE = f"""
    SELECT *, row_number() OVER (ORDER BY mean_abs_shap DESC, feature)::INT AS row_rank
    FROM (SELECT feature, avg(abs(attribution)) AS mean_abs_shap FROM ({FEATURE_ATTRIBUTIONS}) GROUP BY ALL)
"""

IMPORTANCE_BY_COHORT = f"""
    SELECT cohort_year, feature, avg(abs(attribution)) AS mean_abs_shap,
           row_number() OVER (PARTITION BY cohort_year ORDER BY mean_abs_shap DESC, feature)::INT AS row_rank
    FROM ({FEATURE_ATTRIBUTIONS}) JOIN students USING (student_id) GROUP BY cohort_year, feature
"""

ATTRIBUTION_SUMMARY = f"""
    SELECT feature, min(attribution) AS min_attribution, avg(attribution) AS mean_attribution,
           max(attribution) AS max_attribution, nullif(corr(attribution, x), 'NaN') AS value_correlation,
           avg(attribution) FILTER (x IS NULL) AS mean_when_missing
    FROM (
        SELECT feature, attribution, {_FEATURE_VALUE} AS x
        FROM ({FEATURE_ATTRIBUTIONS}) JOIN ({ENROLLED_STUDENTS}) USING (student_id)
    )
    GROUP BY feature
"""
