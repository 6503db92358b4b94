"""DuckDB SQL equivalents of the outreach plans, run against the input tables."""

from yeartwo.plans.risk_sql import (
    FEATURE_ATTRIBUTIONS,
    RISK_SCORES,
    SAVED_MODEL_SCORES,
    round_half_even,
)
from yeartwo.plans.views_sql import STUDENTS_WITH_OUTCOMES

_NEWEST_AT_RISK = "QUALIFY cohort_year = max(cohort_year) OVER () AND risk_score > 0.4"

OUTREACH_WORKLIST = f"""
    SELECT student_id, cohort_year, program_code, college, risk_band, risk_score, retention_probability,
           first_generation, pell_eligible, hs_gpa, unmet_need,
           row_number() OVER (ORDER BY risk_score DESC, student_id) AS row_rank
    FROM (FROM ({RISK_SCORES}) {_NEWEST_AT_RISK})
    JOIN (SELECT student_id, hs_gpa, unmet_need FROM students) USING (student_id)
    LEFT JOIN programs USING (program_code)
"""

OUTREACH_KPIS = f"""
    SELECT count(*) AS students_flagged, avg(risk_score) AS mean_risk_score,
           avg((pell_eligible IS NOT DISTINCT FROM 'Yes')::INT) AS pell_share
    FROM ({OUTREACH_WORKLIST})
"""

OUTREACH_REASONS = f"""
    SELECT student_id,
           row_number() OVER (PARTITION BY student_id ORDER BY attribution, feature)::INT AS reason_rank,
           feature, attribution, risk_score, risk_band
    FROM (FROM ({SAVED_MODEL_SCORES}) {_NEWEST_AT_RISK}) JOIN ({FEATURE_ATTRIBUTIONS}) USING (student_id)
    WHERE attribution < -1e-9
    QUALIFY reason_rank <= 3
"""

CONCERN_WEIGHTS = f"""
    WITH products AS (
        SELECT student_id,
               if(returned_year_2 = 1, 3, 1)::DOUBLE AS instruction_positive,
               instruction_positive AS career_value,
               if(returned_year_2 = 1, 1.5, 1)::DOUBLE AS neutral,
               leaver * if(hs_gpa < 3.2, 1.6, 1) AS instruction_negative,
               instruction_negative AS workload,
               leaver * if(unmet_need > 20000, 2.5, if(unmet_need > 10000, 1.5, 1)) AS financial_stress,
               leaver * if(first_generation = 'Yes', 1.8, 1) AS advising_support,
               leaver * if(first_generation = 'Yes', 1.6, 1) AS belonging
        FROM (SELECT *, if(returned_year_2 = 1, 1, 3)::DOUBLE AS leaver FROM ({STUDENTS_WITH_OUTCOMES}))
    )
    SELECT student_id, category, amount / sum(amount) OVER (PARTITION BY student_id) AS weight
    FROM (UNPIVOT products ON COLUMNS(* EXCLUDE (student_id)) INTO NAME category VALUE amount)
"""

NET_COST = f"""
    SELECT student_id,
           CASE WHEN cost IS NOT NULL THEN {round_half_even("least(greatest(cost, 0), 50000) / 100")} * 100 END AS net_cost,
           cost < 0 OR cost > 50000 AS clamped
    FROM (SELECT student_id, 62000 - institutional_aid - federal_aid AS cost FROM students)
"""
