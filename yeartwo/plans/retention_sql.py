"""DuckDB SQL equivalents of the retention reports, run against the input tables."""

from yeartwo.plans.views_sql import COHORT_VIEW, STUDENT_VIEW, STUDENTS_WITH_OUTCOMES

RATE = "sum(returned_year_2)::DOUBLE / count(*)"
RETENTION_RATE_PCT = f"round({RATE} * 100 * 10) / 10"

RETENTION_BY_COHORT = f"""
    SELECT cohort_year, count(*) AS cohort_n, sum(returned_year_2)::BIGINT AS retained_n,
           {RETENTION_RATE_PCT} AS retention_rate_pct
    FROM retention_outcomes GROUP BY ALL
"""

RETENTION_BY_PROGRAM = f"""
    SELECT *, row_number() OVER (ORDER BY retention_rate_pct DESC, college, program_name)::INT AS row_rank
    FROM (
        SELECT college, program_name, count(*) AS cohort_n, {RETENTION_RATE_PCT} AS retention_rate_pct
        FROM ({COHORT_VIEW}) GROUP BY ALL
    )
"""

RETENTION_BY_FIRST_GENERATION = f"""
    SELECT first_generation, count(*) AS cohort_n, {RETENTION_RATE_PCT} AS retention_rate_pct
    FROM ({STUDENTS_WITH_OUTCOMES}) GROUP BY ALL
"""

RETENTION_BY_UNMET_NEED = f"""
    SELECT ['0-5k', '5-15k', '15-25k', '25k+'][band_order] AS unmet_need_band, band_order, count(*) AS n,
           {RETENTION_RATE_PCT} AS retention_rate_pct
    FROM (
        SELECT returned_year_2,
               (4 - len(list_filter([5000, 15000, 25000], lambda cut: unmet_need < cut)))::INT AS band_order
        FROM ({STUDENTS_WITH_OUTCOMES})
    )
    GROUP BY ALL
"""

_LATEST_COHORT_OUTCOMES = (
    "SELECT * FROM retention_outcomes QUALIFY cohort_year = max(cohort_year) OVER ()"
)

LATEST_COHORT_HEADLINE = f"""
    SELECT max(cohort_year) AS cohort_year, count(*) AS cohort_n, {RETENTION_RATE_PCT} AS retention_pct
    FROM ({_LATEST_COHORT_OUTCOMES})
"""

LATEST_COHORT_EQUITY = f"""
    SELECT first_generation, pell_eligible, count(*) AS n, {RETENTION_RATE_PCT} AS retention_pct
    FROM ({_LATEST_COHORT_OUTCOMES}) JOIN students USING (student_id) GROUP BY ALL
"""

COHORT_COLLEGE_TREND = f"""
    SELECT cohort_year, college, count(*) AS n, {RATE} AS retention_rate FROM ({STUDENT_VIEW}) GROUP BY ALL
"""

EQUITY_GAPS = f"""
    WITH rates AS (
        SELECT first_generation, pell_eligible, count(*) AS n, {RATE} AS retention_rate
        FROM ({STUDENT_VIEW}) GROUP BY ALL
    ), neither AS (
        SELECT retention_rate FROM rates WHERE first_generation = 'No' AND pell_eligible = 'No'
    )
    SELECT *, retention_rate - (FROM neither) AS gap FROM rates
"""

_OVERVIEW_METRICS = f"""
    count(*) AS n, {RATE} AS retention_rate,
    avg((pell_eligible IS NOT DISTINCT FROM 'Yes')::INT) AS pell_share,
    avg((first_generation IS NOT DISTINCT FROM 'Yes')::INT) AS first_generation_share
"""

COHORT_OVERVIEW = f"""
    WITH in_view AS ({COHORT_VIEW})
    SELECT 'all' AS breakdown, 'all' AS group_value, {_OVERVIEW_METRICS} FROM in_view
""" + "".join(
    f"""
    UNION ALL
    SELECT '{column}', {column}::VARCHAR, {_OVERVIEW_METRICS}
    FROM in_view WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for column in (
        "cohort_year",
        "college",
        "first_generation",
        "pell_eligible",
        "gender",
    )
)

FACET_VALUES = f"""
    WITH in_view AS ({COHORT_VIEW})
    SELECT 'cohort_year' AS facet, cohort_year::VARCHAR AS facet_value,
           row_number() OVER (ORDER BY cohort_year)::INT AS row_rank
    FROM in_view GROUP BY cohort_year
    UNION ALL
    SELECT 'college', college, row_number() OVER (ORDER BY college)::INT FROM in_view GROUP BY college
"""
