"""DuckDB SQL equivalent of the eight standard reports as one long-format table, computed from the input tables."""

from yeartwo.plans import academics_sql, feedback_sql, retention_sql

# Each entry is (report name, query, two label expressions, space-separated measures).
_REPORTS = (
    (
        "retention_by_cohort",
        retention_sql.RETENTION_BY_COHORT,
        ("cohort_year", "NULL"),
        "cohort_n retained_n retention_rate_pct",
    ),
    (
        "retention_by_program",
        retention_sql.RETENTION_BY_PROGRAM,
        ("college", "program_name"),
        "cohort_n retention_rate_pct row_rank",
    ),
    (
        "retention_by_first_generation",
        retention_sql.RETENTION_BY_FIRST_GENERATION,
        ("first_generation", "NULL"),
        "cohort_n retention_rate_pct",
    ),
    (
        "first_term_gpa_by_pell",
        academics_sql.FIRST_TERM_GPA_BY_PELL,
        ("pell_eligible", "NULL"),
        "avg_term_gpa median_term_gpa stddev_term_gpa",
    ),
    (
        "retention_by_lms_quartile",
        academics_sql.RETENTION_BY_LMS_QUARTILE,
        ("lms_quartile", "NULL"),
        "n retention_rate_pct",
    ),
    (
        "rating_by_program",
        feedback_sql.RATING_BY_PROGRAM,
        ("program_code", "NULL"),
        "n_evals avg_rating row_rank",
    ),
    (
        "response_by_segment",
        feedback_sql.RESPONSE_BY_SEGMENT,
        ("first_generation", "pell_eligible"),
        "students evaluations avg_rating",
    ),
    (
        "retention_by_unmet_need",
        retention_sql.RETENTION_BY_UNMET_NEED,
        ("unmet_need_band", "NULL"),
        "band_order n retention_rate_pct",
    ),
)

REPORT_FIGURES = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, {label_1}::VARCHAR AS label_1, {label_2}::VARCHAR AS label_2,
               '{measure}' AS measure, {measure}::DOUBLE AS measure_value FROM ({query})"""
    for name, query, (label_1, label_2), measures in _REPORTS
    for measure in measures.split()
)
