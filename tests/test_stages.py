"""End-to-end tests for the pipeline stages and the commands that read their results."""

import json
from pathlib import Path

import numpy as np
import pytest
from tests.support import column, run_duckdb_query, in_force, read_result, sorted_rows
from yeartwo.jobs import publish
from yeartwo.plans import retention, sentiment
from yeartwo.plans.risk_sql import RISK_SCORES
from yeartwo.plans.sentiment_sql import (
    SENTIMENT_VS_RETENTION,
    STUDENT_SENTIMENT,
    VOICE_OF_STUDENT,
)
from yeartwo.plans.views_sql import COHORT_VIEW, MODELING_TABLE, STUDENT_VIEW
from yeartwo.sources import results as stage_results
from yeartwo.sources.literals import local_table
from yeartwo.sources.results import Results


def get_file_mtimes(*folders: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for folder in folders
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_filters_apply_to_outreach_list_and_cohort_overview(spark, odd, tmp_path):
    publish.advisor_outreach_list(
        spark, odd, str(tmp_path), cohorts=[2022], bands=[], colleges=["Science"]
    )
    expected_sql = f"""
        SELECT student_id FROM ({RISK_SCORES}) JOIN programs USING (program_code)
        WHERE cohort_year = 2022 AND college = 'Science' ORDER BY risk_score DESC, student_id
    """
    assert (
        list(read_result(tmp_path / "advisor_outreach").student_id)
        == run_duckdb_query(odd, expected_sql)["student_id"].to_pylist()
    )
    overall_row = (
        retention.cohort_overview(spark, odd, [2022])
        .filter("breakdown = 'all'")
        .first()
    )
    assert (
        overall_row.n
        == run_duckdb_query(
            odd, f"FROM ({COHORT_VIEW}) WHERE cohort_year = 2022"
        ).num_rows
    )
    assert sorted_rows(retention.cohort_overview(spark, odd, [1999])) == [
        ("all", "all", 0, None, None, None)
    ]


def test_formatted_audit_includes_both_selection_rates(spark, tmp_path):
    audit = stage_results.FAIRNESS_AUDIT
    row = ("gender", "F", 1200, 0.8204, 0.9126, 0.0874, None, 0.04567, 0.7)
    Results(spark, str(tmp_path)).write(
        audit.name, local_table(spark, [row], audit.spec.ddl)
    )
    assert sorted_rows(publish.transparency_text(spark, str(tmp_path))) == [
        ("gender", "F", "1,200", "82.0%", "91.3%", "8.7%", "—", "4.57%", "70.0%")
    ]
