"""Sketch-based estimates stay within their documented error bounds of the exact result."""

import bisect
import random

import pytest

from tests.support import run_duckdb_query, pairwise_auc, sorted_rows
from yeartwo.operators.evaluation import approx_roc_auc
from yeartwo.plans import academics, feedback, monitoring
from yeartwo.plans.academics_sql import SORTED_FIRST_TERM_GRADES
from yeartwo.plans.feedback_sql import EXACT_RESPONDENTS
from yeartwo.plans.monitoring_sql import SCORES_BY_PROGRAM
from yeartwo.plans.views_sql import FIRST_YEAR_ROLLUP
from yeartwo.sources.literals import local_table


@pytest.fixture(params=["medium", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    estimate: float, sorted_values: list[float], quantile: float
) -> None:
    min_rank = bisect.bisect_left(sorted_values, estimate) + 1
    max_rank = bisect.bisect_right(sorted_values, estimate)
    tolerance = 0.01 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_gpa_quartiles(spark, folder):
    estimates = sorted_rows(academics.approx_gpa_quartiles(spark, folder))
    for row, (*group, values) in zip(
        estimates,
        sorted_rows(run_duckdb_query(folder, SORTED_FIRST_TERM_GRADES)),
        strict=True,
    ):
        assert row[:3] == (*group, len(values))
        for k, estimate in enumerate(row[3:], 1):
            assert_near_quantile(estimate, values, k / 4)


def test_engagement_quartiles(spark, folder):
    rows = sorted_rows(academics.approx_lms_quartiles(spark, folder))
    exact = sorted_rows(
        run_duckdb_query(
            folder, f"SELECT student_id, mean_lms FROM ({FIRST_YEAR_ROLLUP})"
        )
    )
    assert [row[:2] for row in rows] == exact
    distinct_cutoffs = {row[2:5] for row in rows}
    assert len(distinct_cutoffs) <= 1
    for cutoffs in distinct_cutoffs:
        for k, cutoff in enumerate(cutoffs, 1):
            assert_near_quantile(
                cutoff, sorted(mean for _, mean in exact if mean is not None), k / 4
            )
    for _, mean, *cutoffs, quartile in rows:
        assert quartile == (
            None if mean is None else 1 + sum(cutoff < mean for cutoff in cutoffs)
        )


def test_respondent_counts(spark, folder):
    estimates = sorted_rows(feedback.approx_respondents(spark, folder))
    for row, exact in zip(
        estimates, sorted_rows(run_duckdb_query(folder, EXACT_RESPONDENTS)), strict=True
    ):
        assert row[:3] == exact[:3] and abs(row[3] - exact[3]) <= max(
            2, 0.05 * exact[3]
        )


def test_roc_auc_per_program(spark, folder):
    estimates = sorted_rows(monitoring.approx_group_auc(spark, folder))
    for row, (program, pairs) in zip(
        estimates, sorted_rows(run_duckdb_query(folder, SCORES_BY_PROGRAM)), strict=True
    ):
        labels, scores = zip(*pairs, strict=True)
        assert row == (
            program,
            len(labels),
            sum(labels),
            pytest.approx(pairwise_auc(labels, scores), abs=0.005),
        )


def test_roc_auc_with_clustered_scores_class_imbalance_and_single_class(spark):
    rng = random.Random(3)
    groups = {
        "clustered": [(y, 0.5 + (y + 2 * rng.random()) * 1e-9) for y in [0, 1] * 400],
        "rare": [(0, 0.3), (0, 0.8), (0, 0.81)]
        + [(1, round(rng.random(), 1)) for _ in range(500)],
        "returners": [(1, 0.2), (1, 0.9)],
        "leavers": [(0, 0.2)],
    }
    data = [(group, *pair) for group, pairs in groups.items() for pair in pairs]
    estimates_df = approx_roc_auc(
        local_table(spark, data, "g string, y int, p double"), "y", "p", ["g"]
    )
    exact = {
        group: pairwise_auc(*zip(*pairs, strict=True))
        for group, pairs in groups.items()
    }
    assert {row.g: row.roc_auc for row in estimates_df.collect()} == pytest.approx(
        exact, abs=0.005
    )
