"""Test reports against hand-calculated results for six synthetic students."""

import math
from datetime import datetime

import pytest

from tests.support import sorted_rows, write_tables
from yeartwo.jobs.worksheets import bi_worksheets
from yeartwo.plans import (
    academics,
    feedback,
    monitoring,
    outreach,
    retention,
    risk,
    sentiment,
    views,
)
from yeartwo.sources.literals import local_table
from yeartwo.sources.schemas import CONTACTS

FIELDS = (
    "student_id",
    "cohort_year",
    "program_code",
    "first_generation",
    "pell_eligible",
    "unmet_need",
    "hs_gpa",
)
# Each entry: student record, first-term GPA, weekly logins, given score, retention outcome, ratings.
STUDENTS = [
    (("S1", 2021, "BIO", "No", "No", 0.0, 4.0), 4.0, 9, 0.9, 1, [5, 4]),
    (("S2", 2021, "BIO", "No", "No", 5000.0, 3.0), 3.0, 7, 0.8, 1, [4]),
    (("S3", 2021, "ART", "Yes", "Yes", 14999.0, 2.0), 2.0, 1, 0.3, 0, [1, 2, 2]),
    (("S4", 2022, "ART", "Yes", "Yes", 15000.0, 4.0), 3.0, 3, 0.5, 1, []),
    (("S5", 2022, "ART", "No", "No", 25000.0, None), 1.0, 2, 0.7, 0, [3]),
    (("S6", 2022, "???", "Yes", "No", 30000.0, 4.0), 3.5, 5, None, 0, [5]),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    terms, outcomes, evaluations = [], [], []
    for (student_id, year, *_), gpa, logins, score, returned, ratings in STUDENTS:
        terms.append((student_id, year, "Fall", 1, gpa, 24, 24, logins, 0, 0))
        outcomes.append((student_id, year, score, returned))
        for rating in ratings:
            comment = "good" if rating > 3 else "bad"
            evaluations.append(
                (
                    len(evaluations),
                    student_id,
                    year,
                    "Fall",
                    "C1",
                    rating,
                    comment,
                    None,
                )
            )
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        students=[dict(zip(FIELDS, record, strict=True)) for record, *_ in STUDENTS],
        programs=[("BIO", "Biology", "Science"), ("ART", "Art", "Arts")],
        term_enrollment=terms,
        retention_outcomes=outcomes,
        course_evaluations=evaluations,
        sentiment_lexicon=[("good", "term", 1.0), ("bad", "term", -1.0)],
        # A single decision stump: -1 if hs_gpa is null or below 3.5, otherwise 3. Its expected value is 0.
        model_nodes=[
            (1, 0, 1, "hs_gpa", 3.5, True, 0.0, 4),
            (2, 0, 2, "leaf", 0.0, False, -1.0, 3),
            (3, 0, 3, "leaf", 0.0, False, 3.0, 1),
        ],
    )


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


EXPECTED_REPORTS = {
    retention.retention_by_cohort: [(2021, 3, 2, 66.7), (2022, 3, 1, 33.3)],
    retention.retention_by_program: [
        ("Arts", "Art", 3, 33.3, 2),
        ("Science", "Biology", 2, 100.0, 1),
    ],
    retention.retention_by_first_generation: [("No", 3, 66.7), ("Yes", 3, 33.3)],
    academics.first_term_gpa_by_pell: [
        ("No", 2.875, 3.25, 1.315),
        ("Yes", 2.5, 2.5, 0.707),
    ],
    academics.retention_by_lms_quartile: [
        (1, 2, 0.0),
        (2, 2, 50.0),
        (3, 1, 100.0),
        (4, 1, 100.0),
    ],
    feedback.rating_by_program: [
        ("ART", "Art", 4, 2.0, 2),
        ("BIO", "Biology", 3, 4.33, 1),
    ],
    feedback.response_by_segment: [
        ("No", "No", 3, 4, 4.0),
        ("Yes", "No", 1, 1, 5.0),
        ("Yes", "Yes", 1, 3, 1.67),
    ],
    retention.retention_by_unmet_need: [
        ("0-5k", 1, 1, 100.0),
        ("15-25k", 3, 1, 100.0),
        ("25k+", 4, 2, 0.0),
        ("5-15k", 2, 2, 50.0),
    ],
    risk.attribution_summary: [
        ("hs_gpa", -1.0, 1.0, 3.0, 7.2 / math.sqrt(3.2 * 19.2), -1.0)
    ],
}


@pytest.mark.parametrize("report", EXPECTED_REPORTS, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(spark, folder, report):
    assert sorted_rows(report(spark, folder)) == approx_rows(EXPECTED_REPORTS[report])


def test_student_view_excludes_unknown_programs(spark, folder):
    view_df = views.student_view(spark, folder).select(
        "student_id", "college", "mean_term_gpa", "returned_year_2"
    )
    assert sorted_rows(view_df) == [
        ("S1", "Science", 4.0, 1),
        ("S2", "Science", 3.0, 1),
        ("S3", "Arts", 2.0, 0),
        ("S4", "Arts", 3.0, 1),
        ("S5", "Arts", 1.0, 0),
    ]


def test_scores_are_compared_on_the_same_five_students(spark, folder):
    metrics = (
        monitoring.compare_scores(spark, folder)
        .select("model", "n", "roc_auc", "pr_auc", "brier")
        .collect()
    )
    assert sorted(row[:4] for row in metrics) == approx_rows(
        [
            ("given", 5, 5 / 6, (1 + 1 + 3 / 4) / 3),
            ("saved_trees", 5, 5 / 6, (2 + 3 / 5) / 3),
            ("scorecard", 5, 1.0, 1.0),
        ]
    )
    assert min(metrics).brier == pytest.approx((0.01 + 0.04 + 0.09 + 0.25 + 0.49) / 5)


def test_drift_is_scaled_by_previous_cohort_stddev(spark, folder):
    assert sorted_rows(
        monitoring.feature_drift_by_cohort(spark, folder).filter("feature = 'hs_gpa'")
    ) == approx_rows(
        [
            ("hs_gpa", 2021, 3, 0.0, 3.0, 1.0, None),
            ("hs_gpa", 2022, 3, 1 / 3, 4.0, 0.0, 1.0),
        ]
    )


def test_filters_apply_to_all_four_worksheets(spark, folder):
    filters = {"cohorts": [2022], "colleges": ["Arts"]}
    assert sorted_rows(retention.cohort_college_trend(spark, folder, **filters)) == [
        (2022, "Arts", 2, 0.5)
    ]
    gaps_df = retention.equity_gaps(spark, folder, **filters)
    assert sorted_rows(gaps_df) == [("No", "No", 1, 0, 0), ("Yes", "Yes", 1, 1, 1)]
    assert sorted_rows(risk.risk_band_lift(spark, folder, **filters)) == [
        ("Elevated", 3, 1, 1),
        ("Moderate", 2, 1, 0),
    ]
    bins_df = sentiment.retention_by_sentiment_bin(spark, folder, **filters)
    assert sorted_rows(bins_df) == [(-3, -0.3, 1, 0), (None, None, 1, 1)]

    worksheet_rows = [
        ("equity", "No", "No", 1, 0, 0),
        ("equity", "Yes", "Yes", 1, 1, 1),
        ("trend", "2022", "Arts", 2, 0.5, None),
        ("triage", "Elevated", None, 1, 1, None),
        ("triage", "Moderate", None, 1, 0, None),
        ("voice", "-3", None, 1, 0, None),
        ("voice", None, None, 1, 1, None),
    ]
    expected = [
        (cohort, college, *row)
        for cohort in (2022, None)
        for college in ("Arts", None)
        for row in worksheet_rows
    ]
    assert sorted_rows(bi_worksheets(spark, folder, **filters)) == expected


def test_students_are_assigned_to_first_contact_arm(spark, folder):
    early = datetime(2023, 1, 1)
    late = datetime(2023, 2, 1)
    contacts = [
        ("S1", "call", early),
        ("S1", "none", late),
        ("S2", "none", late),
        ("S2", "call", None),
    ]
    contacts += [("S9", "call", late)]
    contacts += [
        ("S3", "none", early),
        ("S3", "call", early),
        ("S5", "none", early),
        *[("S6", "none", late)] * 2,
    ]
    effect_df = outreach.contact_effect(
        local_table(spark, contacts, CONTACTS.ddl), folder, control="none"
    )
    assert sorted_rows(effect_df) == approx_rows(
        [
            ("call", "All", 2, 2, 1 / 2, 1 / 6, math.sqrt(1 / 8 + 2 / 27)),
            ("call", "High", 1, 1, 0, None, None),
            ("call", "Low", 1, 1, 1, 0, 0),
            ("none", "All", 3, 0, 1 / 3, None, None),
            ("none", "Low", 1, 0, 1, None, None),
            ("none", "Moderate", 1, 0, 0, None, None),
            ("none", "Unscored", 1, 0, 0, None, None),
        ]
    )
