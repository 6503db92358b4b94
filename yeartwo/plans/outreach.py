"""Advisor outreach plans: at-risk worklists, risk explanations and interventions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sqrt,
    struct,
    when,
)

from yeartwo.functions.hashing import weighted_choice
from yeartwo.functions.numeric import clamp, round_half_even, share
from yeartwo.ml.attribution import main_reasons
from yeartwo.ml.features import FeatureSpec
from yeartwo.operators.facets import filter_latest, facet_filter
from yeartwo.operators.joins import enrich
from yeartwo.operators.ordering import with_rank
from yeartwo.operators.scoring import rule_weights, with_risk
from yeartwo.plans.risk import risk_scores, saved_trees, with_tree_risk
from yeartwo.plans.views import enrolled_students, students_with_outcomes, with_program
from yeartwo.sources.results import RISK_SCORES
from yeartwo.sources.schemas import GIVEN_SCORE, OUTCOME
from yeartwo.sources.tables import Tables

AT_RISK_BANDS = ("Elevated", "High")
OUTREACH_ARMS = {"advisor_call": 5, "aid_counselling": 3, "control": 2}

WORKLIST_COLUMNS = (
    "student_id",
    "cohort_year",
    "program_code",
    "college",
    "risk_band",
    "risk_score",
    "retention_probability",
    "first_generation",
    "pell_eligible",
    "hs_gpa",
    "unmet_need",
)

# Feedback categories, and the weight multipliers applied when a student matches each condition.
_NON_NEGATIVE_CONCERNS = ("instruction_positive", "career_value", "neutral")
_NEGATIVE_CONCERNS = (
    "instruction_negative",
    "workload",
    "financial_stress",
    "advising_support",
    "belonging",
)
CONCERNS = _NON_NEGATIVE_CONCERNS + _NEGATIVE_CONCERNS
CONCERN_RULES = {
    "returned_year_2 = 1": {
        "instruction_positive": 3,
        "career_value": 3,
        "neutral": 1.5,
    },
    "returned_year_2 = 0": dict.fromkeys(_NEGATIVE_CONCERNS, 3),
    "unmet_need > 20000": {"financial_stress": 2.5},
    "unmet_need > 10000 AND unmet_need <= 20000": {"financial_stress": 1.5},
    "first_generation = 'Yes'": {"advising_support": 1.8, "belonging": 1.6},
    "hs_gpa < 3.2": {"instruction_negative": 1.6, "workload": 1.6},
}


def _flagged_students(
    tables: Tables,
    results: str | None,
    cohorts: Sequence[int] | None,
    bands: Sequence[str],
    colleges: Sequence[str],
) -> DataFrame:
    if results is None:
        scored = with_risk(
            students_with_outcomes(tables).filter(col(GIVEN_SCORE).isNotNull()),
            col(GIVEN_SCORE),
        )
    else:
        stored_scores = tables.results(results).read(RISK_SCORES)
        scored = enrich(
            stored_scores, tables.students, "student_id", ["hs_gpa", "unmet_need"]
        )
    if cohorts is None:
        scored = filter_latest(scored, "cohort_year")
    scored = with_program(scored, tables, "left")
    return facet_filter(
        scored, {"cohort_year": cohorts, "risk_band": bands, "college": colleges}
    )


def outreach_worklist(
    spark: SparkSession,
    folder: str,
    results: str | None = None,
    cohorts: Sequence[int] | None = None,
    bands: Sequence[str] = AT_RISK_BANDS,
    colleges: Sequence[str] = (),
) -> DataFrame:
    """Rank all flagged students by descending risk score, with no row limit.

    Uses the trained model's scores if ``results`` is set, otherwise the provided scores. Defaults to the
    latest scored cohort; an empty list of cohorts, bands or colleges disables that filter.
    """
    flagged = _flagged_students(
        Tables(spark, folder), results, cohorts, bands, colleges
    )
    return with_rank(
        flagged.select(*WORKLIST_COLUMNS), [desc("risk_score"), "student_id"]
    )


def outreach_kpis(
    spark: SparkSession,
    folder: str,
    results: str | None = None,
    cohorts: Sequence[int] | None = None,
    bands: Sequence[str] = AT_RISK_BANDS,
    colleges: Sequence[str] = (),
) -> DataFrame:
    """Return one row with the student count, mean risk and Pell share of the worklist for the same arguments."""
    return _flagged_students(
        Tables(spark, folder), results, cohorts, bands, colleges
    ).select(
        count("*").alias("students_flagged"),
        avg("risk_score").alias("mean_risk_score"),
        share(col("pell_eligible") == "Yes").alias("pell_share"),
    )


def outreach_reasons(
    spark: SparkSession, folder: str, results: str | None = None, reasons: int = 3
) -> DataFrame:
    """Return the saved tree ensemble's most negative feature attributions per at-risk student in the latest cohort."""
    tables = Tables(spark, folder)
    ensemble = saved_trees(tables, results)
    scored = with_tree_risk(
        filter_latest(enrolled_students(tables), "cohort_year"), ensemble
    )
    at_risk = facet_filter(scored, {"risk_band": AT_RISK_BANDS})
    return main_reasons(
        at_risk, ensemble, FeatureSpec(), reasons, keep=["risk_score", "risk_band"]
    )


def outreach_arms(
    spark: SparkSession,
    folder: str,
    weights: Mapping[str, float] = OUTREACH_ARMS,
    seed: int = 42,
) -> DataFrame:
    """Assign experiment arms by a seeded hash of the student ID, so new students don't change existing assignments."""
    arm = weighted_choice(weights, seed, "student_id")
    return Tables(spark, folder).students.select("student_id", arm.alias("arm"))


def contact_effect(
    contacts: DataFrame,
    folder: str,
    control: str = "control",
    results: str | None = None,
) -> DataFrame:
    """Compare each arm's retention rate with the control arm's, overall (``All``) and per risk band.

    ``contacts`` is a log of ``student_id``, ``arm`` and ``contacted_at``; rows with a null in any of these are
    dropped. Each student with an outcome is assigned to the arm of their earliest contact, regardless of later
    contacts, with ties broken alphabetically. ``crossover_n`` counts students also contacted in another arm.
    ``std_error`` is the standard error of ``effect``.
    """
    spark = contacts.sparkSession
    rate = col("retention_rate")
    assignments = (
        contacts.dropna(subset=["student_id", "arm", "contacted_at"])
        .groupBy("student_id")
        .agg(
            F.min(struct("contacted_at", "arm"))["arm"].alias("arm"),
            (F.min("arm") < F.max("arm")).alias("crossed"),
        )
    )
    students = assignments.join(
        students_with_outcomes(Tables(spark, folder)), "student_id"
    )
    rates = (
        enrich(
            students, risk_scores(spark, folder, results), "student_id", ["risk_band"]
        )
        .withColumn(
            "risk_band",
            explode(array(lit("All"), coalesce("risk_band", lit("Unscored")))),
        )
        .groupBy("arm", "risk_band")
        .agg(
            count("*").alias("n"),
            count_if("crossed").alias("crossover_n"),
            avg(OUTCOME).alias("retention_rate"),
        )
    )

    def get_control_value(metric: Column) -> Column:
        control_value = F.max(when(col("arm") == control, metric)).over(
            Window.partitionBy("risk_band")
        )
        return when(col("arm") != control, control_value)

    variance = rate * (1 - rate) / col("n")
    return rates.withColumns(
        {
            "effect": rate - get_control_value(rate),
            "std_error": sqrt(variance + get_control_value(variance)),
        }
    )


def concern_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each student's rule-based probabilities for the eight feedback categories."""
    return rule_weights(
        students_with_outcomes(Tables(spark, folder)),
        "student_id",
        CONCERNS,
        CONCERN_RULES,
    )


def net_cost(
    spark: SparkSession,
    folder: str,
    cost_of_attendance: float = 62_000.0,
    ceiling: float = 50_000.0,
) -> DataFrame:
    """Compute each student's cost after aid, clamped to ``[0, ceiling]`` and rounded to the nearest hundred."""
    cost = cost_of_attendance - col("institutional_aid") - col("federal_aid")
    return Tables(spark, folder).students.select(
        "student_id",
        round_half_even(clamp(cost, 0.0, ceiling), -2).alias("net_cost"),
        (~cost.between(0, ceiling)).alias("clamped"),
    )
