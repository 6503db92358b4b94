"""Student attrition risk, computed from a source-provided probability, a scorecard or a saved tree model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yeartwo.functions.numeric import indicator, logistic
from yeartwo.ml import attribution
from yeartwo.ml.features import FeatureSpec
from yeartwo.ml.model_store import load_current_model
from yeartwo.ml.trees import TreeEnsemble
from yeartwo.operators.distributions import histogram
from yeartwo.operators.facets import facet_filter
from yeartwo.operators.ordering import with_band_order
from yeartwo.operators.quality import check_columns
from yeartwo.operators.rates import rate_by
from yeartwo.operators.scoring import (
    RISK_BANDS,
    RISK_COLUMNS,
    RISK_DIGITS,
    ScorecardTerm,
    scorecard,
    with_risk,
)
from yeartwo.plans.retention import EQUITY_FLAGS
from yeartwo.plans.views import (
    enrolled_students,
    roll_up_terms,
    students_with_outcomes,
    with_program,
)
from yeartwo.sources.results import RISK_SCORES
from yeartwo.sources.schemas import GIVEN_SCORE, OUTCOME, PROTECTED_ATTRIBUTES
from yeartwo.sources.tables import Tables

ACTUAL_OUTCOME = f"actual_{OUTCOME}"

# Baseline scorecard. Each coefficient is the change in retention log-odds per unit of the centred feature.
SCORECARD_INTERCEPT = 0.7
SCORECARD_TERMS = (
    ScorecardTerm("mean_term_gpa", 1.6, centre=2.7),
    ScorecardTerm("total_credits_earned", 0.04, centre=24),
    ScorecardTerm("mean_lms", 0.04, centre=6),
    ScorecardTerm("total_advising", 0.2),
    ScorecardTerm("ever_on_campus", 0.4),
    ScorecardTerm("unmet_need", -0.000035),
    ScorecardTerm("is_first_generation", -0.3),
    ScorecardTerm("is_pell_eligible", -0.15),
)


def build_risk_table(
    students: DataFrame, probability_col: str, *keep: str
) -> DataFrame:
    """Build the published risk table from scored students with a known outcome."""
    return with_risk(students, col(probability_col)).select(
        "student_id",
        "cohort_year",
        *PROTECTED_ATTRIBUTES,
        "program_code",
        *RISK_COLUMNS,
        col(OUTCOME).alias(ACTUAL_OUTCOME),
        *keep,
    )


def with_scorecard(students: DataFrame, name: str) -> DataFrame:
    """Add the scorecard probability as column ``name``. ``students`` must include the first-year measures."""
    flags = {f"is_{flag}": indicator(col(flag) == "Yes") for flag in EQUITY_FLAGS}
    return (
        students.withColumns(flags)
        .withColumn(name, scorecard(SCORECARD_INTERCEPT, SCORECARD_TERMS))
        .drop(*flags)
    )


def saved_trees(tables: Tables, results: str | None) -> TreeEnsemble:
    """Load the uncalibrated first-fold ensemble from ``results`` if set, otherwise the one in ``model_nodes``."""
    if results is None:
        return TreeEnsemble.from_table(tables.model_nodes)
    # Unlike its stored scores, a model can be used with a newer data load than the one it was trained on.
    return load_current_model(tables.spark, results).stages[-1].ensembles[0]


def with_tree_risk(students: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Add the ensemble's ``margin`` and the risk columns derived from it."""
    return with_risk(
        students.withColumn("margin", ensemble.margin(FeatureSpec())),
        logistic(col("margin")),
    )


def risk_scores(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Return risk scores and bands from the trained model if ``results`` is set, otherwise from ``GIVEN_SCORE``."""
    if results is not None:
        return Tables(spark, folder).results(results).read(RISK_SCORES)
    students = students_with_outcomes(Tables(spark, folder))
    return build_risk_table(students.filter(col(GIVEN_SCORE).isNotNull()), GIVEN_SCORE)


def risk_band_lift(
    spark: SparkSession,
    folder: str,
    results: str | None = None,
    split: str | None = None,
    cohorts: Sequence[int] = (),
    colleges: Sequence[str] = (),
) -> DataFrame:
    """Return the student count and observed retention rate for each risk band.

    Training rows greatly overstate how well a model's bands separate outcomes; ``split="test"`` excludes them.
    """
    scores = risk_scores(spark, folder, results)
    if split is not None:
        check_columns(scores.columns, required=["split"])
        scores = scores.filter(col("split") == split)
    if colleges:
        scores = with_program(scores, Tables(spark, folder))
    rates = rate_by(
        facet_filter(scores, {"cohort_year": cohorts, "college": colleges}),
        ["risk_band"],
        ACTUAL_OUTCOME,
    )
    return with_band_order(rates, "risk_band", RISK_BANDS)


def risk_histogram(
    spark: SparkSession, folder: str, results: str | None = None, bins: int = 40
) -> DataFrame:
    """Return an equal-width histogram of risk scores over their observed range."""
    return histogram(
        risk_scores(spark, folder, results), "risk_score", bins, RISK_DIGITS
    )


def retention_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's retention probability from fixed coefficients, or null if a measure is missing.

    This baseline is simple enough to verify by hand. It uses two protected attributes, which a trained
    model must never use as features.
    """
    tables = Tables(spark, folder)
    students = tables.students.join(roll_up_terms(tables.terms), "student_id", "left")
    return with_scorecard(students, "probability").select("student_id", "probability")


def score_saved_model(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Score every enrolled student with the saved ensemble, without retraining."""
    tables = Tables(spark, folder)
    scored = with_tree_risk(enrolled_students(tables), saved_trees(tables, results))
    return scored.select("student_id", "cohort_year", "margin", *RISK_COLUMNS)


def feature_attributions(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Decompose the saved ensemble's margin for each enrolled student into a base value and feature attributions."""
    tables = Tables(spark, folder)
    ensemble = saved_trees(tables, results)
    shap_values = attribution.attributions(
        enrolled_students(tables), ensemble, FeatureSpec()
    )
    return shap_values.withColumn("base_value", lit(attribution.base_value(ensemble)))


def feature_importance(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Rank the saved ensemble's features by mean absolute SHAP value over all enrolled students."""
    tables = Tables(spark, folder)
    return attribution.importance(
        enrolled_students(tables), saved_trees(tables, results), FeatureSpec()
    )


def importance_by_cohort(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Rank the saved ensemble's features within each cohort to show drift in feature importance."""
    tables = Tables(spark, folder)
    ensemble = saved_trees(tables, results)
    return attribution.importance(
        enrolled_students(tables), ensemble, FeatureSpec(), by="cohort_year"
    )


def attribution_summary(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Summarize the direction and magnitude of the saved ensemble's attributions, as in a SHAP summary plot.

    A positive ``value_correlation`` means that higher feature values tend to increase predicted retention.
    """
    tables = Tables(spark, folder)
    return attribution.summary(
        enrolled_students(tables), saved_trees(tables, results), FeatureSpec()
    )
