"""Model monitoring against observed outcomes: ranking quality, calibration and fairness.

Most of these plans evaluate the probability provided in the outcomes table. The underlying operators accept any
table of labels and probabilities, and the training job also runs them on its holdout set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yeartwo.functions.numeric import logistic, round_half_even
from yeartwo.ml.calibration import calibration_table
from yeartwo.ml.disparities import explain_gaps
from yeartwo.ml.features import NUMERIC_FEATURES, FeatureSpec
from yeartwo.ml.trees import TreeEnsemble
from yeartwo.operators import evaluation, fairness
from yeartwo.operators.distributions import drift
from yeartwo.operators.scoring import RISK_DIGITS
from yeartwo.plans.risk import ACTUAL_OUTCOME, risk_scores, saved_trees, with_scorecard
from yeartwo.plans.views import enrolled_students, students_with_outcomes
from yeartwo.sources.results import METRICS
from yeartwo.sources.schemas import GIVEN_SCORE, OUTCOME, PROTECTED_ATTRIBUTES
from yeartwo.sources.tables import Tables


def score_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with ROC AUC, average precision, Brier score and confusion matrix counts at threshold 0.5."""
    metrics = evaluation.binary_metrics(
        Tables(spark, folder).outcomes, OUTCOME, GIVEN_SCORE
    )
    return metrics.select(*METRICS.spec.columns)


def score_metrics_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranking and error metrics per cohort to detect score drift."""
    metrics = evaluation.binary_metrics(
        Tables(spark, folder).outcomes, OUTCOME, GIVEN_SCORE, ["cohort_year"]
    )
    return metrics.select(
        "cohort_year", "n", "positive_rate", "mean_score", "brier", "roc_auc", "pr_auc"
    )


def calibration_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and actual retention per cohort in ten equal-width probability bins."""
    return evaluation.calibration_curve(
        Tables(spark, folder).outcomes, OUTCOME, GIVEN_SCORE, ["cohort_year"]
    )


def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full ROC and precision-recall table, with the number of students flagged at each threshold."""
    return evaluation.threshold_table(
        Tables(spark, folder).outcomes, OUTCOME, GIVEN_SCORE
    )


def isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Map each distinct score to a calibrated probability using isotonic regression."""
    return calibration_table(
        Tables(spark, folder).outcomes, OUTCOME, GIVEN_SCORE
    ).select(
        "score",
        (col("positives") + col("negatives")).alias("n"),
        col("positives").alias("retained_n"),
        "calibrated",
    )


def fairness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute selection rates, error rates and ROC AUC for each protected group with at least 30 students."""
    students = students_with_outcomes(Tables(spark, folder))
    return fairness.audit(students, PROTECTED_ATTRIBUTES, OUTCOME, GIVEN_SCORE)


def fairness_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% confidence intervals for each protected group's ROC AUC, selection rate and error rates.

    The intervals help distinguish real gaps from sampling noise.
    """
    students = students_with_outcomes(Tables(spark, folder))
    return fairness.audit_intervals(
        students, PROTECTED_ATTRIBUTES, OUTCOME, GIVEN_SCORE
    )


def fairness_gaps(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Compute each protected group's gaps to the largest group, with confidence intervals and a significance flag.

    If ``results`` is set, evaluate the trained model's stored scores, excluding students in the training set.
    """
    if results is None:
        students = students_with_outcomes(Tables(spark, folder))
        return fairness.audit_gaps(students, PROTECTED_ATTRIBUTES, OUTCOME, GIVEN_SCORE)
    scores = risk_scores(spark, folder, results)
    holdout = scores.filter("split = 'test'") if "split" in scores.columns else scores
    return fairness.audit_gaps(
        holdout, PROTECTED_ATTRIBUTES, ACTUAL_OUTCOME, "retention_probability"
    )


def gap_attributions(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Break down the saved tree ensemble's score gap between each protected group and other students by feature."""
    tables = Tables(spark, folder)
    return explain_gaps(
        enrolled_students(tables),
        saved_trees(tables, results),
        FeatureSpec(),
        PROTECTED_ATTRIBUTES,
    )


def parity_gaps_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the largest between-group gaps in selection and error rates per cohort and protected attribute."""
    students = students_with_outcomes(Tables(spark, folder))
    return fairness.parity_gaps(
        students, PROTECTED_ATTRIBUTES, OUTCOME, GIVEN_SCORE, ["cohort_year"]
    )


def approx_group_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ROC AUC to within 0.005, without sorting, for each program with at least 30 students."""
    students = students_with_outcomes(Tables(spark, folder)).filter(
        col("program_code").isNotNull()
    )
    return (
        evaluation.approx_roc_auc(students, OUTCOME, GIVEN_SCORE, ["program_code"])
        .filter(col("n") >= fairness.MIN_GROUP_SIZE)
        .withColumnRenamed("positives", "retained_n")
    )


def compare_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the provided, scorecard and saved tree ensemble scores on students who have all three.

    A trained model must outperform the scorecard baseline to justify its lower interpretability.
    Probabilities are compared at their published precision of four decimal places.
    """
    tables = Tables(spark, folder)
    students = with_scorecard(enrolled_students(tables), "scorecard").join(
        tables.outcomes, "student_id"
    )
    scores = {
        "given": col(GIVEN_SCORE),
        "scorecard": col("scorecard"),
        "saved_trees": logistic(
            TreeEnsemble.from_table(tables.model_nodes).margin(FeatureSpec())
        ),
    }
    rounded = students.dropna(subset=[GIVEN_SCORE, "scorecard"]).select(
        OUTCOME,
        *[
            round_half_even(score, RISK_DIGITS).alias(name)
            for name, score in scores.items()
        ]
    )
    metrics = evaluation.binary_metrics(
        rounded.unpivot(OUTCOME, list(scores), "model", "p"), OUTCOME, "p", ["model"]
    )
    return metrics.select(
        "model", "n", "positive_rate", "mean_score", "brier", "roc_auc", "pr_auc"
    )


def feature_drift_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each numeric feature relative to the previous cohort.

    No labels are required, so drift in the latest cohort is detectable a year before outcome metrics are available.
    """
    return drift(
        enrolled_students(Tables(spark, folder)), NUMERIC_FEATURES, "cohort_year"
    )
