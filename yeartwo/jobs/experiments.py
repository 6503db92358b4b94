"""Retention model experiments: hyperparameter tuning and feature set comparison."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from yeartwo.functions.numeric import logistic
from yeartwo.ml.boosting import FITS_AT_ONCE, BoostingSettings, fit_boosted
from yeartwo.ml.calibrated import CalibratedBoosting
from yeartwo.ml.features import FeatureSpec
from yeartwo.ml.model_store import publish_model
from yeartwo.operators.evaluation import binary_metrics, roc_auc_gain
from yeartwo.operators.fairness import audit
from yeartwo.operators.joins import enrich, union_all
from yeartwo.operators.sampling import stratified_split, three_way_split
from yeartwo.plans.sentiment import first_year_feedback
from yeartwo.plans.views import modeling_table
from yeartwo.session import checkpoint, new_run_folder, run_concurrently
from yeartwo.sources import files
from yeartwo.sources.results import FAIRNESS_AUDIT, Results
from yeartwo.sources.schemas import OUTCOME, PROTECTED_ATTRIBUTES

# Default hyperparameter candidates, as (n_trees, max_depth) pairs.
CANDIDATES = ((100, 2), (200, 3), (400, 4))
FEEDBACK_FEATURES = ("mean_rating", "mean_sentiment", "share_negative")
AUC_GAIN = "auc_gain"


class _Trial(NamedTuple):
    n_trees: int
    max_depth: int
    model: PipelineModel
    brier: float | None


def tune(
    spark: SparkSession,
    warehouse: str,
    model_folder: str,
    candidates: Sequence[tuple[int, int]] = CANDIDATES,
    spec: FeatureSpec = FeatureSpec(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit each candidate on the same training split and publish the best model on the validation split.

    Selects the lowest Brier score, breaking ties by fewest trees. The 25% test split is not used for selection, so
    its metrics stay unbiased. Returns each student's predicted probability for every candidate. The best model is
    reloaded from storage before scoring, as it would be in production.
    """
    if not candidates:
        raise ValueError("There must be a candidate to try.")
    split_df = three_way_split(
        modeling_table(spark, warehouse), spec.label, spec.key, seed=settings.seed
    )
    estimator = CalibratedBoosting(spec, settings, fold_column="fold")
    squared_error = (col("probability") - col(spec.label)) ** 2
    candidates = sorted(set(candidates))
    param_maps = [
        {estimator.n_trees: n_trees, estimator.max_depth: max_depth}
        for n_trees, max_depth in candidates
    ]
    model_iterator = estimator.fitMultiple(
        split_df.filter("split = 'train'"), param_maps
    )

    def run_trial() -> _Trial:
        index, stage = next(model_iterator)
        model = PipelineModel([stage])
        [brier] = (
            model.transform(split_df.filter("split = 'validation'"))
            .agg(avg(squared_error))
            .first()
        )
        return _Trial(*candidates[index], model, brier)

    trials = run_concurrently(spark, [run_trial] * len(candidates), FITS_AT_ONCE)
    trials.sort(key=lambda trial: (trial.n_trees, trial.max_depth))
    best_trial = min(trials, key=lambda trial: trial.brier or 0)
    reloaded_model = PipelineModel.load(
        publish_model(spark, best_trial.model, model_folder)
    )

    def score_trial(trial: _Trial) -> DataFrame:
        model = reloaded_model if trial is best_trial else trial.model
        return model.transform(split_df).select(
            spec.key,
            lit(trial.n_trees).alias("n_trees"),
            lit(trial.max_depth).alias("max_depth"),
            *[spec.label, "split", "probability"],
            lit(trial.brier).cast("double").alias("validation_brier"),
            lit(trial is best_trial).alias("is_best"),
        )

    return union_all(map(score_trial, trials))


def compare_features(
    df: DataFrame,
    specs: Mapping[str, FeatureSpec],
    output: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compare two named feature sets by fitting and evaluating boosted trees on the same train/test split.

    Writes each model's metrics and fairness audit under its name, along with the second model's ROC AUC gain and
    its confidence interval. Returns ``df`` with ``split``, each ``<name>_probability``, and ``auc_gain`` added.
    """
    spark = df.sparkSession
    results = Results(df.sparkSession, output)
    df = stratified_split(df, OUTCOME, "student_id", seed=settings.seed).drop("fold")
    fit_tasks = [
        partial(fit_boosted, df.filter("split = 'train'"), spec, settings)
        for spec in specs.values()
    ]
    models = {
        name: ensemble
        for name, (_, ensemble) in zip(
            specs, run_concurrently(spark, fit_tasks), strict=True
        )
    }
    score_cols = {name: f"{name}_probability" for name in specs}
    scored_df = checkpoint(
        df.withColumns(
            {
                score_cols[name]: logistic(models[name].margin(specs[name]))
                for name in specs
            }
        )
    )
    holdout_df = scored_df.filter("split = 'test'")

    def evaluate_model(name: str) -> None:
        with Results(spark, files.join(output, name)).stage("train") as staged:
            staged.write_metrics(binary_metrics(holdout_df, OUTCOME, score_cols[name]))
            staged.write(
                FAIRNESS_AUDIT.name,
                audit(holdout_df, PROTECTED_ATTRIBUTES, OUTCOME, score_cols[name]),
            )

    run_concurrently(spark, [partial(evaluate_model, name) for name in specs])
    gain_row = results.publish(
        AUC_GAIN, roc_auc_gain(holdout_df, OUTCOME, *score_cols.values())
    ).first()
    return scored_df.withColumn("auc_gain", lit(gain_row.auc_gain).cast("double"))


def try_feedback(
    spark: SparkSession,
    warehouse: str,
    output: str,
    added: Sequence[str] = FEEDBACK_FEATURES,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compare models with and without first-year feedback features. Students with no feedback are kept, with nulls."""
    base_spec = FeatureSpec()
    specs = {
        "base": base_spec,
        "feedback": replace(base_spec, numeric=(*base_spec.numeric, *added)),
    }
    feedback_df = first_year_feedback(spark, warehouse)
    features_df = checkpoint(
        enrich(modeling_table(spark, warehouse), feedback_df, "student_id", added)
    )
    comparison_df = compare_features(features_df, specs, output, settings)
    score_cols = [f"{name}_probability" for name in specs]
    return comparison_df.select(
        "student_id", OUTCOME, "split", *added, *score_cols, "auc_gain"
    )


def tune_retention_model(
    spark: SparkSession, folder: str, candidates: Sequence[tuple[int, int]] = CANDIDATES
) -> DataFrame:
    """Tune tree count and depth on the validation split of ``folder``, and score all students with each candidate."""
    return tune(spark, folder, new_run_folder(spark, "tuning"), candidates)


def retrain_with_feedback(
    spark: SparkSession, folder: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Test whether course feedback features improve on the baseline model, using the tables in ``folder``."""
    return try_feedback(
        spark, folder, new_run_folder(spark, "feedback"), settings=settings
    )
