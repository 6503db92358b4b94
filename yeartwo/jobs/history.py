"""Run history of a results folder: list its runs and compare risk scores between the last two training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when

from yeartwo.operators.scoring import RISK_BANDS, RISK_DIGITS
from yeartwo.plans.outreach import AT_RISK_BANDS
from yeartwo.plans.risk import risk_scores, score_saved_model
from yeartwo.session import new_run_folder
from yeartwo.sources.literals import local_table
from yeartwo.sources.results import RESULT_STAGES, RISK_SCORES, Results

_RUNS_SCHEMA = "stage string, run_id string, in_force boolean, load_id string, result string, path string"


def list_stage_runs(spark: SparkSession, results_folder: str) -> DataFrame:
    """List the result paths of each stage's current and previous runs, newest first."""
    results = Results(spark, results_folder)
    rows = [
        (
            stage,
            run.run_id,
            index == 0,
            run.load_id,
            name,
            Results(spark, results_folder, runs={stage: run}).path(name),
        )
        for stage in RESULT_STAGES
        for index, run in enumerate(results.log(stage).history())
        for name in run.subfolders
    ]
    return local_table(spark, rows, _RUNS_SCHEMA)


def compare_risk_scores(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Full outer join two risk score tables and return each student's scores, bands and changes.

    ``movement`` is the band change (``up``, ``down`` or ``same``), or ``new`` or ``gone`` for a student scored in
    only one table. ``worklist`` tells advisors whether the student ``joins``, ``leaves`` or ``stays`` on the at-risk
    list, and is null if the student is at risk in neither table. ``student_id`` must be unique in each table.
    """

    def select_with_suffix(scores_df: DataFrame, suffix: str) -> DataFrame:
        return scores_df.selectExpr(
            "student_id", f"risk_score AS score_{suffix}", f"risk_band AS band_{suffix}"
        )

    old = col("band_before")
    new = col("band_after")
    band_delta = array_position(lit(list(RISK_BANDS)), new) - array_position(
        lit(list(RISK_BANDS)), old
    )
    movement = (
        when(old.eqNullSafe(new), "same")
        .when(old.isNull(), "new")
        .when(new.isNull(), "gone")
    )
    was_at_risk = old.isin(*AT_RISK_BANDS)
    is_at_risk = new.isin(*AT_RISK_BANDS)
    joined_df = select_with_suffix(before_df, "before").join(
        select_with_suffix(after_df, "after"), "student_id", "full"
    )
    return joined_df.withColumns(
        {
            "score_change": F.round(
                col("score_after") - col("score_before"), RISK_DIGITS
            ),
            "movement": movement.when(band_delta > 0, "up").otherwise("down"),
            "worklist": when(was_at_risk & is_at_risk, "stays")
            .when(was_at_risk, "leaves")
            .when(is_at_risk, "joins"),
        }
    )


def changes_since_last_run(spark: SparkSession, results_folder: str) -> DataFrame:
    """Apply ``compare_risk_scores`` to the stored scores of the previous and current training runs."""
    snapshot = Results(spark, results_folder).snapshot()
    after_df = snapshot.read(RISK_SCORES)
    return compare_risk_scores(
        snapshot.previous(RISK_SCORES.stage).read(RISK_SCORES), after_df
    )


def risk_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the provided scores and the saved model's scores as consecutive runs, then compare them."""
    results = Results(spark, new_run_folder(spark, "rescoring"))
    for score_fn in (risk_scores, score_saved_model):
        with results.stage(RISK_SCORES.stage) as staged:
            staged.write(RISK_SCORES.name, score_fn(spark, folder))
    return changes_since_last_run(spark, results.folder)
