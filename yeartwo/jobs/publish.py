"""Published outputs: the advisor outreach worklist and the model transparency table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from yeartwo.functions.numeric import round_half_even
from yeartwo.operators.fairness import formatted_audit, rounded_audit
from yeartwo.plans.monitoring import fairness_audit, score_metrics
from yeartwo.plans.outreach import AT_RISK_BANDS, outreach_worklist
from yeartwo.session import new_run_folder, run_concurrently
from yeartwo.sources.results import FAIRNESS_AUDIT, Results

OUTREACH_LIST = "advisor_outreach"


def advisor_outreach_list(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    results: str | None = None,
    cohorts: Sequence[int] | None = None,
    bands: Sequence[str] = AT_RISK_BANDS,
    colleges: Sequence[str] = (),
) -> DataFrame:
    """Write the worklist as CSV, highest risk first, and return it. See ``outreach_worklist`` for the filters."""
    worklist_df = outreach_worklist(spark, folder, results, cohorts, bands, colleges)
    return Results(spark, output or new_run_folder(spark, "outreach")).publish(
        OUTREACH_LIST, worklist_df
    )


def transparency_table(spark: SparkSession, results: str) -> DataFrame:
    """Return the stored fairness audit, rounded for publication, with the stored overall metrics on every row."""
    snapshot = Results(spark, results).snapshot()
    overall_df = snapshot.read_metrics().select(
        struct(
            *[
                round_half_even(col(name), 3).alias(f"overall_{name}")
                for name in ("roc_auc", "pr_auc", "brier")
            ],
            col("n").alias("overall_n"),
        )
    )
    audit_df = rounded_audit(snapshot.read(FAIRNESS_AUDIT))
    return audit_df.withColumn("overall", overall_df.scalar()).select(
        *audit_df.columns, "overall.*"
    )


def transparency_text(spark: SparkSession, results: str) -> DataFrame:
    """Return the stored fairness audit as formatted text, sorted by attribute and group."""
    return formatted_audit(Results(spark, results).read(FAIRNESS_AUDIT)).orderBy(
        "attribute", "group_value"
    )


def model_transparency(spark: SparkSession, folder: str) -> DataFrame:
    """Store the provided score's metrics and audit as training does, then build the transparency table from them."""
    results = Results(spark, new_run_folder(spark, "transparency"))
    run_concurrently(
        spark,
        [
            lambda: results.write_metrics(score_metrics(spark, folder)),
            lambda: results.write(FAIRNESS_AUDIT.name, fairness_audit(spark, folder)),
        ],
    )
    return transparency_table(spark, results.folder)
