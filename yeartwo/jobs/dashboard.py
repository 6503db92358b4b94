"""Build the dashboard's model and sentiment panels from stored results without recomputing them."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from yeartwo.functions.arrays import explode_records
from yeartwo.functions.formatting import format_fixed, format_share
from yeartwo.operators.joins import union_all
from yeartwo.plans.monitoring import fairness_audit
from yeartwo.plans.risk import feature_importance
from yeartwo.plans.sentiment import sentiment_vs_retention
from yeartwo.session import new_run_folder, run_concurrently
from yeartwo.sources.literals import local_table
from yeartwo.sources.results import (
    FAIRNESS_AUDIT,
    FEATURE_IMPORTANCE,
    SENTIMENT_VS_RETENTION,
    Results,
    StageResult,
)

log = logging.getLogger(__name__)

TOP_FEATURES = 15

_CELLS_SCHEMA = "panel string, label_1 string, label_2 string, measure string, measure_value double, shown string"
_AUDIT_RATES = (
    "actual_retention_rate",
    "predicted_positive_rate",
    "selection_rate_at_risk",
    "false_negative_rate",
    "false_positive_rate",
)


class Panel(NamedTuple):
    """Panel definition: source result, label columns, measures with optional formatters, and a row filter."""

    result: StageResult
    labels: tuple[str, str | None]
    measures: Mapping[str, Callable[[Column], Column] | None]
    rows: str = "true"


PANELS = {
    "features": Panel(
        FEATURE_IMPORTANCE,
        ("feature", None),
        {"mean_abs_shap": None, "row_rank": None},
        f"row_rank <= {TOP_FEATURES}",
    ),
    "fairness": Panel(
        FAIRNESS_AUDIT,
        ("attribute", "group_value"),
        {"n": None, "roc_auc": partial(format_fixed, digits=3)}
        | dict.fromkeys(_AUDIT_RATES, format_share),
    ),
    "sentiment": Panel(
        SENTIMENT_VS_RETENTION,
        ("sentiment_band", None),
        {"n": None, "retention_rate": partial(format_share, digits=0)},
    ),
}


def dashboard_panels(spark: SparkSession, results: str) -> DataFrame:
    """Return one row per panel, label pair and measure, with the raw ``measure_value`` and formatted ``shown`` text.

    If a result is missing, its panel is skipped with a warning that names the stage to run. A partially
    written result raises an error.
    """
    snapshot = Results(spark, results).snapshot()
    panel_dfs = [local_table(spark, [], _CELLS_SCHEMA)]
    for name, panel in PANELS.items():
        result_df = snapshot.read_if_present(panel.result)
        if result_df is None:
            log.warning(
                "The %s panel is left out. Run the '%s' stage to fill it.",
                name,
                panel.result.stage,
            )
        else:
            panel_dfs.append(_build_panel_cells(name, panel, result_df))
    return union_all(panel_dfs)


def _build_panel_cells(name: str, panel: Panel, result_df: DataFrame) -> DataFrame:
    label_1_col, label_2_col = panel.labels
    labels = {
        "panel": name,
        "label_1": col(label_1_col),
        "label_2": label_2_col and col(label_2_col),
    }
    return result_df.filter(panel.rows).select(
        explode_records(
            labels
            | {
                "measure": measure,
                "measure_value": col(measure) * 1.0,
                "shown": formatter and formatter(col(measure)),
            }
            for measure, formatter in panel.measures.items()
        )
    )


def dashboard_from_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write saved-model feature importance, the given score's audit and sentiment bands, then build the panels."""
    results = Results(spark, new_run_folder(spark, "dashboard"))
    run_concurrently(
        spark,
        [
            lambda: results.write(
                FEATURE_IMPORTANCE.name, feature_importance(spark, folder)
            ),
            lambda: results.write(FAIRNESS_AUDIT.name, fairness_audit(spark, folder)),
            lambda: results.write(
                SENTIMENT_VS_RETENTION.name, sentiment_vs_retention(spark, folder)
            ),
        ],
    )
    return dashboard_panels(spark, results.folder)
