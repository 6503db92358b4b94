"""Walk-forward backtesting to measure how well a periodically retrained model generalises to later data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, lit

from yeartwo.functions.numeric import logistic
from yeartwo.ml.boosting import (
    FITS_AT_ONCE,
    BoostingSettings,
    grow_trees,
    training_rows,
)
from yeartwo.ml.features import FeatureSpec
from yeartwo.operators.evaluation import binary_metrics
from yeartwo.operators.joins import union_all
from yeartwo.operators.quality import check_columns
from yeartwo.operators.sizing import collect_bounded
from yeartwo.session import checkpoint, run_concurrently

MAX_PERIODS = 200


def backtest(
    df: DataFrame, period_col: str, spec: FeatureSpec, settings: BoostingSettings
) -> DataFrame:
    """Score each period's rows with an ensemble trained on all earlier periods.

    Each row gets its ``probability``, the training set size ``train_n``, and its period's ``roc_auc`` and ``pr_auc``.
    A period is skipped unless its training data contains both classes, so the first period is always skipped.
    """
    check_columns(df.columns, required=[spec.key, period_col, spec.label, *spec.inputs])
    df = checkpoint(df.select(spec.key, period_col, spec.label, *spec.inputs))
    counts_df = (
        df.dropna(subset=period_col)
        .groupBy(period_col)
        .agg(count("*"), count_if(col(spec.label) == 1))
    )
    columns = [spec.key, period_col, spec.label]

    def fit_and_score(period: object, train_n: int) -> DataFrame:
        ensemble = grow_trees(
            training_rows(df.filter(col(period_col) < period), spec, settings), settings
        )
        probability = logistic(ensemble.margin(spec)).alias("probability")
        return df.filter(col(period_col) == period).select(
            *columns, lit(train_n).alias("train_n"), probability
        )

    jobs = []
    cumulative_rows = 0
    cumulative_positives = 0
    for period, n_rows, n_positive in sorted(
        collect_bounded(counts_df, MAX_PERIODS, f"distinct {period_col}")
    ):
        if 0 < cumulative_positives < cumulative_rows:
            jobs.append(partial(fit_and_score, period, cumulative_rows))
        cumulative_rows = cumulative_rows + n_rows
        cumulative_positives = cumulative_positives + n_positive

    empty_df = df.limit(0).selectExpr(
        *columns, "bigint(NULL) AS train_n", "double(NULL) AS probability"
    )
    scored_df = checkpoint(
        union_all([empty_df, *run_concurrently(df.sparkSession, jobs, FITS_AT_ONCE)])
    )
    metrics_df = binary_metrics(
        scored_df, spec.label, "probability", [period_col]
    ).select(period_col, "roc_auc", "pr_auc")
    return scored_df.join(broadcast(metrics_df), period_col).select(
        *scored_df.columns, "roc_auc", "pr_auc"
    )
