"""Binary classification metrics for a predicted probability and a 0/1 label. Rows with a null score are excluded.

The exact metrics start from class counts per distinct score, so tied scores are aggregated before
any shuffle and no binning is needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from yeartwo.functions.arrays import explode_records
from yeartwo.functions.bands import threshold_flag
from yeartwo.functions.intervals import normal_limits
from yeartwo.operators.distributions import SKETCH_ACCURACY
from yeartwo.operators.joins import join_dimension
from yeartwo.operators.ordering import running_totals
from yeartwo.session import checkpoint


def score_counts(
    df: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``."""
    return (
        df.filter(col(score_col).isNotNull())
        .groupBy(*group_cols, col(score_col).alias("score"))
        .agg(
            count_if(col(label_col) == 1).alias("positives"),
            count_if(col(label_col) == 0).alias("negatives"),
        )
    )


def _cumulative_score_counts(
    df: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return score counts with ``tp`` and ``fp``: the positives and negatives at or above each score."""
    class_counts = {"tp": col("positives"), "fp": col("negatives")}
    return running_totals(
        score_counts(df, label_col, score_col, group_cols),
        [desc("score")],
        class_counts,
        group_cols,
    )


def _roc_auc() -> Column:
    positives = col("positives")
    negatives = col("negatives")
    concordant_pairs = F.sum(negatives * (col("tp") - positives / 2))
    return try_divide(
        concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
    )


def _placements() -> dict[str, Column]:
    """Return each class's DeLong placement value at a score.

    This is the fraction of the other class that a row is correctly ranked against, with ties counting as half.
    """
    return {
        "positives": 1 - try_divide(col("fp") - col("negatives") / 2, "fp_total"),
        "negatives": try_divide(col("tp") - col("positives") / 2, "tp_total"),
    }


def _delong_standard_error(placements: Mapping[str, Column]) -> Column:
    """Return an aggregate for the standard error of the mean placement (DeLong et al., 1988).

    The result is null if either class has fewer than two rows.
    """

    def variance_of_mean(count_col: str, placement: Column) -> Column:
        n = F.sum(count_col)
        mean, mean_square = (
            try_divide(F.sum(col(count_col) * placement**power), n) for power in (1, 2)
        )
        return when(n > 1, greatest(mean_square - mean * mean, lit(0.0)) / (n - 1))

    return sqrt(
        sum(
            variance_of_mean(*class_placement) for class_placement in placements.items()
        )
    )


def binary_metrics(
    df: DataFrame,
    label_col: str,
    score_col: str,
    group_cols: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute ranking metrics, the Brier score and the confusion matrix for each group.

    ``roc_auc`` counts tied pairs as half and is null unless both classes are present. ``pr_auc`` is step-wise
    average precision, which is lower than the interpolated area reported by MLlib's evaluator.
    ``roc_auc_error`` is the AUC's standard error, derived from the same running totals without materialising pairs.
    """
    positives = col("positives")
    negatives = col("negatives")
    p = col("score")
    predicted = threshold_flag(p, threshold)

    def sum_or_zero(count: Column) -> Column:
        return coalesce(F.sum(count), lit(0))

    def mean_per_row(subtotal: Column) -> Column:
        return try_divide(F.sum(subtotal), F.sum(positives + negatives))

    precision = try_divide(col("tp"), col("tp") + col("fp"))
    return (
        _cumulative_score_counts(df, label_col, score_col, group_cols)
        .groupBy(*group_cols)
        .agg(
            _roc_auc().alias("roc_auc"),
            try_divide(F.sum(positives * precision), F.sum(positives)).alias("pr_auc"),
            mean_per_row(positives * (1 - p) * (1 - p) + negatives * p * p).alias(
                "brier"
            ),
            mean_per_row(positives * predicted + negatives * (1 - predicted)).alias(
                "accuracy"
            ),
            sum_or_zero(positives * predicted).alias("true_positive"),
            sum_or_zero(negatives * predicted).alias("false_positive"),
            sum_or_zero(negatives * (1 - predicted)).alias("true_negative"),
            sum_or_zero(positives * (1 - predicted)).alias("false_negative"),
            sum_or_zero(positives + negatives).alias("n"),
            mean_per_row(positives).alias("positive_rate"),
            mean_per_row((positives + negatives) * p).alias("mean_score"),
            _delong_standard_error(_placements()).alias("roc_auc_error"),
        )
    )


def roc_auc_gain(
    df: DataFrame, label_col: str, baseline_col: str, candidate_col: str
) -> DataFrame:
    """Return one row with the candidate's ROC AUC gain over the baseline, its standard error and 95% interval.

    Only rows with both scores are used. The comparison is paired, so sampling noise common to both AUCs
    cancels out and the confidence interval is much narrower than that of either AUC.
    """
    df = checkpoint(df.select(label_col, baseline_col, candidate_col).dropna())
    placements, paired_df = _placements(), df
    for side, score_col in (("base", baseline_col), ("other", candidate_col)):
        placement_struct = struct(
            *[value.alias(name) for name, value in placements.items()]
        ).alias(f"_{side}")
        lookup_df = _cumulative_score_counts(df, label_col, score_col).select(
            col("score").alias(score_col), placement_struct
        )
        paired_df = checkpoint(join_dimension(paired_df, lookup_df, score_col))
    gains = {name: col("_other")[name] - col("_base")[name] for name in placements}
    ci_low, ci_high = normal_limits(col("auc_gain"), col("std_error"), lowest=-1.0)
    return (
        paired_df.withColumns(
            {"positives": col(label_col), "negatives": 1 - col(label_col)}
        )
        .agg(
            F.count("*").alias("n"),
            avg(when(col(label_col) == 1, gains["positives"])).alias("auc_gain"),
            _delong_standard_error(gains).alias("std_error"),
        )
        .withColumns({"ci_low": ci_low, "ci_high": ci_high})
    )


def threshold_table(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return the ROC and precision-recall curve points, using each distinct score as a threshold."""
    tp, fp = col("tp"), col("fp")
    return _cumulative_score_counts(df, label_col, score_col).select(
        col("score").alias("threshold"),
        tp.alias("true_positive"),
        fp.alias("false_positive"),
        try_divide(tp, "tp_total").alias("true_positive_rate"),
        try_divide(fp, "fp_total").alias("false_positive_rate"),
        try_divide(tp, tp + fp).alias("precision_rate"),
        (col("tp_total") + col("fp_total") - tp - fp).alias("flagged_at_risk"),
    )


def calibration_curve(
    df: DataFrame,
    label_col: str,
    score_col: str,
    group_cols: Sequence[str] = (),
    n_bins: int = 10,
) -> DataFrame:
    """Return the mean score and observed positive rate for each non-empty probability bin."""
    score_bin = least(floor(col(score_col) * n_bins), lit(n_bins - 1)).cast("int")
    return (
        df.filter(col(score_col).isNotNull())
        .groupBy(*group_cols, score_bin.alias("score_bin"))
        .agg(
            F.count("*").alias("n"),
            avg(score_col).alias("mean_score"),
            avg(label_col).alias("retention_rate"),
        )
    )


def approx_roc_auc(
    df: DataFrame,
    label_col: str,
    score_col: str,
    group_cols: Sequence[str],
    n_quantiles: int = 250,
) -> DataFrame:
    """Compute exact ``n`` and ``positives`` and an approximate ``roc_auc`` in one scan, without sorting the input.

    Each class in each group is approximated by ``n_quantiles`` evenly spaced quantiles. This shifts its
    distribution by at most half a step, so the AUC error is little more than ``1 / n_quantiles``,
    however tightly the scores cluster.
    """
    levels = expr(
        f"array({', '.join(f'{(k + 0.5) / n_quantiles}D' for k in range(n_quantiles))})"
    )

    def class_quantiles(class_label: int) -> Column:
        return percentile_approx(
            when(col(label_col) == class_label, col(score_col)), levels, SKETCH_ACCURACY
        )

    sketches_df = (
        df.filter(col(score_col).isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"),
            F.sum(label_col).alias("_positives"),
            arrays_zip(
                class_quantiles(1).alias("_positive"),
                class_quantiles(0).alias("_negative"),
            ).alias("_points"),
        )
    )
    # A single-class group has no quantile pairs; inline_outer preserves the group, and its AUC is null.
    weight = col("_positive").isNotNull().cast("int")
    group_keys = [*group_cols, "n", "_positives"]
    quantiles_df = sketches_df.select(*group_keys, inline_outer("_points")).select(
        *group_keys,
        explode_records(
            [
                {"score": col("_positive"), "positives": weight, "negatives": 0},
                {"score": col("_negative"), "positives": 0, "negatives": weight},
            ]
        ),
    )
    return (
        quantiles_df.groupBy(*group_keys, "score")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
        .withColumn(
            "tp",
            F.sum("positives").over(
                Window.partitionBy(*group_cols).orderBy(desc("score"))
            ),
        )
        .groupBy(*group_keys)
        .agg(_roc_auc().alias("roc_auc"))
        .withColumnRenamed("_positives", "positives")
    )
