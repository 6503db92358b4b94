"""Attribute score disparities between protected groups to features. The protected attribute is never a model input.

A row's attributions sum to its margin minus a constant, so the gap between two groups' mean margins is exactly the
sum of the per-feature gaps in mean attribution. A feature that contributes heavily to that gap acts as a proxy for
the protected attribute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, sqrt, try_divide

from yeartwo.ml.attribution import group_sums
from yeartwo.ml.features import FeatureSpec
from yeartwo.ml.trees import TreeEnsemble
from yeartwo.operators.fairness import MIN_GROUP_SIZE


def explain_gaps(
    df: DataFrame,
    ensemble: TreeEnsemble,
    spec: FeatureSpec,
    attributes: Sequence[str],
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute the ``gap`` in mean attribution per attribute, group and feature.

    Each group is compared with all other rows where the attribute is non-null. ``margin_gap`` is the sum of a group's
    gaps; a negative value means the group is scored as less likely to return. Values are in log-odds, and
    ``std_error`` is the standard error of the difference in means. A group is omitted unless both it and the rest have
    at least ``min_group_size`` rows, but it still counts in other groups' comparisons. Attributions are computed once
    per row and reused for all attributes.
    """
    sums = [col(name) for name in ("n", "total", "squares")]
    rest_sums = [
        F.sum(group_sum).over(Window.partitionBy("attribute", "feature")) - group_sum
        for group_sum in sums
    ]
    (mean, variance), (rest_mean, rest_variance) = _mean_and_sampling_variance(
        *sums
    ), _mean_and_sampling_variance(*rest_sums)
    gaps_df = group_sums(df, ensemble, spec, attributes).select(
        *["attribute", "group_value", "feature", "n"],
        rest_sums[0].alias("n_others"),
        mean.alias("mean_attribution"),
        (mean - rest_mean).alias("gap"),
        sqrt(variance + rest_variance).alias("std_error"),
    )
    eligible_df = gaps_df.filter(least("n", "n_others") >= max(min_group_size, 1))
    return eligible_df.withColumn(
        "margin_gap", F.sum("gap").over(Window.partitionBy("attribute", "group_value"))
    )


def _mean_and_sampling_variance(
    n: Column, total: Column, sum_squares: Column
) -> tuple[Column, Column]:
    mean = try_divide(total, n)
    return mean, try_divide(
        greatest(try_divide(sum_squares, n) - mean * mean, lit(0.0)), n - 1
    )
