"""Medians, quantiles, histograms and drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lag,
    lit,
    percentile_approx,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from yeartwo.functions.numeric import share, to_scaled_integer
from yeartwo.operators.ordering import running_totals
from yeartwo.session import checkpoint

# A quantile sketch with this accuracy has a relative rank error of at most 1 in 10,000.
SKETCH_ACCURACY = 10_000


def describe(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``n``, ``mean``, exact ``median``, sample ``stddev`` and ``max`` of each group's non-null values.

    Spark's ``median`` collects all of a group's distinct values in one task. This function instead
    counts each value and finds the median from the cumulative counts. ``sums`` specifies additional
    columns to sum in the same scan, as ``{output_name: input_column}``.
    """
    sums = sums or {}
    x = col(value_col)
    count = col("_count")
    n = col("_upto_total")
    sum_exprs = [F.sum(column).alias(name) for name, column in sums.items()]
    counts_df = df.groupBy(*group_cols, value_col).agg(
        F.count(value_col).alias("_count"), *sum_exprs
    )
    counts_df = running_totals(
        counts_df,
        [value_col],
        {"_upto": count, "_sum": x.cast("double") * count},
        group_cols,
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("_upto") >= rank, x.cast("double")))

    mean = try_divide(col("_sum_total"), n)
    variance = try_divide(F.sum(count * (x - mean) * (x - mean)), F.sum(count) - 1)
    return counts_df.groupBy(*group_cols).agg(
        coalesce(F.sum(count), lit(0)).alias("n"),
        F.max(mean).alias("mean"),
        ((value_at_rank(n / 2) + value_at_rank((n + 1) / 2)) / 2).alias("median"),
        sqrt(variance).alias("stddev"),
        F.max(x).alias("max"),
        *[F.sum(name).alias(name) for name in sums],
    )


def drift(df: DataFrame, feature_cols: Sequence[str], period_col: str) -> DataFrame:
    """Compute summary statistics for each feature and period.

    ``shift`` is the change in the mean since the previous period, divided by that period's standard deviation.
    """
    value = col("value")
    period_window = Window.partitionBy("feature").orderBy(period_col)
    mean_change = col("mean") - lag("mean").over(period_window)
    return (
        df.unpivot(period_col, list(feature_cols), "feature", "value")
        .groupBy("feature", period_col)
        .agg(
            F.count("*").alias("n"),
            share(value.isNull()).alias("missing_share"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("stddev"),
        )
        .withColumn("shift", try_divide(mean_change, lag("stddev").over(period_window)))
    )


def approx_cut_points(value_col: Column | str, n_tiles: int) -> Column:
    """Return an aggregate of the ``n_tiles - 1`` approximate quantiles that split a group into near-equal buckets."""
    return percentile_approx(
        value_col, [k / n_tiles for k in range(1, n_tiles)], SKETCH_ACCURACY
    )


def with_approx_ntile(
    df: DataFrame, value_col: str, n_tiles: int, output_col: str
) -> DataFrame:
    """Add the cut points (``cut_1`` onward) and each row's approximate ntile without sorting. Ties share a bucket."""
    df = checkpoint(df)
    cut_points = df.select(approx_cut_points(value_col, n_tiles)).first()[0] or [
        None
    ] * (n_tiles - 1)
    cut_points = {
        f"cut_{k}": lit(cut).cast(df.schema[value_col].dataType)
        for k, cut in enumerate(cut_points, 1)
    }
    ntile = 1 + sum((cut < col(value_col)).cast("int") for cut in cut_points.values())
    return df.withColumns(cut_points | {output_col: ntile})


def histogram(df: DataFrame, value_col: str, n_bins: int, digits: int) -> DataFrame:
    """Compute an equal-width histogram, including empty bins, of a column with ``digits`` decimal places.

    Bins include their lower edge; the last also includes its upper edge. Binning uses integer arithmetic,
    so a value on an edge is never misassigned. A zero-width range is widened by 0.5 on each side.
    """
    # Use units of half the last decimal place, so widening by 0.5 stays integral even for integer values.
    scale = 2 * 10**digits
    scaled_value = (2 * to_scaled_integer(col(value_col), digits)).alias("units")
    counts_df = checkpoint(
        df.filter(col(value_col).isNotNull()).groupBy(scaled_value).count()
    )
    low, high = counts_df.select(F.min("units"), F.max("units")).first()
    all_bins_df = df.sparkSession.range(0 if low is None else n_bins, numPartitions=1)
    if low == high:
        low, high = (low or 0) - scale // 2, (high or 0) + scale // 2

    def bin_edge(bin_index: Column) -> Column:
        return (low * n_bins + bin_index * (high - low)) / (n_bins * scale)

    bin_index = col("id")
    return (
        counts_df.selectExpr(
            f"least((units - {low}) * {n_bins} div {high - low}, {n_bins - 1}) AS id",
            "count",
        )
        .unionByName(all_bins_df.withColumn("count", lit(0)))
        .groupBy(bin_index)
        .agg(F.sum("count").alias("n"))
        .select(
            bin_index.cast("int").alias("bin_index"),
            bin_edge(bin_index).alias("bin_start"),
            bin_edge(bin_index + 1).alias("bin_end"),
            "n",
        )
    )
