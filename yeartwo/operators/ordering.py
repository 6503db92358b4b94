"""Exact ranks, ntiles and running totals that avoid sorting a whole table or group in one task.

An unpartitioned window runs in a single task, and a partitioned window is little better when a skewed
group holds a third of the rows. These operators range-partition the data, process each partition
independently, and add offsets from a small table of per-partition totals.

Spark samples the range boundaries, so partitions are balanced for any distribution. The partitioned
data is checkpointed because resampling would produce different boundaries.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from yeartwo.functions.bands import ordinal
from yeartwo.session import checkpoint

Order = Sequence[Column | str]


def with_rank(
    df: DataFrame, order_by: Order, output_col: str = "row_rank"
) -> DataFrame:
    """Sort a DataFrame of any size and add a 1-based row number."""
    return _rank_and_count(df, order_by, output_col)[0]


def with_ntile(
    df: DataFrame, order_by: Order, n_buckets: int, output_col: str
) -> DataFrame:
    """Add a distributed SQL ``NTILE``. Bucket sizes differ by at most one, with larger buckets first."""
    ranked_df, n_rows = _rank_and_count(df, order_by, output_col)
    size, remainder = divmod(n_rows, n_buckets)
    index = col(output_col) - 1
    bucket = when(index < remainder * (size + 1), _div(index, size + 1)).otherwise(
        _div(index - remainder, size)
    )
    return ranked_df.withColumn(output_col, (bucket + 1).cast("int"))


def _rank_and_count(
    df: DataFrame, order_by: Order, output_col: str
) -> tuple[DataFrame, int]:
    """Return the ranked DataFrame and its row count.

    Generated IDs are consecutive within a partition, so one offset per partition converts them to global ranks.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    df = checkpoint(df.orderBy(*order_by).withColumns(position_cols))
    offsets, n_rows = [], 0
    for partition_id, size, first_id in sorted(
        df.groupBy("_slice").agg(count("*"), F.min(output_col)).collect()
    ):
        offsets += [n_rows + 1 - first_id] * (partition_id + 1 - len(offsets))
        n_rows += size
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_slice")
    return df.withColumn(output_col, col(output_col) + offset).drop("_slice"), n_rows


def running_totals(
    df: DataFrame,
    order_by: Order,
    amounts: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each amount's inclusive cumulative sum as ``<name>`` and its group total as ``<name>_total``.

    Both are computed per ``group_by`` group, and ``order_by`` must have no ties within a group.
    """
    amounts = {name: coalesce(amount, lit(0)) for name, amount in amounts.items()}
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    n_partitions = partitioned_df.rdd.getNumPartitions()

    # Only groups that span a partition boundary need an offset. At most one group spans each boundary,
    # so this table averages under two rows per partition, regardless of the number of groups. With a
    # single partition, the optimizer prunes it from the plan.
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*group_by, "_slice")
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            struct(*group_by, "_slice").alias("_piece"),
            count("*").over(group_window).alias("_pieces"),
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ],
            *[
                F.sum(name).over(group_window).alias(f"_whole_{name}")
                for name in amounts
            ],
        )
        .filter((col("_pieces") > 1) & lit(n_partitions > 1))
    )

    partition_window = Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums, global_sums = {}, {}
    for name, amount in amounts.items():
        local_sums |= {
            name: F.sum(amount).over(running_window),
            f"{name}_total": F.sum(amount).over(full_window),
        }
        global_sums[name] = col(name) + coalesce(f"_before_{name}", lit(0))
        global_sums[f"{name}_total"] = coalesce(f"_whole_{name}", f"{name}_total")
    return (
        partitioned_df.repartitionById(max(n_partitions, 2), "_slice")
        .withColumns(local_sums)
        .join(
            broadcast(offsets_df), struct(*group_by, "_slice") == col("_piece"), "left"
        )
        .select(
            *df.columns, *[total.alias(name) for name, total in global_sums.items()]
        )
    )


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def rank_report(
    report: DataFrame, order_by: Order, output_col: str = "row_rank"
) -> DataFrame:
    """Rank and sort a report of bounded size, such as one row per program, in a single task."""
    return report.withColumn(
        output_col, row_number().over(Window.orderBy(*order_by))
    ).orderBy(output_col)


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``row_rank``. Each task emits only its local top ``k``."""
    return rank_report(df.orderBy(*order_by).limit(k), order_by)


def with_band_order(
    report: DataFrame, band_col: str, labels: Sequence[str]
) -> DataFrame:
    """Add ``band_order`` after the band column and sort by it, since label order is not alphabetical."""
    measures = [column for column in report.columns if column != band_col]
    return report.select(
        band_col, ordinal(col(band_col), labels).alias("band_order"), *measures
    ).orderBy("band_order")
