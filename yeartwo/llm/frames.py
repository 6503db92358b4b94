"""DataFrame helpers for adding columns without name collisions, and for joining and ranking skewed groups."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from yeartwo.llm.expressions import collection_literal
from yeartwo.session import checkpoint, get_shuffle_partitions

_BYTES_PER_FIELD = 16
_MERGE_FAN_IN = 32


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "_record")
    nested = df.withColumn(name, struct_col)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    size: str,
    spread_by: Column | str,
    how: str = "inner",
    payload_bytes: Column | int = 0,
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one row per key, handling heavily skewed join keys.

    ``groups`` is checkpointed and its size estimated; ``payload_bytes`` is the per-row size of its arrays and
    strings. It is broadcast only if it is within the session's broadcast threshold. Otherwise every group whose
    ``size`` exceeds half the average rows per task is salted by a hash of ``spread_by``. There are fewer such
    groups than twice the number of tasks, so their keys can always be broadcast. Rows with a null key
    never match and are also salted.
    """
    spark = df.sparkSession
    groups = checkpoint(groups)
    row_bytes = lit(_BYTES_PER_FIELD * len(groups.columns)) + payload_bytes
    n_bytes, n_rows = groups.agg(F.sum(row_bytes), F.sum(size)).first()
    if n_bytes is None or n_bytes <= _broadcast_threshold(spark):
        return df.join(broadcast(groups), key, how)

    n_salts_col = unique_column_name(df, "_n_salts")
    salt_col = unique_column_name(df, "_salt")
    n_salts = ceil(col(size) / math.ceil(n_rows / (2 * get_shuffle_partitions(spark))))
    hot_keys = groups.filter(n_salts > 1).select(key, n_salts.alias(n_salts_col))
    row_hash = xxhash64(spread_by)
    salt = (
        when(col(n_salts_col) > 1, pmod(row_hash, n_salts_col))
        .when(col(key).isNull(), row_hash)
        .otherwise(0)
    )
    salted = (
        df.join(broadcast(hot_keys), key, "left")
        .withColumn(salt_col, salt)
        .drop(n_salts_col)
    )
    replicated_groups = groups.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_groups.hint("merge"), [key, salt_col], how).drop(
        salt_col
    )


def top_k_per_group(
    df: DataFrame, group: str, order: Sequence[Column], k: int, spread_by: str
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. ``order`` must have no ties.

    Each group is hashed into one bucket per task. The buckets' top rows are merged with a fan-in of 32 until
    one bucket remains.
    """
    n_buckets = get_shuffle_partitions(df.sparkSession)
    while True:
        window = Window.partitionBy(
            group, pmod(xxhash64(spread_by), lit(n_buckets))
        ).orderBy(*order)
        df = df.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)
        if n_buckets == 1:
            return df
        n_buckets = math.ceil(n_buckets / _MERGE_FAN_IN)


def fill_forward(
    df: DataFrame, order: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add the numeric columns in ``values``, forward-filling nulls across the table. ``order`` must have no ties.

    Rows are range-partitioned by ``order``. Only each partition's last non-null values are collected to the driver.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order).withColumns(
            {**values, "_slice": spark_partition_id()}
        )
    )
    last_values = [
        max_by(name, when(col(name).isNotNull(), struct(*order))).alias(name)
        for name in values
    ]
    last_values = {
        row["_slice"]: row
        for row in partitioned.groupBy("_slice").agg(*last_values).collect()
    }
    n_partitions = max(last_values, default=0) + 1
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def fill_column(name: str) -> Column:
        partition_values = (
            last_values[i][name] if i in last_values else None
            for i in range(n_partitions)
        )
        running_last = list(
            accumulate(partition_values, lambda acc, x: acc if x is None else x)
        )
        carry = collection_literal(
            [None, *running_last],
            f"array<{partitioned.schema[name].dataType.simpleString()}>",
        )
        return coalesce(last(name, ignorenulls=True).over(window), carry[col("_slice")])

    repartitioned = partitioned.repartitionById(max(n_partitions, 2), "_slice")
    return repartitioned.withColumns({name: fill_column(name) for name in values}).drop(
        "_slice"
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
