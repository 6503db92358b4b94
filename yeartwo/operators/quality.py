"""Data quality checks. Each scans its table once and counts rule violations."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from yeartwo.errors import ColumnError
from yeartwo.functions.arrays import explode_records


def check_columns(
    columns: Iterable[str], required: Iterable[str] = (), forbidden: Iterable[str] = ()
) -> None:
    """Raise if a required column is missing or a forbidden one is present. Case-insensitive, like Spark."""
    actual_cols = {column.lower() for column in columns}
    missing_cols = [column for column in required if column.lower() not in actual_cols]
    if missing_cols:
        raise ColumnError(f"Required columns are absent: {', '.join(missing_cols)}.")
    disallowed_cols = [column for column in forbidden if column.lower() in actual_cols]
    if disallowed_cols:
        raise ColumnError(
            f"These columns must not be used here: {', '.join(disallowed_cols)}."
        )


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def key_violations(
    df: DataFrame, unique_key: str | None, not_null_cols: Sequence[str]
) -> DataFrame:
    """Count ``violations`` per ``column_name`` and ``rule``: excess rows for the unique key, nulls for the others."""
    checks = [
        (column, "not_null", count_if(col(column).isNull())) for column in not_null_cols
    ]
    if unique_key:
        checks.insert(
            0, (unique_key, "unique", F.count(unique_key) - count_distinct(unique_key))
        )
    counts_df = df.select(
        *[count.alias(f"{rule}_{column}") for column, rule, count in checks]
    )
    return counts_df.select(
        explode_records(
            {"column_name": column, "rule": rule, "violations": col(f"{rule}_{column}")}
            for column, rule, _ in checks
        )
    )


def invalid_row_counts(
    df: DataFrame, key: str | None, not_null_cols: Sequence[str]
) -> DataFrame:
    """Return one row counting ``input_rows`` and ``violations`` (rows with a null required value or duplicate key)."""
    n_rows = F.count("*")
    n_incomplete = count_if(
        expr(" OR ".join(f"`{column}` IS NULL" for column in not_null_cols) or "false")
    )
    if key is None:
        return df.select(n_rows.alias("input_rows"), n_incomplete.alias("violations"))
    counts_df = df.groupBy(key).agg(
        n_rows.alias("_n"),
        when(n_rows > 1, n_rows).otherwise(n_incomplete).alias("_bad"),
    )
    return counts_df.select(
        _sum_or_zero("_n").alias("input_rows"), _sum_or_zero("_bad").alias("violations")
    )


def _key_matches(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each distinct child key with its ``row_count`` and an ``orphan`` flag."""
    counts_df = child_df.groupBy(key).agg(F.count("*").alias("row_count"))
    parent_keys_df = parent_df.select(key).distinct().withColumn("_known", lit(True))
    return counts_df.join(parent_keys_df, key, "left").select(
        key, "row_count", col("_known").isNull().alias("orphan")
    )


def orphan_counts(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return one row counting ``child_rows`` and ``violations`` (rows with a null or unmatched foreign key)."""
    return _key_matches(child_df, parent_df, key).select(
        _sum_or_zero("row_count").alias("child_rows"),
        _sum_or_zero(when(col("orphan"), col("row_count"))).alias("violations"),
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each unmatched foreign key, including null, as ``missing_key`` with its ``row_count``."""
    counts_df = child_df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts_df.join(parent_df, key, "left_anti").withColumnRenamed(
        key, "missing_key"
    )


def rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count ``checked_rows`` and ``violations`` per ``rule``. A null result counts as a violation."""
    pass_counts_df = df.select(
        F.count("*").alias("_rows"),
        *[count_if(rule).alias(name) for name, rule in rules.items()],
    )
    return pass_counts_df.select(
        explode_records(
            {
                "rule": name,
                "checked_rows": col("_rows"),
                "violations": col("_rows") - col(name),
            }
            for name in rules
        )
    )


def group_size_violations(
    df: DataFrame, key: str, min_size: int, max_size: int
) -> DataFrame:
    """Return one row counting ``groups``, those with ``too_few`` or ``too_many`` rows, and total ``violations``."""
    size = col("count")
    return (
        df.groupBy(key)
        .count()
        .select(
            F.count("*").alias("groups"),
            count_if(size < min_size).alias("too_few"),
            count_if(size > max_size).alias("too_many"),
            count_if(~size.between(min_size, max_size)).alias("violations"),
        )
    )
