"""Joins between fact and dimension tables.

These joins use no broadcast hints: Spark broadcasts a side when its measured size allows and
shuffles otherwise. Plans that only need totals pre-aggregate the facts by join key.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from yeartwo.session import get_shuffle_partitions

_MAX_SALTS = 1000


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a dimension table to a fact table, salting hot keys to handle skew.

    Adaptive query execution cannot split a skewed partition when the dimension is itself a join or an
    aggregate on the join key. Keys that may exceed one task's share of the rows (at most as many keys
    as tasks) are therefore salted, and only their dimension rows are replicated. The salt comes from
    the scan partition ID, which spreads even exact duplicates and is stable across task retries; pass
    ``fact_df`` with its original scan partitioning.
    """
    n_salts = min(max(get_shuffle_partitions(fact_df.sparkSession), 2), _MAX_SALTS)
    hot_keys = (
        fact_df.select(join_key).freqItems([join_key], support=1 / n_salts).first()[0]
    )
    is_hot = col(join_key).isin([value for value in hot_keys if value is not None])
    salted_df = fact_df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    )
    salt_values = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    return salted_df.join(
        dim_df.withColumn("_salt", explode(salt_values)), [join_key, "_salt"], how
    ).drop("_salt")


def join_on_word(
    df: DataFrame, lookup_df: DataFrame, word_col: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on the string column ``word_col``, optimised for tables with one row per corpus token.

    Spark probes a hash table faster with a single integer key than with string keys, so the join key
    is the word's hash and the strings are compared only when the hashes match.
    """
    word = col(word_col)
    lookup_word = col("_listed")
    join_condition = (xxhash64(word) == xxhash64(lookup_word)) & word.between(
        lookup_word, lookup_word
    )
    return df.join(
        lookup_df.withColumnRenamed(word_col, "_listed"), join_condition, how
    ).drop("_listed")


def enrich(
    df: DataFrame, lookup_df: DataFrame | None, join_key: str, columns: Sequence[str]
) -> DataFrame:
    """Left join ``columns`` from a lookup table with one row per key. Return ``df`` as is if ``lookup_df`` is None."""
    return (
        df
        if lookup_df is None
        else df.join(lookup_df.select(join_key, *columns), join_key, "left")
    )


def semi_join(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows whose join key exists in ``keys_df``."""
    return df.join(keys_df.select(join_key), join_key, "left_semi").select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
