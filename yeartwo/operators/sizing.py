"""Size-based helpers for partitioning, broadcasting and collecting DataFrames."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit, octet_length

from yeartwo.errors import YearTwoError

_MIN_BYTES_PER_TASK = 256 * 1024
_BYTES_PER_SCAN_TASK = 128 * 1024 * 1024
_BROADCAST_BYTES = 8 * 1024 * 1024
_BROADCAST_ROWS = 500_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a plain scan."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_partition_count(
    rows: DataFrame, min_bytes_per_task: int = _MIN_BYTES_PER_TASK
) -> int:
    """Estimate a partition count: up to one per core for small tables, proportional to size for large ones."""
    size_bytes = estimated_bytes(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(n_cores, size_bytes // min_bytes_per_task),
        size_bytes // _BYTES_PER_SCAN_TASK,
    )


def repartition_if_small(
    rows: DataFrame, min_bytes_per_task: int = _MIN_BYTES_PER_TASK
) -> DataFrame:
    """Repartition a small scan across the available cores before expensive per-row work.

    Parallelism would otherwise be limited by the number of Parquet row groups. A scan large
    enough to saturate the cluster is returned unchanged, so large tables are not shuffled.
    """
    n_partitions = estimate_partition_count(rows, min_bytes_per_task)
    fits_one_wave = (
        1 < n_partitions <= rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        rows.repartition(n_partitions)
        if fits_one_wave and len(rows.inputFiles()) < n_partitions
        else rows
    )


def is_broadcastable(lookup_df: DataFrame) -> bool:
    """Return whether a lookup table of words or codes is small enough, in rows and bytes, to broadcast.

    Spark can greatly overestimate a derived table's size, and only learns the actual size after
    shuffling the other side of the join. Tables estimated above the threshold are therefore measured.
    """
    if estimated_bytes(lookup_df) <= _BROADCAST_BYTES:
        return True
    byte_lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in lookup_df.dtypes
        if dtype == "string"
    ]
    n_rows, text_bytes = lookup_df.select(
        count("*"), F.sum(sum(byte_lengths, lit(0)))
    ).first()
    return n_rows <= _BROADCAST_ROWS and (text_bytes or 0) <= _BROADCAST_BYTES


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small table; return a large one unchanged for a shuffle join."""
    return broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table, raising if it exceeds ``max_rows`` to avoid exhausting driver memory."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise YearTwoError(f"Expected at most {max_rows:,} rows of {description}.")
    return collected
