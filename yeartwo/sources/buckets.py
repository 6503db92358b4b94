"""Bucketed tables, which avoid a shuffle for joins and aggregations on the bucket key.

Parquet does not record bucketing, and the catalog may not persist across sessions. The bucket layout is therefore
stored in a sidecar file, and each session that reads the data registers it as an external table.

Each bucket is read by a single task, so the sidecar is omitted if a hot key skews its bucket. The files are then
read as plain Parquet, with parallelism based on their size, and Spark shuffles only that table.
"""

import hashlib
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from yeartwo.sources import files
from yeartwo.sources.schemas import TableSpec

MAX_BUCKETS = 1 << 16

_LAYOUT_FILE = "_buckets.json"
_MIN_BYTES_PER_BUCKET = 1 << 20
_TARGET_BYTES_PER_BUCKET = 1 << 29
_SKEW_TOLERANCE_ROWS = 1000


def choose_bucket_count(spark: SparkSession, n_bytes: int) -> int:
    """Choose up to one bucket per core for small tables, otherwise one per 512 MiB, rounded up to a power of two."""
    cores = spark.sparkContext.defaultParallelism
    target_count = max(
        1,
        min(cores, n_bytes // _MIN_BYTES_PER_BUCKET),
        n_bytes // _TARGET_BYTES_PER_BUCKET,
    )
    return min(1 << (target_count - 1).bit_length(), MAX_BUCKETS)


def write_bucketed(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Write a new table with ``spec.n_buckets`` buckets. A skewed bucket is written by multiple tasks."""
    spark = df.sparkSession
    key = spec.bucket_by
    staging_table = _staging_table_name()
    writer = (
        df.hint("rebalance", spec.n_buckets, key)
        .write.format("parquet")
        .partitionBy(*spec.partition_by)
    )
    writer.bucketBy(spec.n_buckets, key).sortBy(key).saveAsTable(
        staging_table, path=files.qualify_path(spark, path)
    )
    _drop_table(spark, staging_table)
    if key == spec.key or _is_balanced(spark.read.schema(spec.ddl).parquet(path), spec):
        files.write_note(
            spark,
            files.join(path, _LAYOUT_FILE),
            json.dumps({"key": key, "n_buckets": spec.n_buckets}),
        )


def is_bucketed(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, files.join(path, _LAYOUT_FILE))


def read_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return a stored table's bucket count, or None if it is read as plain Parquet."""
    return json.loads(
        files.read_marker(spark, files.join(path, _LAYOUT_FILE)) or "{}"
    ).get("n_buckets")


def read_bucketed(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a bucketed table through the catalog. Stored tables are immutable, so each is registered only once."""
    location = files.qualify_path(spark, path)
    name = f"yeartwo_{spec.name}_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
    if not spark.catalog.tableExists(name):
        _register_table(spark, name, location, spec)
    return spark.table(name)


def _register_table(
    spark: SparkSession, name: str, location: str, spec: TableSpec
) -> None:
    """Create a staging table and rename it after partition recovery, so that readers never see a partial table."""
    layout = json.loads(files.read_marker(spark, files.join(location, _LAYOUT_FILE)))
    staging = _staging_table_name()
    partitions = (
        f"PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
    )
    buckets = "CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS".format(
        **layout
    )
    escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {staging} ({spec.ddl}) USING parquet {partitions} {buckets} LOCATION '{escaped_path}'"
    )
    if spec.partition_by:
        spark.catalog.recoverPartitions(staging)
    try:
        spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
    except AnalysisException:
        _drop_table(spark, staging)
        if not spark.catalog.tableExists(name):
            raise


def _staging_table_name() -> str:
    return f"yeartwo_draft_{uuid.uuid4().hex}"


def _drop_table(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry. The table is external, so its data files remain."""
    spark.sql(f"DROP TABLE {name}")


def _is_balanced(df: DataFrame, spec: TableSpec) -> bool:
    """Return whether every bucket has at most twice the mean row count, plus the skew tolerance."""
    bucket_sizes = df.groupBy(pmod(F.hash(spec.bucket_by), lit(spec.n_buckets))).count()
    max_rows, total_rows = bucket_sizes.agg(F.max("count"), F.sum("count")).first()
    return (
        not total_rows
        or max_rows <= 2 * total_rows / spec.n_buckets + _SKEW_TOLERANCE_ROWS
    )
