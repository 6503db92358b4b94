"""Merge-on-read upserts for plain Parquet, backed by a change log stored alongside the table.

The cost of an upsert therefore scales with the number of changed rows, not the size of the table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc_nulls_last, lit, row_number

from yeartwo.sources.change_log import ChangeLog
from yeartwo.sources.literals import local_table
from yeartwo.sources.schemas import TableSpec


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, treating nulls as oldest.

    Spark also applies the top-1 limit before the shuffle, so a hot key shuffles only one row per task.
    """
    window = Window.partitionBy(*key).orderBy(
        *[desc_nulls_last(column) for column in order_by]
    )
    return (
        df.withColumn("_age", row_number().over(window)).filter("_age = 1").drop("_age")
    )


class KeyedTable:
    """A stored, single-writer table with one row per key.

    Rows are deduplicated by keeping the greatest ``order_by`` values per key, with ties going to the latest write.
    Tables of running totals pass ``combine`` to aggregate each key's rows instead. ``base`` holds initial rows that
    are stored elsewhere and precede all changes. If ``base`` is bucketed according to ``spec``, reads preserve that
    bucketing, both before and after compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
        base: DataFrame | None = None,
    ):
        self._base = (
            local_table(spark, [], spec.ddl) if base is None else spec.conform(base)
        )
        self.spec, self.key = spec, list(key)
        self._combine = combine or (
            lambda df: latest_per_key(df, key, [*order_by, "version"])
        )
        self._log = ChangeLog(spark, folder, spec, self._combine)

    def upsert(self, df: DataFrame, source: str) -> None:
        """Upsert a batch of changes. Retries with the same ``source`` are idempotent."""
        self._log.append(df, source)

    def read(self) -> DataFrame:
        """Return the current rows. Unchanged rows are not shuffled if they are bucketed or few keys changed."""
        manifest = self._log.manifest()
        df = (
            self._log.read_snapshot(manifest.snapshot)
            if manifest.snapshot
            else self._base
        )
        if manifest.parts:
            changes = self._log.scan([part.path for part in manifest.parts])
            rows_to_merge = (
                df.join(changes, self.key, "left_semi")
                .withColumn("version", lit(0))
                .unionByName(changes)
            )
            if self.spec.n_buckets:
                # A union preserves partitioning when both sides share it.
                rows_to_merge = rows_to_merge.repartition(
                    self.spec.n_buckets, self.spec.bucket_by
                )
            unchanged_rows = df.join(changes, self.key, "left_anti")
            df = unchanged_rows.unionByName(
                self._combine(rows_to_merge), allowMissingColumns=True
            )
        return df.select(*self.spec.columns)

    def compact(self) -> None:
        """Rewrite the whole table with its changes applied, so that reads become a plain scan again."""
        if self._log.manifest().parts:
            self._log.replace_by_snapshot(self.read())
