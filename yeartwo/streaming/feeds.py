"""Streaming file sources that read Parquet from landing folders."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from yeartwo.operators.sizing import estimate_partition_count
from yeartwo.session import get_shuffle_partitions
from yeartwo.sources import files
from yeartwo.sources.schemas import TableSpec

# Without a watermark, state grows with the number of keys, so use RocksDB to keep it on disk instead of the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming file source and its trigger settings.

    If ``every`` is a trigger interval, such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes all available files and terminates; the next run resumes from the checkpoint. ``partitions``
    defaults to the session's shuffle partitions and cannot be changed after a query's first run.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    every: str | None = None
    partitions: int | None = None

    def read(self, spec: TableSpec) -> DataFrame:
        reader = self.spark.readStream.schema(spec.ddl)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def start(
        self, writer: DataStreamWriter, output: str, job_name: str
    ) -> StreamingQuery:
        """Start a streaming query with its checkpoint location under ``output``."""
        writer = writer.option(
            "checkpointLocation", files.join(output, "_progress", job_name)
        )
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                self.partitions or get_shuffle_partitions(self.spark)
            )
        }
        with _temporary_settings(self.spark, _STATE_SETTINGS | shuffle_settings):
            return writer.start()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored right after."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, however late duplicates arrive. Only keys are kept in the state store.

    Unlike batch deduplication, streaming deduplication has no map-side partial aggregation, so all duplicates
    of a hot key would be shuffled to one task. To limit skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [key]
    )


def foreach_batch_writer(
    stream: DataFrame, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Pass each micro-batch's new or updated rows to ``write_batch``, with a name that is stable across retries."""
    return stream.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, f"batch-{batch_id}")
    )


def backfill(
    df: DataFrame, folder: str, start_query: Callable[[Feed], StreamingQuery]
) -> None:
    """Replay an entire table through a streaming query in three micro-batches.

    The rows are appended to ``folder`` in two splits and the query runs after each, simulating scheduled
    runs, so the second run resumes from the first run's checkpoint.
    """
    n_partitions = min(
        estimate_partition_count(df), get_shuffle_partitions(df.sparkSession)
    )
    feed = Feed(
        df.sparkSession, folder, files_per_batch=n_partitions, partitions=n_partitions
    )
    batches_per_run = [2, 1]
    for split_df, n_batches in zip(
        df.randomSplit([*map(float, batches_per_run)], seed=1),
        batches_per_run,
        strict=True,
    ):
        split_df.repartition(n_batches * n_partitions).write.parquet(
            folder, mode="append"
        )
        start_query(feed).awaitTermination()
