"""Look up which of a batch's integer keys already exist, at a cost that scales with the batch and not the table.

The keys of an immutable table are stored in a separate sorted index, in small row groups with Parquet Bloom
filters. A manifest lists each file's minimum and maximum key. A lookup has three steps:

1. File pruning: only files whose key range contains one of the batch's keys are opened.
2. Predicate pushdown: the keys are passed to Parquet as ranges, split at the widest gaps. A very old key in a batch
   of new ones therefore costs one row group, or none if the Bloom filter rules it out.
3. Join: the scanned keys are joined with the batch's keys, which are broadcast if there are few enough.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from yeartwo.sources import files

KEYS_PER_ROW_GROUP = 1 << 16
KEYS_PER_FILE = 1 << 24
# Limits how much a lookup collects and broadcasts, at eight bytes per key.
MAX_COLLECTED_KEYS = 1 << 20

_MAX_RANGES = 128


class IndexFile(NamedTuple):
    path: str
    lowest: int
    highest: int


def get_or_build_key_index(
    spark: SparkSession, folder: str, load_keys: Callable[[], DataFrame]
) -> list[IndexFile]:
    """Return the index files in ``folder``, building the index from the single column of ``load_keys()`` if needed.

    The manifest is written last, so an interrupted build is rerun on the next call.
    """
    manifest_path = files.join(folder, "files.json")
    manifest = files.read_marker(spark, manifest_path)
    if manifest is None:
        manifest = json.dumps(_write_sorted(load_keys().toDF("key"), folder))
        files.write_note(spark, manifest_path, manifest)
    return [
        IndexFile(files.join(folder, name), min_key, max_key)
        for name, min_key, max_key in json.loads(manifest)
    ]


def flag_existing_keys(
    df: DataFrame, key: str, index: Sequence[IndexFile], flag_col: str = "is_stored"
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in the index (false for null keys).

    ``df`` is evaluated several times. A batch too large to broadcast uses a sort-merge join, which still includes
    only the stored keys near the batch's own.
    """
    keys = df.select(col(key).cast("long").alias("key")).dropna().distinct()
    lows, highs, can_broadcast = _compute_key_ranges(keys) if index else ([], [], True)
    paths, overlaps = [], np.zeros(len(lows), bool)
    for file in index:
        start = np.searchsorted(highs, file.lowest)
        stop = np.searchsorted(lows, file.highest, "right")
        if start < stop:
            paths.append(file.path)
            overlaps[start:stop] = True
    if not paths:
        return df.withColumn(flag_col, lit(False))

    candidates = (
        df.sparkSession.read.schema("key long")
        .parquet(*paths)
        .filter(_within(lows[overlaps], highs[overlaps]))
    )
    hint = "broadcast" if can_broadcast else "merge"
    matched = candidates.join(keys.hint(hint), "key", "left_semi").select(
        col("key").alias(key), lit(True).alias(flag_col)
    )
    flagged = df.drop(flag_col).join(matched.distinct().hint(hint), key, "left")
    return flagged.select(
        *df.drop(flag_col).columns, col(flag_col).isNotNull().alias(flag_col)
    )


def _write_sorted(keys: DataFrame, folder: str) -> list[tuple[str, int, int]]:
    attempt_dir = f"keys-{uuid.uuid4().hex}"
    write_options = {
        "maxRecordsPerFile": KEYS_PER_FILE,
        "parquet.block.row.count.limit": KEYS_PER_ROW_GROUP,
        "parquet.bloom.filter.enabled#key": True,
        "parquet.bloom.filter.expected.ndv#key": KEYS_PER_ROW_GROUP,
        "parquet.enable.dictionary": False,
    }
    sorted_keys = (
        keys.select(col("key").cast("long")).dropna().distinct().orderBy("key")
    )
    sorted_keys.write.options(**write_options).parquet(files.join(folder, attempt_dir))
    stored_keys = keys.sparkSession.read.schema("key long").parquet(
        files.join(folder, attempt_dir)
    )
    ranges = (
        stored_keys.groupBy("_metadata.file_name")
        .agg(F.min("key"), F.max("key"))
        .collect()
    )
    return sorted(
        (f"{attempt_dir}/{name}", min_key, max_key) for name, min_key, max_key in ranges
    )


def _compute_key_ranges(keys: DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the sorted lower and upper bounds of ranges covering the keys, and whether each range is a single key."""
    collected_keys = keys.limit(MAX_COLLECTED_KEYS + 1).toArrow()["key"].to_numpy()
    if len(collected_keys) <= MAX_COLLECTED_KEYS:
        return np.sort(collected_keys), np.sort(collected_keys), True
    min_key, max_key = keys.agg(F.min("key"), F.max("key")).first()
    range_id = shiftright(
        "key", ((max_key - min_key) // MAX_COLLECTED_KEYS).bit_length()
    )
    ranges = (
        keys.groupBy(range_id)
        .agg(F.min("key").alias("low"), F.max("key").alias("high"))
        .toArrow()
    )
    return np.sort(ranges["low"].to_numpy()), np.sort(ranges["high"].to_numpy()), False


def _within(lows: np.ndarray, highs: np.ndarray) -> str:
    """Build a SQL predicate covering all the ranges, merging the closest ones to limit its length."""
    gaps = lows[1:].view(np.uint64) - highs[:-1].view(np.uint64)
    breaks = np.sort(np.argsort(gaps)[1 - _MAX_RANGES :])
    breaks = breaks[gaps[breaks] > 1]
    return _build_range_predicate(
        list(
            zip(
                lows[[0, *breaks + 1]].tolist(),
                highs[[*breaks, -1]].tolist(),
                strict=True,
            )
        )
    )


def _build_range_predicate(ranges: list[tuple[int, int]]) -> str:
    """Build a predicate nested as a binary search, so that each key is compared against only a few ranges.

    Single-key ranges use equality, because range comparisons cannot use a Bloom filter.
    """
    low = ranges[0][0]
    high = ranges[-1][1]
    mid = len(ranges) // 2
    bounds = f"key = {low}L" if low == high else f"key >= {low}L AND key <= {high}L"
    return (
        f"{bounds} AND ({_build_range_predicate(ranges[:mid])} OR {_build_range_predicate(ranges[mid:])})"
        if mid
        else bounds
    )
