"""Candidate frequent item (heavy hitter) detection with mergeable Misra-Gries summaries.

A summary with k counters underestimates any count by at most mass / (k + 1), where mass is the total number of
occurrences summarised, and merging summaries preserves that bound (Agarwal et al., 2012). Items are
hash-partitioned, and each partition gets more counters than its mass divided by the threshold.
There are therefore no false negatives, regardless of row order or input partitioning.

Within a partition, an item is keyed by 32 bits of its hash. Colliding items are counted together,
which can only add false positives. Tasks pre-aggregate their items, so frequent items do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yeartwo.llm import bloom
from yeartwo.llm.batches import rebatch, splitmix64
from yeartwo.session import checkpoint

_ITEMS_PER_PART = 1 << 21
_MIN_ENTRIES_PER_MERGE = 1 << 20
_HALF_BITS = np.uint64(32)
_PART_SCHEMA = "partition int, mass long, singles binary, keys binary, counts binary"


class FrequencySummary(NamedTuple):
    """A Misra-Gries summary. Counters underestimate true counts by at most ``error``. Missing keys count as 0."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0


def merge(summaries: Sequence[FrequencySummary], capacity: int) -> FrequencySummary:
    """Sum the counters by key, then decrement all by the smallest amount that leaves at most ``capacity`` of them."""
    keys = np.concatenate([summary.keys for summary in summaries])
    order = np.argsort(keys)
    keys, starts = _runs(keys[order])
    counts = np.add.reduceat(
        np.concatenate([summary.counts for summary in summaries])[order],
        starts,
        dtype=np.int64,
    )
    cutoff = (
        int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if len(counts) > capacity
        else 0
    )
    mask = counts > cutoff
    return FrequencySummary(
        keys[mask],
        counts[mask] - cutoff,
        cutoff + sum(summary.error for summary in summaries),
    )


def merge_summaries(
    summaries: Iterable[FrequencySummary], capacity: int
) -> FrequencySummary:
    """Merge any number of summaries while buffering only a small multiple of ``capacity`` counters."""
    buffer, n_entries = [], 0
    for summary in summaries:
        buffer.append(summary)
        n_entries += len(summary.keys)
        if n_entries >= max(4 * capacity, _MIN_ENTRIES_PER_MERGE):
            buffer, n_entries = [merge(buffer, capacity)], 0
    return merge(buffer, capacity)


@dataclass(frozen=True)
class CandidateFilter:
    """A membership filter over candidate frequent items that can be queried on executors."""

    n_partitions: int
    slots: bloom.BloomFilter

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return self.slots.holds(
            splitmix64(_pack_partition_keys(hashes, self.n_partitions))
        )


def build_frequent_item_filter(
    df: DataFrame,
    hash_items: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    min_count: int,
    n_partitions: int,
    max_filter_bytes: int = bloom.MAX_FILTER_BYTES,
) -> CandidateFilter:
    """Build a filter that matches every item with at least ``min_count`` occurrences, with few false positives.

    ``hash_items`` returns an unsigned 64-bit hash for each occurrence in a batch of rows. The candidates are broadcast
    as a Bloom filter of at most ``max_filter_bytes``; exceeding its capacity raises the false positive rate.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = (
            _pack_partition_keys(hashes, n_partitions)
            for batch in batches
            for hashes in hash_items(batch)
        )
        return map(_parts, rebatch(slots, _ITEMS_PER_PART))

    def select_candidates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first = next(batches)
        capacity = first["mass"][0].as_py() // min_count + 1
        summary = merge_summaries(
            chain.from_iterable(map(_deserialize_summaries, chain([first], batches))),
            capacity,
        )
        keys = summary.keys[summary.counts + summary.error >= min_count]
        yield pa.record_batch(
            {
                "slot": splitmix64(np.uint64(key[0].as_py()) << _HALF_BITS | keys).view(
                    np.int64
                )
            }
        )

    partial_summaries = df.mapInArrow(summarise, _PART_SCHEMA).repartitionById(
        n_partitions, "partition"
    )
    with_total_mass = partial_summaries.withColumn(
        "mass", F.sum("mass").over(Window.partitionBy("partition"))
    )
    slots = checkpoint(
        with_total_mass.groupBy("partition").applyInArrow(
            select_candidates, "slot long"
        )
    )
    return CandidateFilter(
        n_partitions,
        bloom.build_membership_filter(slots, slots.count(), max_filter_bytes),
    )


def _pack_partition_keys(hashes: np.ndarray, n_partitions: int) -> np.ndarray:
    """Pack each hash into a slot: the partition id in the upper 32 bits and the key within it in the lower 32."""
    return (
        (hashes >> _HALF_BITS) * np.uint64(n_partitions) >> _HALF_BITS << _HALF_BITS
    ) | (hashes << _HALF_BITS >> _HALF_BITS)


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the start index of each run."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first], np.flatnonzero(is_first)


def _parts(slots: np.ndarray) -> pa.RecordBatch:
    """Build an exact summary per partition. Most keys occur once, so those are serialized without a count."""
    unique_slots, run_starts = _runs(np.sort(slots))
    counts = np.diff(run_starts, append=len(slots)).astype("<u4")
    partitions, starts = _runs(unique_slots >> _HALF_BITS)
    groups = list(
        zip(
            np.split(unique_slots.astype("<u4"), starts[1:]),
            np.split(counts, starts[1:]),
            strict=True,
        )
    )
    return pa.record_batch(
        {
            "partition": partitions.astype(np.int32),
            "mass": np.add.reduceat(counts, starts, dtype=np.int64),
            "singles": pa.array(
                [keys[n == 1].tobytes() for keys, n in groups], pa.binary()
            ),
            "keys": pa.array(
                [keys[n > 1].tobytes() for keys, n in groups], pa.binary()
            ),
            "counts": pa.array([n[n > 1].tobytes() for _, n in groups], pa.binary()),
        }
    )


def _deserialize_summaries(parts: pa.RecordBatch) -> Iterator[FrequencySummary]:
    for fields in zip(parts["singles"], parts["keys"], parts["counts"], strict=True):
        singletons, keys, counts = (
            np.frombuffer(field.as_py(), "<u4") for field in fields
        )
        yield FrequencySummary(
            np.concatenate([singletons, keys]),
            np.concatenate([np.ones_like(singletons), counts]),
        )
