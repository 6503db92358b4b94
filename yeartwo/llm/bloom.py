"""Bloom filters over a column of 64-bit hashes, built on the executors.

Each hash sets one bit in each 16-bit quarter of a single 64-bit word. The filter tracks both the bits set at least
once and those set at least twice. Partial filters merge in any order, since a bit set in both was set twice.

The full filter grows with the table and never leaves the executors: tasks shuffle only the words they updated, and
each shard is merged independently. Only words that could match a hash are kept, and these are folded (bitwise OR)
into the small broadcast filter. Its size therefore scales with the values that must match, not the input row count.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, call_function, col, lit, shiftright

from yeartwo.llm.batches import rebatch
from yeartwo.session import checkpoint

MAX_FILTER_BYTES = 128 << 20

_WORDS_PER_ROW = 2
_FOLD_FACTOR = 2
_SHARD_WORDS = 1 << 16
_HASHES_PER_PART = 1 << 20
# Bit offset of each quarter of a word -> shift to the four high hash bits that select a bit in that quarter.
_QUARTER_SHIFTS = {0: 48, 16: 52, 32: 56, 48: 60}
_PARTIAL_DTYPE = np.dtype([("word", "<i8"), ("once", "<u8"), ("twice", "<u8")])


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter. To test membership, call it on a column of hashes or use ``holds`` inside a task."""

    words: Broadcast

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bitset = self.words.value
        word_indices, masks = _places(hashes, len(bitset))
        return bitset[word_indices] & masks == masks

    def __call__(self, hashes: Column) -> Column:
        @arrow_udf("boolean")
        def in_bloom_filter(values: pa.Array) -> pa.Array:
            return pa.array(self.holds(values.to_numpy()))

        # Mark as nondeterministic so the optimizer does not copy it across a join or evaluate its argument twice.
        return in_bloom_filter.asNondeterministic()(hashes)


def build_membership_filter(
    hashes_df: DataFrame, n_rows: int, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter that matches every value in the single column of ``hashes_df``.

    The filter uses up to eight bytes per row, capped at ``max_bytes``, which bounds the data collected and broadcast.
    The false positive rate is about 1 in 1,000, rising to 1 in 200 at two bytes per value and higher with less space.
    """
    hash_col = col("word")
    positions = [
        shiftright(hash_col, shift).bitwiseAND(15).cast("int") + offset
        for offset, shift in _QUARTER_SHIFTS.items()
    ]
    mask = sum(
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return _fold(
        hashes_df.toDF("word").withColumn("bits", mask), _folded_size(n_rows, max_bytes)
    )


def build_duplicate_filter(
    hashes_df: DataFrame, n_rows: int, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Like ``build_membership_filter``, but for values that occur at least twice. Unique values use almost no space."""
    words_df = checkpoint(
        _build_duplicate_filter_words(
            hashes_df, _next_power_of_two(n_rows * _WORDS_PER_ROW)
        )
    )
    return _fold(words_df, _folded_size(words_df.count(), max_bytes))


def _folded_size(n_values: int, max_bytes: int) -> int:
    return _next_power_of_two(min(n_values // _FOLD_FACTOR, max_bytes // 16))


def _fold(words_df: DataFrame, n_words: int) -> BloomFilter:
    """Fold the filter into ``n_words`` words and broadcast it. Sizes are powers of two, so lookups stay valid."""
    word_index = col("word").bitwiseAND(n_words - 1).cast("int").alias("place")
    folded = words_df.groupBy(word_index).agg(bit_or("bits").alias("bits")).toArrow()
    bitset = np.zeros(n_words, np.int64)
    bitset[folded["place"].to_numpy()] = folded["bits"].to_numpy()
    return BloomFilter(
        words_df.sparkSession.sparkContext.broadcast(bitset.view(np.uint64))
    )


def _build_duplicate_filter_words(hashes_df: DataFrame, n_words: int) -> DataFrame:
    """Return each ``word`` of the full filter that has ``bits`` set at least twice in all four quarters."""

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes in rebatch(
            (batch.column(0).to_numpy() for batch in batches), _HASHES_PER_PART
        ):
            entries = np.zeros(len(hashes), _PARTIAL_DTYPE)
            entries["word"], entries["once"] = _places(hashes, n_words)
            merged = _merge_entries(entries)
            shards, shard_starts = np.unique(
                merged["word"] // _SHARD_WORDS, return_index=True
            )
            payloads = [
                shard_entries.tobytes()
                for shard_entries in np.split(merged, shard_starts[1:])
            ]
            yield pa.record_batch(
                {"shard": shards, "part": pa.array(payloads, pa.binary())}
            )

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bitsets = {
            "once": np.zeros(_SHARD_WORDS, np.uint64),
            "twice": np.zeros(_SHARD_WORDS, np.uint64),
        }
        for batch in batches:
            merged = _merge_entries(
                np.frombuffer(b"".join(batch["part"].to_pylist()), _PARTIAL_DTYPE)
            )
            word_indices = merged["word"] % _SHARD_WORDS
            bitsets["twice"][word_indices] |= merged["twice"] | (
                bitsets["once"][word_indices] & merged["once"]
            )
            bitsets["once"][word_indices] |= merged["once"]
        duplicate_bits = bitsets["twice"].view(np.int64)
        candidates = np.flatnonzero(
            duplicate_bits.view(np.uint16).reshape(-1, 4).all(axis=1)
        )
        yield pa.record_batch(
            {
                "word": key[0].as_py() * _SHARD_WORDS + candidates,
                "bits": duplicate_bits[candidates],
            }
        )

    partials_df = hashes_df.mapInArrow(build_partial_filters, "shard long, part binary")
    return partials_df.groupBy("shard").applyInArrow(
        merge_shard, "word long, bits long"
    )


def _next_power_of_two(number: int) -> int:
    return 1 << number.bit_length()


def _places(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each hash."""
    hashes = hashes.view(np.int64)
    masks = sum(
        1 << (offset + (hashes >> shift & 15))
        for offset, shift in _QUARTER_SHIFTS.items()
    )
    return hashes & (n_words - 1), masks.view(np.uint64)


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Reduce to one entry per word. Adjacent entries are merged pairwise, so n entries take log n steps."""
    entries = entries[np.argsort(entries["word"])]
    while True:
        rank_in_group = np.arange(len(entries)) - np.searchsorted(
            entries["word"], entries["word"]
        )
        right_indices = np.flatnonzero(rank_in_group % 2)
        if not len(right_indices):
            return entries
        once, twice = entries["once"], entries["twice"]
        twice[right_indices - 1] |= twice[right_indices] | (
            once[right_indices - 1] & once[right_indices]
        )
        once[right_indices - 1] |= once[right_indices]
        entries = np.delete(entries, right_indices)
