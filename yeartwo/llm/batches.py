"""Utilities for processing Arrow batches of text inside a task with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

T = TypeVar("T")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_BYTES = 1 << 19
_LONG_SPAN_BYTES = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to 8 MB for actions inside the block, unless the session already sets a limit.

    Both the JVM and the Python worker hold a copy of each batch off-heap, so Spark's memory limits do not count it.
    """
    is_unset = spark.conf.get(_BATCH_SETTING, None) is None
    if is_unset:
        spark.conf.set(_BATCH_SETTING, "8m")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_BATCH_SETTING)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Broadcast plain-data ``args`` and return a getter that lazily builds and caches ``factory(*args)`` in tasks.

    A worker process reuses broadcast values across tasks, so each worker builds the object only once.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def iter_utf8_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield whole texts as UTF-8 bytes, in order, in chunks of about 512 KB. Nulls become empty bytes."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        if stop > start:
            yield [
                text or b""
                for text in texts[start:stop].cast(pa.large_binary()).to_pylist()
            ]


def iter_utf8(texts: pa.Array) -> Iterator[bytes]:
    for chunk in iter_utf8_chunks(texts):
        yield from chunk


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    return (text.decode(errors="replace") for text in iter_utf8(texts))


def rebatch(
    batches: Iterable[T], min_rows: int, concat: Callable[[list[T]], T] = np.concatenate
) -> Iterator[T]:
    """Concatenate arrays or tables in order into batches of at least ``min_rows``, then any non-empty remainder."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= min_rows:
            combined = concat(buffer)
            buffer = []
            n_buffered = 0
            yield combined
    if n_buffered:
        yield concat(buffer)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:stop]``. Short spans are hashed in vectorized eight-byte steps."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = stops - starts
    hashes = splitmix64(
        splitmix64(lengths.astype(np.uint64))
        ^ (uint64_view[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
    )
    pending_spans = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending_spans] - offset
        words = (
            uint64_view[starts[pending_spans] + offset]
            & _LOW_BYTE_MASKS[remaining_bytes.clip(max=8)]
        )
        hashes[pending_spans] = splitmix64(hashes[pending_spans] ^ words)
        pending_spans = pending_spans[remaining_bytes > 8]
    for span in pending_spans.tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : stops[span]])
    return hashes
