"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

A document longer than the context window is first split into full windows. The remainder, like any shorter
document, is kept as one piece. Each task pools these pieces and assigns them, longest first, to the open window
with the least remaining capacity that fits. Texts are tokenized once, and neither texts nor tokens are shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    rpad,
    substring,
    transform,
    when,
)

from yeartwo.llm.batches import cache_per_worker, iter_utf8_chunks
from yeartwo.llm.expressions import null_to_empty
from yeartwo.llm.pre_tokens import CachingEncoder
from yeartwo.llm.vocabularies import read_tokenizer

ID_TYPE = np.dtype("<u4")

_TOKENS_PER_BATCH = 1 << 19
# Memory overhead of each pooled piece, measured in tokens.
_PIECE_OVERHEAD = 64


class Piece(NamedTuple):
    doc_id: object
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 2048,
    key: str = "doc_id",
    text: str = "text",
    pool_tokens: int = 8_000_000,
) -> DataFrame:
    """Return one row per packed sequence of at most ``window`` tokens. ``tokenizer`` is a tokenizer file path.

    The columns are ``sequence_id`` (unique, not consecutive), ``n_tokens``, ``token_ids`` (unpadded
    little-endian uint32 values) and ``pieces``. Each piece records its ``doc_id``, its ``start`` in the
    document, its ``length``, the document's ``doc_tokens`` and its ``offset`` in the sequence.

    ``end_id`` is appended to every document, so a null or empty text yields only that token. All rows are packed,
    including duplicates and null ids. Pieces of equal length are placed in input order. Other columns are ignored,
    and empty input produces no sequences. ``pool_tokens`` bounds per-task memory. Pools are built from consecutive
    rows, so the output is deterministic for the same input files. Do not sort the input by length.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token.")
    get_encoder = cache_per_worker(
        docs.sparkSession, CachingEncoder, read_tokenizer(tokenizer)
    )

    def tokenize_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encode = get_encoder().encode
        end_token = np.array([end_id], ID_TYPE)
        for batch in batches:
            encoded = (
                ids
                for chunk in iter_utf8_chunks(batch["text"])
                for ids in encode(chunk)
            )
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                ids = np.concatenate([text_ids, end_token], dtype=ID_TYPE)
                for start in range(0, len(ids), window):
                    yield Piece(
                        doc_id, start, len(ids), ids[start : start + window].copy()
                    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _pack_sequences(tokenize_and_split(batches), window, pool_tokens)
        while sequence_batch := list(
            islice(sequences, max(_TOKENS_PER_BATCH // window, 1))
        ):
            yield _to_record_batch(sequence_batch)

    texts = docs.select(
        col(key).cast("long").alias("doc_id"), null_to_empty(text).alias("text")
    )
    piece_schema = (
        "doc_id: long, start: long, length: long, doc_tokens: long, offset: long"
    )
    packed = texts.mapInArrow(
        pack, f"n_tokens long, token_ids binary, pieces array<struct<{piece_schema}>>"
    )
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def pad_sequences(sequences: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Right-pad the ``token_ids`` from ``pack_documents`` to ``window`` with ``pad_id``, and add ``n_padding``.

    Sequences whose length is a power of two are not padded, since they can be batched with others of that length.
    """
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        greatest("n_tokens", lit(window))
    )
    pad_bytes = lit(np.array([pad_id], ID_TYPE).tobytes())
    padded = rpad("token_ids", (length * ID_TYPE.itemsize).cast("int"), pad_bytes)
    return sequences.withColumns(
        {"token_ids": padded, "n_padding": length - col("n_tokens")}
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output into one row per piece, with its ``sequence_id`` and ``token_ids`` slice."""

    def with_token_ids(piece):
        first_byte = piece["offset"] * ID_TYPE.itemsize + 1
        n_bytes = piece["length"] * ID_TYPE.itemsize
        return piece.withField(
            "token_ids",
            substring("token_ids", first_byte.cast("int"), n_bytes.cast("int")),
        )

    return sequences.select("sequence_id", inline(transform("pieces", with_token_ids)))


def best_fit_decreasing(lengths: Sequence[int], window: int) -> list[list[int]]:
    """Bin-pack ``lengths``, each from 1 to ``window``, and return the indices assigned to each window."""
    windows = []
    open_windows = _CapacitySegmentTree(window)
    for item in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        window_index, capacity = open_windows.take_tightest(lengths[item]) or (
            len(windows),
            window,
        )
        if window_index == len(windows):
            windows.append([])
        windows[window_index].append(item)
        if capacity > lengths[item]:
            open_windows.put(window_index, capacity - lengths[item])
    return windows


class _CapacitySegmentTree:
    """Segment tree with one leaf per remaining capacity. Each node stores the max available capacity in its subtree."""

    def __init__(self, window: int):
        self._first_leaf = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room = [[] for _ in range(window + 1)]

    def put(self, window_index: int, capacity: int) -> None:
        self._with_room[capacity].append(window_index)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return its index and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._first_leaf
        window_index = self._with_room[capacity].pop()
        self._refresh(capacity)
        return window_index, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        self._most_room[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _pack_sequences(
    pieces: Iterable[Piece], window: int, pool_tokens: int
) -> Iterator[list[Piece]]:
    pool, pool_size = [], 0
    for piece in pieces:
        if len(piece.ids) == window:
            yield [piece]
            continue
        pool.append(piece)
        pool_size += len(piece.ids) + _PIECE_OVERHEAD
        if pool_size >= pool_tokens:
            yield from _pack_pool(pool, window)
            pool, pool_size = [], 0
    yield from _pack_pool(pool, window)


def _pack_pool(pool: Sequence[Piece], window: int) -> Iterator[list[Piece]]:
    for indices in best_fit_decreasing([len(piece.ids) for piece in pool], window):
        yield [pool[index] for index in indices]


def _to_record_batch(sequences: Sequence[Sequence[Piece]]) -> pa.RecordBatch:
    metadata = []
    for pieces in sequences:
        offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
        metadata.append(
            [
                (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
                for p, offset in zip(pieces, offsets)
            ]
        )
    piece_type = pa.struct(
        {
            name: pa.int64()
            for name in ("doc_id", "start", "length", "doc_tokens", "offset")
        }
    )
    token_bytes = [
        b"".join(piece.ids.tobytes() for piece in pieces) for pieces in sequences
    ]
    return pa.record_batch(
        {
            "n_tokens": [len(ids) // ID_TYPE.itemsize for ids in token_bytes],
            "token_ids": pa.array(token_bytes, pa.binary()),
            "pieces": pa.array(metadata, pa.list_(piece_type)),
        }
    )
