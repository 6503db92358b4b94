"""Map-side token counting with a two-tier lookup.

A text's token count is the sum over its pre-tokens. Frequent pre-tokens are looked up in a broadcast hash table.
Misses fall back to a per-worker cache and then to the tokenizer. Pre-tokens are never shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from yeartwo.llm.batches import cache_per_worker, iter_utf8_chunks
from yeartwo.llm.expressions import null_to_empty
from yeartwo.llm.pre_tokens import UNKNOWN, HashTable, PreTokens, split_texts
from yeartwo.llm.vocabularies import build_encoder, read_tokenizer

TABLE_ENTRIES = 1 << 16
CACHE_ENTRIES = 1 << 19

_COUNT_DTYPE = np.dtype([("hash", "<u8"), ("count", "<i8"), ("n_tokens", "<i4")])


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    frequent: np.ndarray | None = None,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Add or overwrite the ``n_tokens`` column using the tokenizer file at ``tokenizer_path``.

    The tokenizer must split on spaces, as sentencepiece and byte-level BPE do by default. ``frequent`` is the
    output of ``frequent_pre_tokens`` for the same tokenizer. Reusing one from an earlier corpus saves a scan;
    like ``cache_entries``, it only affects performance.

    Null and empty texts have 0 tokens. Each row is counted in full and independently, including duplicates,
    and empty input produces empty output.
    """
    if frequent is None:
        frequent = frequent_pre_tokens(docs_df, tokenizer_path, text_col)
    table = HashTable.with_room(len(frequent), np.int32)
    table.put(frequent["hash"], frequent["n_tokens"])
    get_counter = cache_per_worker(
        docs_df.sparkSession,
        _TokenCounter,
        read_tokenizer(tokenizer_path),
        tuple(table),
        cache_entries,
    )

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [get_counter().count(chunk) for chunk in iter_utf8_chunks(texts)],
            pa.int64(),
        ).combine_chunks()

    return docs_df.withColumn("n_tokens", token_count(null_to_empty(text_col)))


def frequent_pre_tokens(
    docs_df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    size: int = TABLE_ENTRIES,
) -> np.ndarray:
    """Return the ``hash``, approximate ``count`` and exact ``n_tokens`` of up to ``size`` frequent pre-tokens.

    Each partition is reduced to a summary of at most ``size`` entries, and these are merged with ``treeAggregate``.
    """
    empty_table = tuple(HashTable.with_room(0, np.int32))
    get_counter = cache_per_worker(
        docs_df.sparkSession,
        _TokenCounter,
        read_tokenizer(tokenizer_path),
        empty_table,
        CACHE_ENTRIES,
    )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for chunk in (
            chunk for batch in batches for chunk in iter_utf8_chunks(batch.column(0))
        ):
            partial_counts.append(get_counter().tally(chunk))
            if sum(map(len, partial_counts)) > 4 * size:
                partial_counts = [_merge_top_counts(partial_counts, size)]
        yield pa.record_batch(
            {"summary": [_merge_top_counts(partial_counts, size).tobytes()]}
        )

    summaries_rdd = (
        docs_df.select(null_to_empty(text_col))
        .mapInArrow(summarise_partition, "summary binary")
        .rdd
    )
    return summaries_rdd.treeAggregate(
        np.zeros(0, _COUNT_DTYPE),
        lambda acc, row: _merge_top_counts(
            [acc, np.frombuffer(row.summary, _COUNT_DTYPE)], size
        ),
        lambda left, right: _merge_top_counts([left, right], size),
        depth=max(summaries_rdd.getNumPartitions().bit_length() // 4, 2),
    )


def _merge_top_counts(partial_counts: Iterable[np.ndarray], size: int) -> np.ndarray:
    entries = np.concatenate([np.zeros(0, _COUNT_DTYPE), *partial_counts])
    _, first_indices, inverse = np.unique(
        entries["hash"], return_index=True, return_inverse=True
    )
    merged = entries[first_indices]
    merged["count"] = np.bincount(inverse, entries["count"])
    return merged[np.argsort(-merged["count"], kind="stable")[:size]]


class _TokenCounter:
    """Per-worker token counter holding the tokenizer, a copy of the broadcast lookup table and a local cache."""

    def __init__(
        self,
        tokenizer: tuple[str, bytes],
        table: tuple[np.ndarray, np.ndarray],
        cache_entries: int,
    ):
        self._encode = build_encoder(*tokenizer)
        self._table = HashTable(*table)
        self._cache = {}
        self._cache_entries = cache_entries

    def count(self, texts: list[bytes]) -> np.ndarray:
        spans = split_texts(texts)
        lengths = self._table.get(spans.hashes)
        miss_indices = np.flatnonzero(lengths == UNKNOWN)
        _, first_indices, inverse = np.unique(
            spans.hashes[miss_indices], return_index=True, return_inverse=True
        )
        lengths[miss_indices] = self._through_cache(spans, miss_indices[first_indices])[
            inverse
        ]
        prefix_sums = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return np.diff(prefix_sums[spans.bounds]) + [
            len(ids) for ids in self._encode(spans.openings)
        ]

    def tally(self, texts: list[bytes]) -> np.ndarray:
        """Return the hash, frequency and token count of each pre-token that occurs more than once in ``texts``."""
        spans = split_texts(texts)
        order = np.argsort(spans.hashes)
        _, first_indices, counts = np.unique(
            spans.hashes[order], return_index=True, return_counts=True
        )
        repeated_indices = order[first_indices[counts > 1]]
        entries = np.zeros(len(repeated_indices), _COUNT_DTYPE)
        entries["hash"], entries["count"] = (
            spans.hashes[repeated_indices],
            counts[counts > 1],
        )
        entries["n_tokens"] = self._through_cache(spans, repeated_indices)
        return entries

    def _through_cache(self, spans: PreTokens, indices: np.ndarray) -> np.ndarray:
        lengths = np.array(
            [self._cache.get(key, UNKNOWN) for key in spans.hashes[indices].tolist()],
            np.int32,
        )
        is_miss = lengths == UNKNOWN
        miss_indices = indices[is_miss]
        lengths[is_miss] = [
            len(ids) for ids in spans.encoded(miss_indices, self._encode)
        ]
        if len(self._cache) + len(miss_indices) > self._cache_entries:
            self._cache.clear()
        self._cache.update(
            zip(
                spans.hashes[miss_indices].tolist(),
                lengths[is_miss].tolist(),
                strict=True,
            )
        )
        return lengths
