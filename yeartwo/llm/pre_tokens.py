"""Split texts into pre-tokens, the spans a tokenizer encodes independently, and cache their token ids by hash.

No token crosses the boundary between a word and the following space. A text can therefore be encoded as its
leading span followed by each span that starts at such a space, and repeated spans only need to be encoded once.
"""

from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from yeartwo.llm.batches import hash_spans
from yeartwo.llm.vocabularies import Encode, build_encoder

UNKNOWN = -1

# Prepended to each pre-token so that the tokenizer does not treat it as the start of a text.
_DUMMY_PREFIX = "a"
_IDS_PER_ENTRY = 6


class PreTokens(NamedTuple):
    """Byte spans of ``data``. Text n is its leading span ``openings[n]`` plus spans ``bounds[n]:bounds[n + 1]``."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    openings: list[str]

    def encoded(self, indices: np.ndarray, encode: Encode) -> list[list[int]]:
        """Return the token ids of the spans at ``indices``."""
        offsets = zip(
            self.starts[indices].tolist(), self.stops[indices].tolist(), strict=True
        )
        prefixed = [
            _DUMMY_PREFIX + self.data[start:stop].decode(errors="replace")
            for start, stop in offsets
        ]
        n_prefix_tokens = len(encode([_DUMMY_PREFIX])[0])
        return [ids[n_prefix_tokens:] for ids in encode(prefixed)]


def split_texts(texts: list[bytes]) -> PreTokens:
    data = b"".join([bytes(3), *texts])
    byte_values = np.frombuffer(data, np.uint8)
    text_starts = np.cumsum([3, *map(len, texts)])

    # Never split inside a whitespace run. In UTF-8, every non-ASCII whitespace character and SentencePiece's
    # space marker is either two bytes starting with C2 or three bytes starting with E1 to E3.
    spaces = np.flatnonzero(byte_values == 0x20)
    prev1, prev2, prev3 = (byte_values[spaces - offset] for offset in (1, 2, 3))
    follows_word = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[follows_word]] = True
    is_boundary[text_starts] = False

    starts = np.flatnonzero(is_boundary)
    bounds = np.searchsorted(starts, text_starts)
    next_boundary = np.append(starts, len(data))
    stops = np.minimum(next_boundary[1:], np.repeat(text_starts[1:], np.diff(bounds)))
    leading_stops = np.minimum(next_boundary[bounds[:-1]], text_starts[1:])
    leading_spans = [
        data[a:b].decode(errors="replace")
        for a, b in zip(text_starts.tolist(), leading_stops.tolist())
    ]
    return PreTokens(
        data, starts, stops, hash_spans(data, starts, stops), bounds, leading_spans
    )


class HashTable(NamedTuple):
    """Vectorized linear-probing hash table that maps 64-bit hashes to nonnegative values."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def with_room(cls, n_entries: int, value_type: type) -> "HashTable":
        """Create an empty table sized for ``n_entries`` at a load factor of at most 0.5."""
        n_slots = 2 << max(n_entries - 1, 0).bit_length()
        return cls(np.zeros(n_slots, np.uint64), np.full(n_slots, UNKNOWN, value_type))

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert hashes, which must be distinct and not yet in the table. Earlier hashes take priority on collision."""
        slot_mask = len(self.keys) - 1
        pending = np.arange(len(hashes))
        slots = hashes.view(np.int64) & slot_mask
        while len(pending):
            unique_slots, first_indices = np.unique(slots, return_index=True)
            placed = first_indices[self.values[unique_slots] == UNKNOWN]
            self.keys[slots[placed]], self.values[slots[placed]] = (
                hashes[pending[placed]],
                values[pending[placed]],
            )
            pending = np.delete(pending, placed)
            slots = (np.delete(slots, placed) + 1) & slot_mask

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or ``UNKNOWN`` if it is missing."""
        slot_mask = len(self.keys) - 1
        slots = hashes.view(np.int64) & slot_mask
        results = self.values[slots]
        pending = np.flatnonzero((results != UNKNOWN) & (self.keys[slots] != hashes))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) & slot_mask
            results[pending] = self.values[next_slots]
            pending = pending[
                (results[pending] != UNKNOWN)
                & (self.keys[next_slots] != hashes[pending])
            ]
        return results


class CachingEncoder:
    """Text encoder that caches the token ids of each pre-token. The cache is cleared when full."""

    def __init__(self, tokenizer: tuple[str, bytes], max_entries: int = 1 << 19):
        self._encode = build_encoder(*tokenizer)
        self._max_entries = max_entries
        self._entries_left = self._n_ids = 0
        self._places = HashTable.with_room(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        spans = split_texts(texts)
        self._make_room(spans)
        entries = self._places.get(spans.hashes)
        misses = np.flatnonzero(entries == UNKNOWN)
        _, first_indices, inverse = np.unique(
            spans.hashes[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._learn(spans, misses[first_indices])[inverse]

        starts = entries >> 32
        lengths = entries & 0xFFFFFFFF
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        ]
        per_text = zip(
            self._encode(spans.openings),
            pairwise(offsets[spans.bounds].tolist()),
            strict=True,
        )
        return [
            np.concatenate([np.array(leading_ids, np.uint32), ids[start:stop]])
            for leading_ids, (start, stop) in per_text
        ]

    def _make_room(self, spans: PreTokens) -> None:
        max_new_ids = 3 * len(spans.data)
        if len(spans.hashes) > self._entries_left or self._n_ids + max_new_ids > len(
            self._ids
        ):
            self._entries_left, self._n_ids = (
                max(self._max_entries, len(spans.hashes)),
                0,
            )
            self._places = HashTable.with_room(self._entries_left, np.int64)
            self._ids = np.zeros(
                _IDS_PER_ENTRY * self._max_entries + max_new_ids, np.uint32
            )

    def _learn(self, spans: PreTokens, new_indices: np.ndarray) -> np.ndarray:
        """Encode and cache new spans, and return their cache entries.

        Each entry packs the offset into the id buffer in its high 32 bits and the token count in its low 32 bits.
        """
        encoded = spans.encoded(new_indices, self._encode)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        entries = (self._n_ids + np.cumsum(lengths) - lengths) << 32 | lengths
        self._places.put(spans.hashes[new_indices], entries)
        self._ids[self._n_ids : self._n_ids + len(ids)] = ids
        self._entries_left, self._n_ids = self._entries_left - len(
            new_indices
        ), self._n_ids + len(ids)
        return entries
