"""Shingle sets, bottom-k sketches, and pairwise comparison of a bounded tile of documents within a task.

A set is stored as the sorted 64-bit hashes of its shingles, using a single hash function, so its bottom-k
sketch is its first k values (Broder, 1997). Each sketch is paired with a parity bitmap in which every hash in the
set flips one bit. The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
difference (Sandes, Teodoro and Melo, 2020).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yeartwo.llm.batches import hash_spans, splitmix64, iter_utf8_chunks

_PADDING = np.iinfo(np.int64).max
_BITMAP_BITS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    ``miss_chance`` bounds the sketch filter's false negative probability for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie above 0 and at most at 1."
            )
        if self.least_shared < 1:
            raise ValueError(
                "The sketch is too small to keep to the miss chance at this threshold."
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so boundary pairs are compared without rounding error."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @cached_property
    def least_shared(self) -> int:
        """Minimum overlap of a near-duplicate pair in a full union sketch, except with probability ``miss_chance``."""
        k, p = self.sketch_size, self.threshold
        binomial_pmf = (
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes, splitting on ASCII whitespace and lowercasing A-Z.

    A text with fewer than ``shingle_words`` words forms a single shingle, and a text with no words has none.
    """
    for chunk in iter_utf8_chunks(texts):
        data = b" ".join([b"", *chunk, b""]).lower()
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        word_hashes = hash_spans(data, word_bounds[::2], word_bounds[1::2])
        shingles = _runs(word_hashes, shingle_words)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in chunk)])
        for start, stop in pairwise(
            np.searchsorted(word_bounds[::2], text_starts).tolist()
        ):
            if stop - start < shingle_words:
                yield _runs(word_hashes[start:stop], max(stop - start, 1))
            else:
                doc_shingles = np.sort(shingles[start : stop - shingle_words + 1])
                yield doc_shingles[
                    np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                ]


def _runs(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` words."""
    hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes = splitmix64(hashes ^ word_hashes[offset : offset + len(hashes)])
    return hashes.view(np.int64)


def parity_bitmap(hashes: np.ndarray) -> bytes:
    return np.packbits(
        np.bincount(hashes & (_BITMAP_BITS - 1), minlength=_BITMAP_BITS) & 1
    ).tobytes()


def find_candidate_groups(tile: pa.Table, config: SimilarityConfig) -> list[np.ndarray]:
    """Group a tile's row indices so that every candidate near-duplicate pair falls in the same group.

    Each row holds its set's ``n_shingles``, ``sketch`` and ``bitmap``. A pair is skipped if both rows are already in
    the same ``component``, and is skipped in this tile if both are ``away`` rows with the same ``home``.
    Rows with no candidate match are omitted.
    """
    numer, denom = config.ratio
    sizes, components, homes, is_away = (
        tile[name].to_numpy() for name in ("n_shingles", "component", "home", "away")
    )
    bitmaps = np.frombuffer(b"".join(tile["bitmap"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )
    sketches = np.full((len(tile), config.sketch_size), _PADDING)
    sketches[np.arange(config.sketch_size) < sizes[:, None]] = pc.list_flatten(
        tile["sketch"]
    )

    groups = np.arange(len(tile))
    for row in range(len(tile) - 1):
        is_eligible = (
            (groups != groups[row])
            & (components != components[row])
            & ~(is_away & (homes == homes[row]))
        )
        candidates = row + 1 + np.flatnonzero(is_eligible[row + 1 :])
        min_distance = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        min_distance = np.maximum(min_distance, np.abs(sizes[candidates] - sizes[row]))
        candidates = candidates[
            min_distance * (denom + numer)
            <= (sizes[candidates] + sizes[row]) * (denom - numer)
        ]
        if len(candidates):
            n_shared, n_sampled = union_sketch_overlap(
                sketches[row], sketches[candidates]
            )
            candidates = candidates[
                (n_shared >= config.least_shared)
                | (n_shared * denom >= n_sampled * numer)
            ]
            groups[np.isin(groups, groups[candidates])] = groups[row]
    return [
        np.flatnonzero(groups == group)
        for group in np.flatnonzero(np.bincount(groups) > 1)
    ]


def find_spanning_edges(
    components: np.ndarray, sets: Sequence[np.ndarray], config: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return edges connecting all components that share a near-duplicate pair, by exact Jaccard similarity.

    ``sets`` holds the full shingle sets. The result has fewer edges than there are documents.
    """
    numer, denom = config.ratio
    sizes = np.array([len(hashes) for hashes in sets])
    counter = _IntersectionCounter(sets)

    labels = components.copy()
    for doc in range(len(sets) - 1):
        candidates = doc + 1 + np.flatnonzero(labels[doc + 1 :] != labels[doc])
        bound = np.minimum(counter.shareable[candidates], counter.shareable[doc])
        candidates = candidates[
            (bound > 0)
            & (bound * denom >= (sizes[candidates] + sizes[doc] - bound) * numer)
        ]
        if len(candidates):
            overlap = counter.count(doc, candidates)
            to_merge = labels[
                [
                    doc,
                    *candidates[
                        overlap * denom
                        >= (sizes[candidates] + sizes[doc] - overlap) * numer
                    ],
                ]
            ]
            labels[np.isin(labels, to_merge)] = to_merge.min()
    return sorted(
        {
            (old, new)
            for old, new in zip(components.tolist(), labels.tolist(), strict=True)
            if old != new
        }
    )


def union_sketch_overlap(
    sketch: np.ndarray, other_sketches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of shared hashes and of total hashes in the bottom-k sketch of each pair's union.

    The hashes are a uniform sample of the union, so the ratio of the two counts estimates the Jaccard similarity.
    """
    merged = np.sort(
        np.hstack([np.broadcast_to(sketch, other_sketches.shape), other_sketches]),
        axis=1,
    )
    in_both = np.zeros(merged.shape, bool)
    in_both[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_sample = (np.cumsum(~in_both, axis=1) <= len(sketch)) & (merged != _PADDING)
    return (in_sample & in_both).sum(axis=1), (in_sample & ~in_both).sum(axis=1)


class _IntersectionCounter:
    """Computes exact intersection sizes between a tile's sets, after pruning shingles unique to one set."""

    def __init__(self, sets: Sequence[np.ndarray]):
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        ids_per_set = np.split(
            shingle_ids, np.cumsum([len(hashes) for hashes in sets])[:-1]
        )
        self._numbers = [ids[doc_freqs[ids] > 1] for ids in ids_per_set]
        self._marked = np.zeros(len(doc_freqs), bool)
        self.shareable = np.array([len(ids) for ids in self._numbers])

    def count(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of ``doc`` with each candidate. Every candidate must have ``shareable > 0``."""
        self._marked[self._numbers[doc]] = True
        hits = self._marked[
            np.concatenate([self._numbers[candidate] for candidate in candidates])
        ]
        self._marked[self._numbers[doc]] = False
        lengths = self.shareable[candidates]
        return np.add.reduceat(hits, np.cumsum(lengths) - lengths, dtype=np.int64)
