"""Document fingerprints that follow edit distance: Order MinHash (Marçais et al., 2019).

A text is its overlapping k-mers, each numbered by how often it has occurred before, so that repeating a passage
adds new elements. For each of several orderings, the few smallest elements are put back into the order of the text,
and that tuple of k-mers is hashed. Two texts agree on a tuple only if they share its k-mers and have them in the
same order, so unlike plain MinHash the fingerprint tells a text from its shuffled paragraphs.

The orderings are one hash, counted from evenly spaced starting points around its range. Each is a random ordering,
and a single sort serves them all. Nothing is shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    length,
    lit,
    sequence,
    size,
    transform,
)

from yeartwo.llm.batches import iter_texts, splitmix64
from yeartwo.llm.expressions import let

_TUPLE_BYTES = 4
_HALF_BITS = np.uint64(32)
_UPPER_HALF_MASK = np.uint64(0xFFFFFFFF00000000)
# One past the last code point. It stands before and after a text, so that the shortest has k-mers too.
_PADDING_CODE_POINT = 0x110000


@dataclass(frozen=True)
class OrderMinHash:
    """``n_tuples`` tuples of ``tuple_size`` k-mers of ``kmer_chars`` code points. Compare like with like only.

    Longer tuples weigh order more and shared content less; with one k-mer, order plays no part.
    """

    kmer_chars: int = 8
    tuple_size: int = 2
    n_tuples: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.kmer_chars, self.tuple_size, self.n_tuples) < 1 or self.seed < 0:
            raise ValueError(
                "Sizes must be positive, and the seed must not be negative."
            )


def with_fingerprints(
    docs: DataFrame,
    scheme: OrderMinHash = OrderMinHash(),
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add each whole text's fingerprint, as four bytes per tuple. It replaces any column of that name.

    It depends on the text alone, case and white space included, so repeated rows agree. Null is the empty text,
    which has a fingerprint like any other. Equal hashes are ordered by their place in the text. A text of any
    length is read whole, in some 50 bytes of memory per character. An empty table stays empty.
    """

    @arrow_udf("binary")
    def order_min_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_SignatureBuilder(scheme).sign, iter_texts(texts)), pa.binary()
        )

    return docs.withColumn(name, order_min_hash(text))


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """The share of tuples on which two fingerprints agree, from 0 to 1; null if either is null.

    Texts that share the fraction J of their k-mers, in the same order, agree on about J to the power ``tuple_size``.
    """

    def share_agreeing(both: Column) -> Column:
        starts = sequence(lit(1), length(both[0]), lit(_TUPLE_BYTES))
        width = lit(_TUPLE_BYTES)
        agrees = transform(
            starts,
            lambda at: (both[0].substr(at, width) == both[1].substr(at, width)).cast(
                "int"
            ),
        )
        return aggregate(agrees, lit(0), lambda total, agreed: total + agreed) / size(
            starts
        )

    return let(array(one, other), share_agreeing)


class _SignatureBuilder:
    def __init__(self, scheme: OrderMinHash):
        draws = splitmix64(
            splitmix64(np.uint64([scheme.seed]))
            + np.arange(1, scheme.kmer_chars + 1, dtype=np.uint64)
        )
        self._multipliers = draws | np.uint64(1)
        self._starts = np.arange(scheme.n_tuples, dtype=np.uint64) * np.uint64(
            (2**32 - 1) // scheme.n_tuples << 32
        )
        self._steps = np.arange(scheme.tuple_size)
        self._before = np.full(scheme.kmer_chars - 1, _PADDING_CODE_POINT, np.uint64)
        self._after = np.full(
            max(scheme.kmer_chars - 1, scheme.tuple_size),
            _PADDING_CODE_POINT,
            np.uint64,
        )

    def sign(self, text: str) -> bytes:
        """Hashes fill the upper half of a number and places the lower, so sorting the numbers sorts both."""
        codes = np.concatenate(
            [self._before, np.frombuffer(text.encode("utf-32-le"), "<u4"), self._after]
        )
        kmers = np.correlate(codes, self._multipliers) & _UPPER_HALF_MASK
        each = np.arange(len(kmers), dtype=np.uint64)

        placed = np.sort(kmers | each)
        grouped = placed & _UPPER_HALF_MASK
        first_of_kind = each.copy()
        first_of_kind[1:] *= grouped[1:] != grouped[:-1]
        numbered = grouped | (each - np.maximum.accumulate(first_of_kind))

        ring = np.sort(splitmix64(numbered) & _UPPER_HALF_MASK | (placed ^ grouped))
        smallest = ring.take(
            ring.searchsorted(self._starts)[:, None] + self._steps, mode="wrap"
        )
        tuples = self._starts
        for places in np.sort(smallest.astype(np.uint32)).T:
            tuples = splitmix64(tuples ^ kmers[places])
        return (tuples >> _HALF_BITS).astype(">u4").tobytes()
