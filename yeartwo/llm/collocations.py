"""Per-language collocation mining.

The first pass finds candidate frequent n-grams using Misra-Gries summaries of their hashes. The second pass counts
the candidates by their bytes, so hash collisions cannot affect the counts. Each phrase is then scored by the minimum
Dice coefficient over its split points.

Only ASCII letters are lowercased. Phrases never span a line break or any of ``.,;:!?``, and words are delimited by
spaces and tabs. Texts are never truncated. Null and empty texts have no words, a null language maps to ``und``, and
duplicate rows are counted each time. Other columns are ignored, and empty input produces an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_remove,
    call_function,
    coalesce,
    col,
    desc,
    get,
    lit,
    octet_length,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

from yeartwo.llm import bloom
from yeartwo.llm.batches import (
    rebatch,
    hash_spans,
    splitmix64,
    small_batches,
    iter_utf8_chunks,
)
from yeartwo.llm.frames import fill_forward, top_k_per_group
from yeartwo.llm.frequent_items import build_frequent_item_filter
from yeartwo.llm.language import UNDETERMINED
from yeartwo.session import checkpoint, get_shuffle_partitions

MAX_SCORE = 1_000_000

_PHRASE_DELIMITERS = b".,;:!?\v\f\r"
_DELIMITER_TRANSLATION = bytes.maketrans(
    _PHRASE_DELIMITERS + b"\t", b"\n" * len(_PHRASE_DELIMITERS) + b" "
)
_TEXT_BYTES_PER_PARTITION = 64 << 20
_COUNT_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Phrases:
    """Thresholds for selecting candidate phrases.

    A phrase is ``absorbed`` if a longer candidate contains it and has at least ``absorbed_percent`` of its count.
    """

    min_count: int = 30
    max_words: int = 4
    absorbed_percent: int = 80

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2:
            raise ValueError(
                "A phrase must occur at least once and have room for two words."
            )


def mine_collocations(
    docs: DataFrame,
    config: Phrases = Phrases(),
    top: int | None = None,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the rows of ``score_phrases`` that are not absorbed by a longer phrase.

    If ``top`` is set, return that many per language with their ``rank``, ordered by score, count, then phrase bytes.
    """
    with small_batches(docs.sparkSession):
        counts = checkpoint(frequent_ngrams(docs, config, text, lang))
    collocations = (
        score_phrases(counts, config).filter(~col("absorbed")).drop("absorbed")
    )
    order = [desc("score"), desc("count"), col("phrase")]
    return (
        collocations
        if top is None
        else top_k_per_group(collocations, "lang", order, top, spread_by="phrase")
    )


def frequent_ngrams(
    docs: DataFrame,
    config: Phrases = Phrases(),
    text: str = "text",
    lang: str = "lang",
    max_filter_bytes: int = bloom.MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and the exact ``count`` of every n-gram that occurs at least ``min_count`` times.

    The empty phrase holds the language's total word count. ``max_filter_bytes`` affects performance, not the result.
    """
    texts = docs.select(
        coalesce(col(lang).cast("string"), lit(UNDETERMINED)), text
    ).toDF("lang", "text")
    texts = texts.withColumn("seed", xxhash64("lang"))
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(n_bytes / _TEXT_BYTES_PER_PARTITION),
    )

    def hash_ngrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            hashes
            for words in _iter_word_chunks(batch)
            for _, _, hashes in words.ngrams(config.max_words)
        )

    candidate_filter = build_frequent_item_filter(
        texts, hash_ngrams, config.min_count, n_partitions, max_filter_bytes
    )

    def iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for words in _iter_word_chunks(batch):
                yield words.totals()
                for length, positions, hashes in words.ngrams(config.max_words):
                    yield words.spell(positions[candidate_filter.holds(hashes)], length)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(
            iter_occurrences(batches), _COUNT_BATCH_SIZE, pa.concat_tables
        ):
            yield from table.group_by(["lang", "phrase"], use_threads=False).aggregate(
                [("n", "sum")]
            ).to_batches()

    return (
        texts.mapInArrow(count_candidates, "lang string, phrase binary, n_sum long")
        .groupBy("lang", col("phrase").cast("string").alias("phrase"))
        .agg(F.sum("n_sum").alias("count"))
        .filter(col("count") >= config.min_count)
    )


def score_phrases(counts: DataFrame, config: Phrases = Phrases()) -> DataFrame:
    """Score each multi-word phrase from ``frequent_ngrams`` by its lowest-scoring split, and flag ``absorbed`` ones.

    A split's ``score`` is the Dice coefficient ``2 * count / (left_count + right_count)`` in parts per million,
    rounded down. Ties go to the first split. ``lang_words`` is the language's total word count.
    The arithmetic is exact for counts of any size.
    """
    counts = counts.select(
        "lang", array_remove(F.split("phrase", " "), "").alias("words"), "count"
    )
    n_words = size("words")
    reversed_df = _with_prefix_counts(counts, config.max_words, "lefts").withColumn(
        "words", reverse("words")
    )
    affix_counts = _with_prefix_counts(
        reversed_df, config.max_words, "rights"
    ).withColumn("words", reverse("words"))

    def score_split(k: int) -> Column:
        left = get("lefts", k)
        right = get("rights", n_words - k)
        score = call_function(
            "div",
            _to_decimal(col("count")) * (2 * MAX_SCORE),
            _to_decimal(left) + right,
        )
        split = struct(
            score.alias("score"),
            lit(k).alias("k"),
            left.alias("left_count"),
            right.alias("right_count"),
        )
        return when(n_words > k, split)

    def join_words(words: Column | str) -> Column:
        return array_join(words, " ").alias("phrase")

    min_split = array_min(array(*map(score_split, range(1, config.max_words))))
    scored = affix_counts.filter(n_words > 1).withColumns(
        {"cut": min_split, "lang_words": get("lefts", 0)}
    )
    metric_cols = ["count", "left_count", "right_count", "score", "lang_words"]
    phrases = scored.select("*", "cut.*").select(
        "lang", join_words("words"), *metric_cols
    )

    # Checking one-word extensions is enough: the most frequent longer candidate containing a phrase is among them.
    for start in (1, 2):
        subphrase = join_words(F.slice("words", start, n_words - 1))
        extensions = counts.filter(n_words > 2).select(
            "lang", subphrase, col("count").alias("longer_count")
        )
        phrases = phrases.unionByName(extensions, allowMissingColumns=True)
    is_absorbed = (
        _to_decimal(F.max("longer_count")) * 100
        >= _to_decimal(F.max("count")) * config.absorbed_percent
    )
    return phrases.groupBy("lang", "phrase").agg(
        *[F.max(name).alias(name) for name in metric_cols],
        coalesce(is_absorbed, lit(False)).alias("absorbed"),
    )


def _with_prefix_counts(counts: DataFrame, max_words: int, name: str) -> DataFrame:
    """Add an array column with the counts of each row's ``words`` prefixes of length 0, 1, 2 and so on.

    Every prefix of a frequent phrase is also frequent, so in sorted order the most recent k-word row is the k-word
    prefix. A forward fill therefore replaces a join and avoids skew when one word starts millions of phrases.
    """
    prefix_cols = {
        f"{name}_{k}": when(size("words") == k, col("count")) for k in range(max_words)
    }
    return fill_forward(counts, ["lang", "words"], prefix_cols).select(
        *counts.columns, array(*prefix_cols).alias(name)
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(20, 0)")


def _iter_word_chunks(batch: pa.RecordBatch) -> Iterator["_Words"]:
    offset = 0
    for texts in iter_utf8_chunks(batch["text"]):
        chunk = batch.slice(offset, len(texts))
        yield _Words(texts, chunk["lang"], chunk["seed"].to_numpy().view(np.uint64))
        offset += len(texts)


class _Words:
    """A tokenized chunk of complete texts. Each text has a language, whose hash seeds its n-gram hashes."""

    def __init__(self, texts: list[bytes], langs: pa.Array, seeds: np.ndarray):
        data = b"\n".join([b"", *texts, b""]).lower().translate(_DELIMITER_TRANSLATION)
        codes = np.frombuffer(data, np.uint8)
        is_phrase_break = codes == ord("\n")
        is_delimiter = is_phrase_break | (codes == ord(" "))
        boundaries = np.flatnonzero(is_delimiter[1:] != is_delimiter[:-1]) + 1
        starts, stops = boundaries[::2], boundaries[1::2]

        self._langs = langs
        self._seeds = seeds
        self._hashes = hash_spans(data, starts, stops)
        self._pieces = np.searchsorted(np.flatnonzero(is_phrase_break), starts)
        self._texts = np.searchsorted(
            np.cumsum([len(text) + 1 for text in texts]), starts
        )
        offsets = pa.py_buffer(np.append(boundaries, len(data)).astype(np.int32))
        self._words_and_gaps = pa.Array.from_buffers(
            pa.binary(), len(boundaries), [None, offsets, pa.py_buffer(data)]
        )

    def ngrams(self, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each n-gram length with the start positions and language-seeded hashes of its n-grams."""
        hashes = self._seeds[self._texts]
        for offset in range(min(max_words, len(self._hashes))):
            n_positions = len(self._hashes) - offset
            hashes = splitmix64(hashes[:n_positions] ^ self._hashes[offset:])
            positions = np.flatnonzero(
                self._pieces[:n_positions] == self._pieces[offset:]
            )
            yield offset + 1, positions, hashes[positions]

    def spell(self, positions: np.ndarray, length: int) -> pa.Table:
        """Return the language and text of the n-gram at each position, with a count of 1."""
        words = [
            self._words_and_gaps.take(2 * (positions + offset))
            for offset in range(length)
        ]
        phrases = pc.binary_join_element_wise(*words, b" ")
        langs = self._langs.take(self._texts[positions])
        return pa.table(
            {"lang": langs, "phrase": phrases, "n": np.ones(len(positions), np.int64)}
        )

    def totals(self) -> pa.Table:
        """Return each text's word count, encoded as occurrences of the empty phrase."""
        n_words = np.bincount(self._texts, minlength=len(self._langs))
        return pa.table(
            {"lang": self._langs, "phrase": pa.repeat(b"", len(n_words)), "n": n_words}
        )
