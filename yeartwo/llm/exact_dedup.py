"""Exact deduplication with a two-pass Bloom prefilter.

The first pass builds a filter of the digests that may be duplicated. In the second, rows that miss
the filter are guaranteed unique and skip the shuffle; only the remaining candidates are grouped
by their full digest. False positives therefore cost time but never change the result.

Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank texts are
all equal. The longest text in code points is kept, with ties broken by the smallest id (nulls last).
Exactly one of any identical rows is kept. Texts are hashed in full regardless of length. Empty input
produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from yeartwo.llm import bloom
from yeartwo.llm.expressions import null_to_empty
from yeartwo.llm.frames import skew_join_groups
from yeartwo.session import checkpoint

_WHITE_SPACE = r"[\x20\x09-\x0D]"


def find_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_filter_bytes: int = bloom.MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    The texts are read once and never shuffled. Other columns are ignored.
    """
    rank = struct(
        _dedup_sort_key(key, text).alias("precedence"),
        monotonically_increasing_id().alias("row"),
    )
    digests = checkpoint(docs.select(_digest(text).alias("digest"), rank.alias("rank")))
    unique, candidates = _sift(digests, max_filter_bytes)

    groups = candidates.groupBy("digest").agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    joined = skew_join_groups(
        candidates,
        groups,
        "digest",
        "group_size",
        spread_by="rank.row",
        payload_bytes=96,
    )
    singletons = unique.withColumns({"best": col("rank"), "group_size": lit(1)})
    return joined.unionByName(singletons).select(
        col("rank.precedence.id").alias(key),
        col("best.precedence.id").alias("keep_id"),
        "group_size",
        (col("rank.row") == col("best.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_filter_bytes: int = bloom.MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all input columns regardless of name.

    The first pass computes digests and records duplicate candidates by a hash of the raw text, so only those are
    digested again. Partial aggregation emits one row per group per task, so even huge groups shuffle few texts.
    """
    raw_hash = xxhash64(null_to_empty(text))
    digests = checkpoint(
        docs.select(_digest(text).alias("digest"), raw_hash.alias("plain_hash"))
    )
    candidate_hashes = checkpoint(
        _sift(digests, max_filter_bytes)[1].select("plain_hash")
    )
    is_candidate = bloom.build_membership_filter(
        candidate_hashes, candidate_hashes.count(), max_filter_bytes
    )(raw_hash)
    dedup_cols = [
        struct("*").alias("row"),
        _digest(text).alias("digest"),
        _dedup_sort_key(key, text).alias("rank"),
    ]
    candidates = docs.filter(is_candidate).select(dedup_cols)
    deduplicated = candidates.groupBy("digest").agg(min_by("row", "rank").alias("row"))
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))


def _sift(df: DataFrame, max_filter_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose ``digest`` is guaranteed unique and duplicate candidates."""
    digest_hash = xxhash64("digest")
    is_candidate = bloom.build_duplicate_filter(
        df.select(digest_hash), df.count(), max_filter_bytes
    )(digest_hash)
    return df.filter(~is_candidate), df.filter(is_candidate)


def _dedup_sort_key(key: str, text: str) -> Column:
    """Build a key that sorts the row to keep first: longest text, then smallest id, nulls last."""
    neg_length = -length(null_to_empty(text))
    return struct(
        neg_length.alias("shortness"),
        col(key).isNull().alias("no_id"),
        col(key).alias("id"),
    )


def _digest(text: str) -> Column:
    """Compute the SHA-256 digest of the text with ASCII whitespace removed.

    This runs in the JVM because a second Python step alongside the filter would double the workers and their memory.
    """
    return unhex(sha2(regexp_replace(null_to_empty(text), _WHITE_SPACE, ""), 256))
