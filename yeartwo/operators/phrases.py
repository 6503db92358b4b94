"""Tokenize texts into words and known phrases by joining their n-grams to a phrase table of any size.

Each word is first joined to the phrases' first words to find the candidate n-gram lengths at that position.
Only those n-grams are then built and looked up. Neither lookup table is collected: each is broadcast if it is small,
and otherwise joined with its hot keys salted.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    flatten,
    left,
    length,
    lit,
    lower,
    posexplode,
    position,
    regexp_extract_all,
    rtrim,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from yeartwo.operators.joins import join_dimension, join_on_word
from yeartwo.operators.sizing import is_broadcastable
from yeartwo.session import checkpoint

_SELECTED_MATCHES_TYPE = (
    "array<struct<after: int, start: int, stop: int, token: string>>"
)


def tokenize_with_phrases(
    texts: DataFrame, key_cols: Sequence[str], text_col: str, phrases: DataFrame
) -> DataFrame:
    """Return one row per distinct key with its text, row count (``copies``), ``tokens`` and matched ``phrases``.

    The ``phrases`` table has one row per lowercase ``token``, with ``is_face`` flagging emoticons. A token is a
    whitespace-delimited word or a known phrase, stripped of leading and trailing ASCII punctuation. Emoticons such as
    ``:-)`` keep their own punctuation. Overlaps resolve to the leftmost, then longest match. Token case is preserved.
    """
    deduped_df = texts.groupBy(struct(*key_cols).alias("_key")).agg(
        first(text_col).alias(text_col), count("*").alias("copies")
    )
    deduped_df = deduped_df.withColumn(
        "_runs", regexp_extract_all(coalesce(text_col, lit("")), lit(r"\S+"), 0)
    )
    matches_df = (
        _find_matches(deduped_df, phrases)
        .groupBy("_key")
        .agg(sort_array(collect_list("match")).alias("_matches"))
    )
    selected_matches = coalesce(
        aggregate(
            "_matches", array().cast(_SELECTED_MATCHES_TYPE), _append_if_non_overlapping
        ),
        array().cast(_SELECTED_MATCHES_TYPE),
    )

    def slice_words(start: Column, stop: Column) -> Column:
        return transform(F.slice("_runs", start + 1, stop - start), _strip_punctuation)

    segments = transform(
        "_taken",
        lambda match: array_append(slice_words(match.after, match.start), match.token),
    )
    tokens = array_remove(
        concat(
            flatten(segments),
            slice_words(_last_match_end(col("_taken")), F.size("_runs")),
        ),
        "",
    )
    return (
        deduped_df.join(matches_df, "_key", "left")
        .withColumn("_taken", selected_matches)
        .select(
            "_key.*",
            text_col,
            "copies",
            tokens.alias("tokens"),
            col("_taken.token").alias("phrases"),
        )
    )


def _find_matches(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return every ``match`` per ``_key``, including overlaps. Match structs sort by position, then longest first."""
    is_emoticon = col("is_face")
    size = col("size")
    lookahead = col("ahead")
    # Size is measured in characters for emoticons and in words for phrases.
    token_size = (
        when(is_emoticon, length("token"))
        .otherwise(F.size(split("token", " ")))
        .alias("size")
    )
    first_words_df = phrases.select(
        _strip_punctuation(substring_index("token", " ", 1)).alias("opening"),
        "is_face",
        token_size,
    )
    first_words_df = checkpoint(first_words_df.distinct())
    [max_words] = first_words_df.agg(F.max(when(~is_emoticon, size))).first()

    positions_df = texts.select(
        "_key", "_runs", posexplode("_runs").alias("start", "run")
    ).select(
        "_key",
        "start",
        lower(_strip_punctuation(col("run"))).alias("opening"),
        F.slice("_runs", col("start") + 1, max_words or 1).alias("ahead"),
    )
    only_punctuation_follows = (
        length(rtrim(lookahead[0], lit(string.punctuation))) <= size
    )
    is_candidate = when(is_emoticon, only_punctuation_follows).otherwise(
        F.size(lookahead) >= size
    )
    candidates_df = _look_up(positions_df, first_words_df, "opening").filter(
        is_candidate
    )
    ngram_text = when(is_emoticon, left(lookahead[0], size)).otherwise(
        _strip_punctuation(array_join(F.slice(lookahead, 1, size), " "))
    )
    ngrams_df = candidates_df.withColumns(
        {"written": ngram_text, "token": lower(ngram_text)}
    )
    matched_df = _look_up(ngrams_df, phrases.select("token"), "token")
    match = struct(
        "start",
        position(col("written"), array_join(lookahead, " ")).alias("offset"),
        (-length("written")).alias("shortness"),
        (col("start") + when(is_emoticon, 1).otherwise(size)).alias("stop"),
        col("written").alias("token"),
    )
    return matched_df.select("_key", match.alias("match"))


def _look_up(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    if is_broadcastable(lookup_df):
        return join_on_word(df, broadcast(lookup_df), join_key)
    return join_dimension(checkpoint(df), lookup_df, join_key)


def _append_if_non_overlapping(taken: Column, match: Column) -> Column:
    new_match = struct(_last_match_end(taken), match.start, match.stop, match.token)
    return when(
        match.start >= _last_match_end(taken),
        concat(taken, array(new_match).cast(_SELECTED_MATCHES_TYPE)),
    ).otherwise(taken)


def _last_match_end(taken: Column) -> Column:
    return coalesce(try_element_at(taken, lit(-1))["stop"], lit(0))


def _strip_punctuation(run: Column) -> Column:
    return btrim(run, lit(string.punctuation))
