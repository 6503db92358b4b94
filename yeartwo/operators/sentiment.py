"""VADER-style sentiment scoring (Hutto and Gilbert 2014) as a join between a corpus and a lexicon.

Comments are exploded into words and joined to the lexicon. The few sentiment-bearing words are
joined again on their three preceding words, and their valences are summed per comment. All of this
runs map-side; only one narrow row per comment is shuffled.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    exists,
    get,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    signum,
    sqrt,
    transform,
    upper,
    when,
)

from yeartwo.errors import LexiconError
from yeartwo.functions.numeric import round_half_away, to_scaled_integer
from yeartwo.operators.joins import join_on_word
from yeartwo.operators.quality import invalid_row_counts
from yeartwo.operators.sizing import broadcast_if_small
from yeartwo.sources.schemas import SENTIMENT_LEXICON

SCORE_DIGITS = 4
NEGATIVE_THRESHOLD = -0.1

# Words are delimited by ASCII whitespace and exclude leading and trailing ASCII punctuation. The characters
# are listed explicitly because Java matches a list five times faster than a union of named classes.
_WORD_END = f"[^{re.escape(string.whitespace + string.punctuation)}]"
WORD = rf"{_WORD_END}(?:\S*{_WORD_END})?"


@dataclass(frozen=True)
class SentimentRules:
    """Weights for the scoring rules. Defaults are the published values."""

    word_pattern: str = WORD
    negation: float = -0.74
    capitals: float = 0.733
    booster_by_distance: tuple[float, ...] = (1.0, 0.95, 0.9)
    before_but: float = 0.5
    after_but: float = 1.5
    exclamation: float = 0.292
    max_exclamations: int = 4
    normaliser: float = 15.0
    # These two rules are disabled in the basic rule set. Emphasis is indexed by question mark count.
    capital_boosters: float = 0.0
    question_emphasis: tuple[float, ...] = ()


BASIC_RULES = SentimentRules()

# A cue either has its own valence or modifies that of a word up to `reach` tokens later, by adding
# `increment` and then multiplying by `factor`.
CUE_SCHEMA = "token string, valence double, increment double, factor double, reach int"


def check_lexicon(lexicon: DataFrame) -> None:
    """Raise if the lexicon has missing values or duplicate tokens. Duplicates would fan out in the joins."""
    _, n_invalid = invalid_row_counts(
        lexicon, SENTIMENT_LEXICON.key, SENTIMENT_LEXICON.not_null
    ).first()
    if n_invalid:
        raise LexiconError(
            f"{n_invalid:,} rows of {SENTIMENT_LEXICON.name} repeat a token or lack a value."
        )


def lexicon_cues(lexicon: DataFrame, rules: SentimentRules = BASIC_RULES) -> DataFrame:
    """Convert a lexicon of terms, boosters and negators to cues. Every lexicon is validated here before use."""
    check_lexicon(lexicon)
    kind, weight = col("kind"), col("weight")
    return lexicon.select(
        "token",
        when(kind == "term", weight).alias("valence"),
        when(kind == "booster", weight).alias("increment"),
        when(kind == "negator", rules.negation).alias("factor"),
        lit(len(rules.booster_by_distance)).alias("reach"),
    )


def score_comments(
    comments: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    cues: DataFrame,
    rules: SentimentRules = BASIC_RULES,
    tokens: str | None = None,
) -> DataFrame:
    """Return one row per distinct key with its row count (``copies``) and a ``sentiment`` from -1 to 1.

    Rows with the same key must have the same text. A comment with no sentiment-bearing words scores 0.
    ``tokens`` names a pre-tokenized column to use instead of tokenizing with ``rules.word_pattern``.
    """
    cues = broadcast_if_small(cues)
    token_array = (
        col(tokens)
        if tokens
        else regexp_extract_all(text_col, lit(rules.word_pattern), 0)
    )
    words_df = _words_in_context(
        comments.withColumn("_words", token_array), key_cols, text_col, rules
    )
    for lag in range(len(rules.booster_by_distance) + 1):
        lag_cues_df = cues.toDF(*[f"_{column}_{lag}" for column in cues.columns])
        words_df = join_on_word(words_df, lag_cues_df, f"_token_{lag}", "left")
        if lag == 0:
            # Keep each comment's first word even if it has no valence, so every duplicate is counted once.
            words_df = words_df.filter(col("_valence_0").isNotNull() | col("_first"))

    sums_df = words_df.groupBy(*key_cols).agg(
        count_if("_first").alias("copies"),
        F.sum(_valence(rules)).alias("_sum"),
        F.max("_emphasis").alias("_emphasis"),
    )
    total = col("_sum") / col("copies")
    total = when(
        F.abs(total) >= 1e-9, total + signum(total) * col("_emphasis")
    ).otherwise(0.0)
    score = col("_total") / sqrt(col("_total") * col("_total") + rules.normaliser)
    return sums_df.withColumn("_total", total).select(
        *key_cols, "copies", round_half_away(score, SCORE_DIGITS).alias("sentiment")
    )


def _is_all_caps(word: Column) -> Column:
    return (word == upper(word)) & (word != lower(word))


def _emphasis(text: Column, rules: SentimentRules) -> Column:
    def count_char(char: str, max_count: int) -> Column:
        return least(
            octet_length(text) - octet_length(replace(text, lit(char))), lit(max_count)
        )

    emphasis = count_char("!", rules.max_exclamations) * rules.exclamation
    if rules.question_emphasis:
        emphasis += get(
            lit(list(rules.question_emphasis)),
            count_char("?", len(rules.question_emphasis) - 1),
        )
    return emphasis


def _words_in_context(
    comments: DataFrame, key_cols: Sequence[str], text_col: str, rules: SentimentRules
) -> DataFrame:
    """Return one row per word with its preceding words and the comment-level features used for scoring."""
    has_but = lower(text_col).contains("but")
    features_df = comments.select(
        *key_cols,
        "_words",
        exists("_words", lambda word: ~_is_all_caps(word)).alias("_mixed_case"),
        when(
            has_but,
            array_position(transform("_words", lambda word: lower(word)), "but"),
        ).alias("_but"),
        _emphasis(col(text_col), rules).alias("_emphasis"),
    )
    word_pos, but_pos = col("_place"), col("_but")
    contrast = (
        when(word_pos < but_pos, rules.before_but)
        .when(but_pos > 0, rules.after_but)
        .otherwise(1.0)
    )
    context = [col("_word")] + [
        get("_words", word_pos - lag)
        for lag in range(1, len(rules.booster_by_distance) + 1)
    ]
    return features_df.select(
        "*", posexplode_outer("_words").alias("_place", "_word")
    ).select(
        *key_cols,
        "_mixed_case",
        "_emphasis",
        contrast.alias("_contrast"),
        (word_pos.isNull() | (word_pos == 0)).alias("_first"),
        *[word.alias(f"_word_{lag}") for lag, word in enumerate(context)],
        *[lower(word).alias(f"_token_{lag}") for lag, word in enumerate(context)],
    )


def _valence(rules: SentimentRules) -> Column:
    def get_caps_boost(lag: int, strength: float) -> Column:
        return when(
            col("_mixed_case") & _is_all_caps(col(f"_word_{lag}")), strength
        ).otherwise(0.0)

    polarity = signum("_valence_0")
    valence = col("_valence_0") + polarity * get_caps_boost(0, rules.capitals)
    for lag, strength in enumerate(rules.booster_by_distance, 1):
        is_in_range = col(f"_reach_{lag}") >= lag
        increment = coalesce(when(is_in_range, col(f"_increment_{lag}")), lit(0.0))
        factor = coalesce(when(is_in_range, col(f"_factor_{lag}")), lit(1.0))
        if rules.capital_boosters:
            increment += signum(increment) * get_caps_boost(lag, rules.capital_boosters)
        valence = (valence + polarity * increment * strength) * factor
    return valence * col("_contrast")


def author_totals(
    scored_df: DataFrame,
    author: str,
    rating_col: str = "rating",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the per-author aggregates needed by ``author_summary``, plus any ``extra_aggs``.

    Scores are summed as scaled integers to avoid floating-point error.
    """
    copies = col("copies")
    sentiment = col("sentiment")
    return scored_df.groupBy(author).agg(
        F.sum(copies).alias("n_evals"),
        F.sum(copies * col(rating_col)).alias("rating_sum"),
        F.sum(copies * to_scaled_integer(sentiment, SCORE_DIGITS)).alias(
            "sentiment_units"
        ),
        F.sum(when(sentiment < NEGATIVE_THRESHOLD, copies).otherwise(0)).alias(
            "negatives"
        ),
        F.min(sentiment).alias("min_sentiment"),
        *extra_aggs,
    )


def add_author_totals(totals: DataFrame, author: str) -> DataFrame:
    """Merge partial aggregates from disjoint sets of comments, such as successive batches."""
    sums = [
        F.sum(name).alias(name)
        for name in ("n_evals", "rating_sum", "sentiment_units", "negatives")
    ]
    return totals.groupBy(author).agg(
        *sums, F.min("min_sentiment").alias("min_sentiment")
    )


def author_summary(
    totals: DataFrame, author: str, keep: Sequence[str] = ()
) -> DataFrame:
    n_evals = col("n_evals")
    return totals.select(
        author,
        n_evals,
        (col("rating_sum") / n_evals).alias("mean_rating"),
        (col("sentiment_units") / (n_evals * 10**SCORE_DIGITS)).alias("mean_sentiment"),
        "min_sentiment",
        (col("negatives") / n_evals).alias("share_negative"),
        *keep,
    )
