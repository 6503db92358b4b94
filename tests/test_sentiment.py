"""Check sentiment rules against hand-computed scores. The sample comments are synthetic."""

import math
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.odd_rows import LEXICON
from tests.support import sorted_rows
from yeartwo.errors import LexiconError
from yeartwo.operators.sentiment import (
    author_summary,
    author_totals,
    lexicon_cues,
    score_comments,
)
from yeartwo.operators.sentiment_phrases import score_comments_fully
from yeartwo.plans import sentiment
from yeartwo.sources.lexicon import read_lexicon, starter_lexicon
from yeartwo.sources.literals import local_table
from yeartwo.sources.schemas import (
    EMOJI_DESCRIPTIONS,
    SENTIMENT_LEXICON,
    SENTIMENT_PHRASES,
)

SHARED_RULES_RAW_SCORES = {
    " ": 0,
    "nothing to report!": 0,
    "good": 2,
    '"(Good)."': 2,
    "good-ish": 0,
    "good bad!!": 0,
    "GOOD": 2,
    "it was GOOD": 2.733,
    "BAD 101": -2.733,
    "very bad": -2.293,
    "slightly bad": -1.707,
    "very, very -- very good": 2 + 0.293 * (1 + 0.95 + 0.9),
    "not good": 2 * -0.74,
    "not very good": 2.293 * -0.74,
    "very not good": 2 * -0.74 + 0.293 * 0.95,
    "Not. One\ntwo good": 2 * -0.74,
    "not one two three good": 2,
    "good BUT bad but bad": 1 - 3 - 3,
    "bad!!!!!!": -2 - 4 * 0.292,
    "Génial 👍": 2.9,
    "filler " * 20_000 + "awful": -3.1,
}

FULL_RULES_RAW_SCORES = {
    "kind of  good": 1.707,
    "kind offer": 1.7,
    "never so good": 2.293 * 1.25,
    "without doubt good": 2,
    "the least good": 2 * -0.74,
    "at least good": 2,
    "least of all good": 2,
    "it isn’t good": 2 * -0.74,
    "shouldnt be bad": 2 * 0.74,
    "it was VERY good": 2 + 0.293 + 0.733,
    "The lab was the bomb.": 3,
    "bathe bomb": 0,
    "not on the ball": 2 * -0.74,
    "bad?": -2,
    "bad??": -2.36,
    "bad?????": -2.96,
    "see you :)": 1.8,
    "hm :-(.": -1.8,
    "http://example": 0,
    "good👍🏽👍": 4.8,
    "😂": 2.6,
    "💔": -2,
}


def score_texts(spark, texts, score_fn) -> dict[str, float]:
    comments_df = local_table(
        spark, [(text, text) for text in texts] * 3, "id string, comment string"
    )
    scored = score_fn(
        comments_df,
        ["id"],
        "comment",
        local_table(spark, LEXICON, SENTIMENT_LEXICON.ddl),
    ).collect()
    assert {row.copies for row in scored} == {3}
    return {row.id: row.sentiment for row in scored}


def normalise_scores(raw_scores: dict[str, float]) -> dict[str, float]:
    return {
        text: round(score / math.sqrt(score * score + 15), 4)
        for text, score in raw_scores.items()
    }


def test_basic_rules(spark):
    def score(comments_df, key_cols, text_col, lexicon_df):
        return score_comments(comments_df, key_cols, text_col, lexicon_cues(lexicon_df))

    assert score_texts(spark, SHARED_RULES_RAW_SCORES, score) == normalise_scores(
        SHARED_RULES_RAW_SCORES
    )


def test_full_rules(spark):
    raw_scores = SHARED_RULES_RAW_SCORES | FULL_RULES_RAW_SCORES
    assert score_texts(spark, raw_scores, score_comments_fully) == normalise_scores(
        raw_scores
    )


def test_custom_phrases_and_emoji_take_precedence_over_built_ins(spark):
    phrases = [
        ("the bomb", "idiom", -1.0),
        ("a bit", "booster", -0.5),
        ("a bit much", "idiom", -1.5),
    ]
    phrases += [("much to say", "idiom", 1.0), (":o)", "emoticon", 2.2)]
    emoji = [("😂", "not very good"), ("👍", "bad"), ("‼", "the bomb")]
    raw_scores = {
        "it was the bomb": -1,
        "a bit\tgood": 1.5,
        "A Bit much to say": -1.5,
        "a bit, much": 0,
        "hi :o)": 2.2,
        "ah😂🏽": 2.293 * -0.74,
        "👍‼": 1.4 - 1,
    }
    lookups = {
        "phrases": local_table(spark, phrases, SENTIMENT_PHRASES.ddl),
        "emoji": local_table(spark, emoji, EMOJI_DESCRIPTIONS.ddl),
    }
    assert score_texts(
        spark, raw_scores, partial(score_comments_fully, **lookups)
    ) == normalise_scores(raw_scores)


def test_mobile_sentiment_scores_every_response_and_correlates_with_rating(
    spark, small
):
    scored = sentiment.mobile_sentiment(spark, small).toArrow().to_pandas()
    source_ids = pq.read_table(f"{small}/mobile_evaluations.parquet")[
        "evaluation_id"
    ].to_pylist()
    assert (
        sorted(scored.evaluation_id) == sorted(set(source_ids))
        and scored.sentiment.between(-1, 1).all()
    )
    assert scored.sentiment.corr(scored.rating) > 0.3


def test_full_rules_score_every_comment_and_mostly_match_basic_rules(spark, small):
    basic = dict(sorted_rows(sentiment.comment_sentiment(spark, small)))
    full = dict(sorted_rows(sentiment.comment_sentiment_full_rules(spark, small)))
    assert full.keys() == basic.keys() and all(
        -1 <= score <= 1 for score in full.values()
    )
    assert 0.8 < sum(full[key] == basic[key] for key in basic) / len(basic) < 1


def test_author_means_are_exact_and_negative_threshold_is_exclusive(spark):
    data = [
        ("a", 5, 1, 0.1),
        ("a", 5, 1, 0.2),
        ("a", 2, 1, -0.3),
        ("b", 1, 3, -0.1),
        ("b", 5, 1, -0.11),
    ]
    scored_df = local_table(
        spark, data, "who string, rating int, copies bigint, sentiment double"
    )
    summary = sorted_rows(author_summary(author_totals(scored_df, "who"), "who"))
    assert summary == [
        ("a", 3, 4.0, 0.0, -0.3, 1 / 3),
        ("b", 4, 2.0, -0.1025, -0.11, 0.25),
    ]


def test_summary_metrics_handle_missing_sentiment_results(spark, odd, tmp_path):
    baseline = sentiment.voice_of_student(spark, odd).first()
    assert tuple(
        sentiment.voice_of_student(spark, odd, results=str(tmp_path)).first()
    ) == (*baseline[:3], None)


def test_lexicon_tokens_are_unique(spark, tmp_path):
    (tmp_path / "valences.txt").write_text(
        "Fun\t2.0\t0.5\t[2, 2]\nfun\t3.0\t0.4\t[3]\nno\t-1.2\t0.7\t[-1]\n\n"
    )
    loaded_df = read_lexicon(spark, str(tmp_path / "valences.txt"))
    assert {
        ("fun", "term", 2.5),
        ("no", "negator", 0.0),
        ("very", "booster", 0.293),
    } <= set(sorted_rows(loaded_df))
    for lexicon_df in (loaded_df, starter_lexicon(spark)):
        assert lexicon_df.count() == lexicon_df.select("token").distinct().count()


@pytest.mark.parametrize("entry", [("good", "term", 1.0), ("fine", "term", None)])
def test_rejects_lexicon_with_duplicate_token_or_null_value(spark, entry):
    with pytest.raises(LexiconError, match="repeat a token or lack a value"):
        lexicon_cues(local_table(spark, [*LEXICON, entry], SENTIMENT_LEXICON.ddl))


def test_very_negative_band_has_lower_retention_than_positive_band(spark, medium):
    bands_df = sentiment.sentiment_vs_retention(spark, medium)
    rates = dict(bands_df.select("sentiment_band", "retention_rate").collect())
    assert rates["Very Negative"] < rates["Positive"] - 0.1
