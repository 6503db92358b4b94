"""The full sentiment rule set: idioms, special negations, question marks, emoticons and emoji.

These need no extra scoring logic. Each phrase or emoticon is extracted as a single token and has
a row in the cue table, so the same join scores it. The caller's lexicon always takes precedence
for tokens it defines, and the caller's phrases and emoji override the built-in ones.
"""

import json
import re
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from yeartwo.errors import LexiconError
from yeartwo.operators.phrases import tokenize_with_phrases
from yeartwo.operators.quality import invalid_row_counts
from yeartwo.operators.sentiment import (
    BASIC_RULES,
    CUE_SCHEMA,
    WORD,
    lexicon_cues,
    score_comments,
)
from yeartwo.operators.sizing import collect_bounded
from yeartwo.session import checkpoint
from yeartwo.sources.literals import local_table

# Idioms from the published rule set whose valence differs from that of their individual words.
IDIOMS = {
    "back handed": -2.0,
    "bad ass": 1.5,
    "beating heart": 3.1,
    "blow smoke": -2.0,
    "blowing smoke": -2.0,
    "break a leg": 2.0,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "cooking with gas": 2.0,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "in the black": 2.0,
    "in the red": -2.0,
    "kiss of death": -1.5,
    "on the ball": 2.0,
    "the bomb": 3.0,
    "the shit": 3.0,
    "to die for": 3.0,
    "under the weather": -2.0,
    "upper hand": 1.0,
    "yeah right": -2.0,
}

# Phrases that modify a following sentiment-bearing word, as (increment, factor, reach in words).
MODIFIERS = {
    "just enough": (-0.293, 1.0, 3),
    "kind of": (-0.293, 1.0, 3),
    "sort of": (-0.293, 1.0, 3),
    "never so": (0.293, 1.25, 3),
    "never this": (0.0, 1.25, 3),
    "without doubt": (0.0, 1.0, 3),
    "without a doubt": (0.0, 1.0, 3),
    "least": (0.0, BASIC_RULES.negation, 1),
    "at least": (0.0, 1.0, 1),
    "very least": (0.0, 1.0, 1),
}

# Negative contractions, treated as negators with or without the apostrophe.
CONTRACTIONS = """
    ain't aren't can't couldn't daren't didn't doesn't don't hadn't hasn't haven't isn't mightn't
    mustn't needn't oughtn't shan't shouldn't wasn't weren't won't wouldn't
""".split()

# Valences of lowercased emoticons, on the lexicon's scale of -4 to 4.
EMOTICONS = {
    **dict.fromkeys([":d", ":-d", "xd", "<3"], 2.5),
    **dict.fromkeys([":)", ":-)", "=)", "(:", "^_^"], 1.8),
    **dict.fromkeys([";)", ";-)", ":p", ":-p"], 1.0),
    **dict.fromkeys([":/", ":-/", ":|", "-_-"], -1.0),
    **dict.fromkeys([":(", ":-(", "=(", "):"], -1.8),
    **dict.fromkeys([":'(", ">:(", "</3"], -2.5),
}

# Valences of the sentiment-bearing words in Unicode emoji names.
EMOJI_NAME_WORDS = {
    **dict.fromkeys(
        ["celebration", "grinning", "heart", "hugging", "love", "party", "smiling"], 2.0
    ),
    **dict.fromkeys(["clapping", "relieved", "sparkles", "trophy", "winking"], 1.2),
    **dict.fromkeys(
        ["confused", "grimacing", "pensive", "tired", "unamused", "weary", "yawning"],
        -1.2,
    ),
    **dict.fromkeys(
        [
            "angry",
            "crying",
            "disappointed",
            "fearful",
            "frowning",
            "pouting",
            "worried",
        ],
        -2.0,
    ),
    "broken": -4.0,
}

# Unicode blocks containing emoji, as inclusive code point ranges.
EMOJI_BLOCKS = ((0x2600, 0x27BF), (0x1F300, 0x1FAFF))

_EMOJI = (
    "["
    + "".join(rf"\x{{{start:X}}}-\x{{{end:X}}}" for start, end in EMOJI_BLOCKS)
    + "]"
)
_EMOJI_STYLING = r"[\x{200D}\x{FE0F}\x{1F3FB}-\x{1F3FF}]"

# The emoji table is collected into one map literal. Unicode has far fewer emoji, so larger tables are rejected.
_MAX_EMOJI = 10_000


def score_comments_fully(
    comments: DataFrame,
    key: Sequence[str],
    text: str,
    lexicon: DataFrame,
    phrases: DataFrame | None = None,
    emoji: DataFrame | None = None,
) -> DataFrame:
    """Score comments like ``score_comments``, using the full rule set.

    ``phrases`` holds any number of custom entries: ``phrase``, ``kind`` (idiom, booster or emoticon) and ``weight``.
    Overlaps resolve to the leftmost, then longest match. ``emoji`` maps each ``emoji`` to a ``description``,
    which is scored in its place, including any boosters, negators and idioms it contains.

    The few built-in phrases are matched map-side. Passing ``phrases`` requires a join, which shuffles the texts.
    """
    rules = replace(
        BASIC_RULES,
        word_pattern=_word_pattern(),
        capital_boosters=BASIC_RULES.capitals,
        question_emphasis=(0.0, 0.0, 0.36, 0.54, 0.96),
    )
    if emoji is not None:
        emoji = emoji.join(lexicon, col("emoji") == col("token"), "left_anti")
    comments = comments.withColumn(text, _normalize_text(text, emoji))
    cues = _build_all_cues(lexicon, phrases)
    if phrases is None:
        return score_comments(comments, key, text, cues, rules)
    tokenized_df = tokenize_with_phrases(
        comments, key, text, _with_built_in_phrases(phrases)
    ).withColumnRenamed("copies", "_copies")
    scored_df = score_comments(
        tokenized_df, [*key, "_copies"], text, cues, rules, tokens="tokens"
    )
    return scored_df.select(*key, col("_copies").alias("copies"), "sentiment")


def find_phrases(
    comments: DataFrame, key: Sequence[str], text: str, phrases: DataFrame
) -> DataFrame:
    """Return one row per distinct ``key`` and custom or built-in ``phrase`` occurrence, matched as in scoring."""
    tokenized_df = tokenize_with_phrases(
        comments.withColumn(text, _normalize_text(text, None)),
        key,
        text,
        _with_built_in_phrases(phrases),
    )
    return tokenized_df.select(*key, explode("phrases").alias("phrase")).withColumn(
        "phrase", lower("phrase")
    )


def _normalize_text(text: str, emoji: DataFrame | None) -> Column:
    """Normalize apostrophes and whitespace, and pad each emoji with spaces or replace it with its description."""
    normalized = regexp_replace(
        F.replace(text, lit("’"), lit("'")), f"({_EMOJI}){_EMOJI_STYLING}*", " $1 "
    )
    if emoji is not None:
        normalized = _replace_emoji_with_text(normalized, emoji)
    is_ascii = octet_length(text) == length(text)
    return regexp_replace(when(is_ascii, col(text)).otherwise(normalized), r"\s+", " ")


def _word_pattern() -> str:
    def build_alternation(strings: Iterable[str]) -> str:
        return "|".join(
            map(re.escape, sorted(strings, key=lambda string: (-len(string), string)))
        )

    phrases = build_alternation(IDIOMS | MODIFIERS)
    emoticons = build_alternation(EMOTICONS)
    return rf"(?=\S)(?i:{phrases}|(?<!\S)(?:{emoticons}))(?=\p{{Punct}}*+(?!\S))|{WORD}"


def _with_built_in_phrases(phrases: DataFrame) -> DataFrame:
    """Merge custom and built-in phrases into one row per ``token``, with ``is_face`` flagging emoticons."""
    rows = [(token, False) for token in IDIOMS | MODIFIERS if " " in token] + [
        (emoticon, True) for emoticon in EMOTICONS
    ]
    custom_df = phrases.select(
        col("phrase").alias("token"), (col("kind") == "emoticon").alias("is_face")
    )
    return checkpoint(
        _merge_by_token(
            custom_df,
            local_table(phrases.sparkSession, rows, "token string, is_face boolean"),
        )
    )


def _merge_by_token(primary_df: DataFrame, fallback_df: DataFrame) -> DataFrame:
    return primary_df.unionByName(fallback_df.join(primary_df, "token", "left_anti"))


def _replace_emoji_with_text(text: Column, emoji: DataFrame) -> Column:
    descriptions = {
        row.emoji: f" {row.description} "
        for row in collect_bounded(emoji, _MAX_EMOJI, "emoji")
    }
    description_map = from_json(lit(json.dumps(descriptions)), "map<string,string>")
    segments = regexp_extract_all(text, lit(r"\p{ASCII}+|\P{ASCII}"), 0)
    return array_join(
        transform(
            segments, lambda segment: coalesce(description_map[segment], segment)
        ),
        "",
    )


def _build_all_cues(lexicon: DataFrame, phrases: DataFrame | None) -> DataFrame:
    """Return the lexicon's cues, plus phrase, emoticon and emoji cues for tokens it does not define."""
    lexicon_cues_df = lexicon_cues(lexicon)
    extra_cues_df = _built_in_cues(lexicon.sparkSession).unionByName(
        _emoji_cues(lexicon_cues_df), allowMissingColumns=True
    )
    if phrases is not None:
        extra_cues_df = _merge_by_token(_custom_phrase_cues(phrases), extra_cues_df)
    return checkpoint(_merge_by_token(lexicon_cues_df, extra_cues_df))


def _custom_phrase_cues(phrases: DataFrame) -> DataFrame:
    _, n_invalid = invalid_row_counts(
        phrases, "phrase", ["phrase", "kind", "weight"]
    ).first()
    if n_invalid:
        raise LexiconError(f"{n_invalid:,} phrases are listed twice or lack a value.")
    is_booster = col("kind") == "booster"
    weight = col("weight")
    return phrases.select(
        col("phrase").alias("token"),
        when(~is_booster, weight).alias("valence"),
        when(is_booster, weight).alias("increment"),
        lit(1.0).alias("factor"),
        lit(len(BASIC_RULES.booster_by_distance)).alias("reach"),
    )


def _built_in_cues(spark: SparkSession) -> DataFrame:
    negators = [*CONTRACTIONS, *(word.replace("'", "") for word in CONTRACTIONS)]
    modifiers = MODIFIERS | dict.fromkeys(negators, (0.0, BASIC_RULES.negation, 3))
    cues = {
        token: (valence, None, None, None)
        for token, valence in (IDIOMS | EMOTICONS).items()
    }
    cues |= {token: (None, *effect) for token, effect in modifiers.items()}
    return local_table(
        spark, [(token, *cue) for token, cue in cues.items()], CUE_SCHEMA
    )


def _emoji_cues(cues: DataFrame) -> DataFrame:
    """Score each emoji by summing the word valences in its Unicode name, such as "face with tears of joy"."""
    rows = [
        (chr(code_point), word, EMOJI_NAME_WORDS.get(word))
        for start, end in EMOJI_BLOCKS
        for code_point in range(start, end + 1)
        for word in unicodedata.name(chr(code_point), "").lower().split()
    ]
    return (
        local_table(
            cues.sparkSession, rows, "emoji string, token string, built_in double"
        )
        .join(cues, "token", "left")
        .groupBy(col("emoji").alias("token"))
        .agg(F.sum(coalesce("valence", "built_in")).alias("valence"))
        .filter(col("valence").isNotNull())
    )
