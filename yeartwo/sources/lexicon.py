"""Lexicons for sentiment scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, lower, split

from yeartwo.errors import MissingInputError
from yeartwo.sources.csv_files import read_csv
from yeartwo.sources.literals import local_table
from yeartwo.sources.schemas import SENTIMENT_LEXICON
from yeartwo.sources.tables import Tables

# Boosters and negators that modify a subsequent sentiment term, keyed by (kind, weight).
_MODIFIERS = {
    (
        "booster",
        0.293,
    ): "absolutely completely deeply especially extremely highly incredibly really so "
    "totally truly utterly very",
    (
        "booster",
        -0.293,
    ): "almost barely marginally mildly occasionally partly slightly somewhat",
    (
        "negator",
        0.0,
    ): "aren't can't cannot couldn't didn't doesn't don't hardly isn't neither never no none "
    "nor not nothing rarely seldom wasn't weren't without won't wouldn't",
}

# The most common sentiment terms in course feedback, grouped by valence on a scale of -4 to 4.
_STARTER_TERMS = {
    (
        "term",
        3.0,
    ): "amazing best brilliant excellent fantastic inspiring love loved outstanding wonderful",
    (
        "term",
        2.0,
    ): "caring engaging enjoyable enjoyed excited fun good great helpful passionate rewarding "
    "supportive valuable welcoming",
    (
        "term",
        1.0,
    ): "clear confident fair fine interesting manageable okay organized prepared relevant useful",
    (
        "term",
        -1.0,
    ): "difficult dry expensive hard outdated rushed slow tired unclear vague",
    (
        "term",
        -2.0,
    ): "anxious bad boring confused confusing disappointing disorganized frustrating ignored "
    "isolated lonely lost overwhelmed overwhelming poor stressed stressful struggled unfair unhelpful worried",
    (
        "term",
        -3.0,
    ): "awful hate hated hopeless horrible miserable terrible useless worst",
}


def _build_lexicon(
    spark: SparkSession, token_groups: dict[tuple[str, float], str]
) -> DataFrame:
    rows = [
        (token, *kind_weight)
        for kind_weight, tokens in token_groups.items()
        for token in tokens.split()
    ]
    return local_table(spark, rows, SENTIMENT_LEXICON.ddl)


def starter_lexicon(spark: SparkSession) -> DataFrame:
    """Return a small built-in lexicon for getting started. A full published lexicon is more accurate."""
    return _build_lexicon(spark, _STARTER_TERMS | _MODIFIERS)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``.csv`` lexicon (token, kind, weight) or a published lexicon (token, valence).

    Published lexicons are tab-separated with no header. They define no boosters or negators, so the
    built-in modifiers are added.
    """
    if path.rstrip("/").endswith(".csv"):
        return read_csv(spark, path, SENTIMENT_LEXICON)
    modifiers = _build_lexicon(spark, _MODIFIERS)
    fields = split("value", "\t")
    terms = (
        spark.read.text(path)
        .filter(col("value") != "")
        .groupBy(lower(fields[0]).alias("token"), lit("term").alias("kind"))
        .agg(avg(fields[1].cast("double")).alias("weight"))
    )
    return terms.join(modifiers, "token", "left_anti").unionByName(modifiers)


def find_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``sentiment_lexicon`` from ``folder``. There is no fallback, as another lexicon would change the scores."""
    tables = Tables(spark, folder)
    if not tables.has(SENTIMENT_LEXICON):
        advice = "Deliver sentiment_lexicon.csv with the load, or ask for the built-in list with --starter-lexicon."
        raise MissingInputError([SENTIMENT_LEXICON.name], folder, advice=advice)
    return tables.lexicon
