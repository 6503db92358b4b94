"""Sentiment analysis of student comments and its relationship to retention.

If ``results`` points to a text stage's output folder, its stored summary is read. Otherwise scores are recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, lit, struct

from yeartwo.functions.bands import band_right_closed, fixed_width_bin
from yeartwo.functions.numeric import round_half_even
from yeartwo.operators.joins import enrich, semi_join
from yeartwo.operators.ordering import top_k, with_band_order
from yeartwo.operators.rates import rate_by
from yeartwo.operators.sampling import sample_rows
from yeartwo.operators.sentiment import (
    add_author_totals,
    author_summary,
    author_totals,
    lexicon_cues,
    score_comments,
)
from yeartwo.operators.sentiment_phrases import find_phrases, score_comments_fully
from yeartwo.operators.sizing import repartition_if_small
from yeartwo.plans.views import student_view
from yeartwo.sources.lexicon import find_lexicon
from yeartwo.sources.results import STUDENT_SENTIMENT
from yeartwo.sources.schemas import (
    EMOJI_DESCRIPTIONS,
    MOBILE_EVALUATIONS,
    OUTCOME,
    SENTIMENT_LEXICON,
    SENTIMENT_PHRASES,
)
from yeartwo.sources.tables import Tables

# Labels and edges of the mean sentiment bands. Bands are right-closed, so exactly 0 is "Slightly Negative".
SENTIMENT_BANDS = (
    "Very Negative",
    "Slightly Negative",
    "Slightly Positive",
    "Positive",
)
SENTIMENT_EDGES = (-1.01, -0.2, 0.0, 0.2, 1.01)
SENTIMENT_BIN_WIDTH = 0.1


def sentiment_totals(evaluations: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score the evaluations and aggregate totals per student, including duplicate responses."""
    keys = ["evaluation_id", "student_id", "rating"]
    return author_totals(
        score_comments(evaluations, keys, "comment", lexicon_cues(lexicon)),
        "student_id",
    )


def retention_by_sentiment_band(
    student_summary: DataFrame, outcomes: DataFrame
) -> DataFrame:
    band = band_right_closed(
        col("mean_sentiment"), SENTIMENT_EDGES, SENTIMENT_BANDS
    ).alias("sentiment_band")
    rates = rate_by(
        student_summary.join(outcomes.select("student_id", OUTCOME), "student_id"),
        [band],
    )
    return with_band_order(rates, "sentiment_band", SENTIMENT_BANDS)


def _load_evaluations_and_lexicon(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return repartition_if_small(Tables(spark, folder).evaluations), find_lexicon(
        spark, folder
    )


def comment_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score each comment from -1 to 1 using rules for negation, boosters, all caps, "but" and exclamation marks."""
    evaluations, lexicon = _load_evaluations_and_lexicon(spark, folder)
    return score_comments(
        evaluations, ["evaluation_id"], "comment", lexicon_cues(lexicon)
    ).drop("copies")


def comment_sentiment_full_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Extend ``comment_sentiment`` with rules for idioms, special negations, question marks, emoticons and emoji."""
    evaluations, lexicon = _load_evaluations_and_lexicon(spark, folder)
    return score_comments_fully(
        evaluations, ["evaluation_id"], "comment", lexicon
    ).drop("copies")


def mobile_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score mobile app responses with the full rule set, using the phrase and emoji tables in ``folder``."""
    tables = Tables(spark, folder)
    tables.require(MOBILE_EVALUATIONS, SENTIMENT_PHRASES, EMOJI_DESCRIPTIONS)
    responses = repartition_if_small(tables.read(MOBILE_EVALUATIONS))
    keys = ["evaluation_id", "student_id", "course_code", "rating"]
    lookup_tables = (
        find_lexicon(spark, folder),
        tables.read(SENTIMENT_PHRASES),
        tables.read(EMOJI_DESCRIPTIONS),
    )
    return score_comments_fully(responses, keys, "comment", *lookup_tables).drop(
        "copies"
    )


def phrase_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the occurrence count and mean rating of each idiom, booster and emoticon in mobile app responses.

    A phrase whose configured ``weight`` is inconsistent with its ratings may need correcting.
    """
    tables = Tables(spark, folder)
    tables.require(MOBILE_EVALUATIONS, SENTIMENT_PHRASES)
    phrases = tables.read(SENTIMENT_PHRASES)
    matches = find_phrases(
        repartition_if_small(tables.read(MOBILE_EVALUATIONS)),
        ["evaluation_id", "rating"],
        "comment",
        phrases,
    )
    usage = matches.groupBy("phrase").agg(
        count("*").alias("n_uses"), avg("rating").alias("mean_rating")
    )
    return enrich(usage, phrases, "phrase", ["kind", "weight"])


def student_sentiment(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Return each student's evaluation count, mean rating, mean and minimum sentiment, and negative comment share."""
    if results is not None:
        return STUDENT_SENTIMENT.spec.conform(
            Tables(spark, folder).results(results).read(STUDENT_SENTIMENT)
        )
    return author_summary(
        sentiment_totals(*_load_evaluations_and_lexicon(spark, folder)), "student_id"
    )


def first_year_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``student_sentiment`` metrics for each student's entry year and the following spring only.

    Only retained students submit later evaluations, so including them in a model would cause target leakage.
    """
    evaluations, lexicon = _load_evaluations_and_lexicon(spark, folder)
    period = struct(
        "student_id", "term_year", (col("term_season") == "Spring").alias("is_spring")
    )
    keys = ["evaluation_id", "period", "rating"]
    scored = score_comments(
        evaluations.withColumn("period", period), keys, "comment", lexicon_cues(lexicon)
    )
    totals = author_totals(scored, "period").select("*", "period.*")
    years_since_entry = col("term_year").cast("long") - col("cohort_year")
    totals_with_cohort = totals.join(
        Tables(spark, folder).students.select("student_id", "cohort_year"), "student_id"
    )
    first_year = totals_with_cohort.filter(
        (years_since_entry == 0) | ((years_since_entry == 1) & col("is_spring"))
    )
    return author_summary(add_author_totals(first_year, "student_id"), "student_id")


def sentiment_vs_retention(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Return the retention rate by mean sentiment band, a signal not captured in the numeric tables."""
    return retention_by_sentiment_band(
        student_sentiment(spark, folder, results), Tables(spark, folder).outcomes
    )


def retention_by_sentiment_bin(
    spark: SparkSession,
    folder: str,
    width: float = SENTIMENT_BIN_WIDTH,
    results: str | None = None,
    cohorts: Sequence[int] = (),
    colleges: Sequence[str] = (),
) -> DataFrame:
    """Return retention by mean sentiment bin for ``student_view``. Students without comments get a null bin."""
    students = student_view(spark, folder, cohorts, colleges)
    students = enrich(
        students,
        student_sentiment(spark, folder, results),
        "student_id",
        ["mean_sentiment"],
    )
    rates = rate_by(
        students, [fixed_width_bin(col("mean_sentiment"), width).alias("bin_index")]
    )
    bin_start = round_half_even(col("bin_index") * width, 12)
    return rates.select(
        "bin_index", bin_start.alias("bin_start"), "n", "retention_rate"
    )


def _select_most_negative(student_summary: DataFrame, students: int) -> DataFrame:
    summary = student_summary.select("student_id", "mean_sentiment", "n_evals")
    return top_k(summary, ["mean_sentiment", "student_id"], students)


def most_negative_students(
    spark: SparkSession, folder: str, students: int = 20, results: str | None = None
) -> DataFrame:
    """Return the students with the lowest mean sentiment."""
    return _select_most_negative(student_sentiment(spark, folder, results), students)


def _load_or_compute_sentiment(
    spark: SparkSession, folder: str, results: str | None
) -> DataFrame | None:
    """Read the text stage's summary if ``results`` is set, otherwise compute it if ``folder`` has a lexicon."""
    if results is not None:
        return Tables(spark, folder).results(results).read_if_present(STUDENT_SENTIMENT)
    return (
        student_sentiment(spark, folder)
        if Tables(spark, folder).has(SENTIMENT_LEXICON)
        else None
    )


def low_sentiment_comments(
    spark: SparkSession,
    folder: str,
    results: str | None = None,
    students: int = 20,
    size: int = 15,
    seed: int = 1,
) -> DataFrame:
    """Sample comments from the lowest-sentiment students, or from all students if sentiment is unavailable.

    The rows include student IDs and are not anonymized.
    """
    candidates = Tables(spark, folder).evaluations.drop("submitted_at")
    student_summary = _load_or_compute_sentiment(spark, folder, results)
    if student_summary is not None:
        candidates = semi_join(
            candidates, _select_most_negative(student_summary, students), "student_id"
        )
    return sample_rows(candidates, size, seed)


def voice_of_student(
    spark: SparkSession, folder: str, results: str | None = None
) -> DataFrame:
    """Return one row with the evaluation count, student count, mean rating and, if available, mean sentiment.

    Sentiment is the mean of per-student means, so students are weighted equally regardless of comment volume.
    """
    if results is None and Tables(spark, folder).has(SENTIMENT_LEXICON):
        students = author_summary(
            sentiment_totals(*_load_evaluations_and_lexicon(spark, folder)),
            "student_id",
            keep=["rating_sum"],
        )
        return students.select(
            coalesce(F.sum("n_evals"), lit(0)).alias("evaluations"),
            count("*").alias("students_with_comments"),
            (F.sum("rating_sum") / F.sum("n_evals")).alias("mean_rating"),
            avg("mean_sentiment").alias("mean_sentiment"),
        )
    student_summary = _load_or_compute_sentiment(spark, folder, results)
    sentiment = (
        lit(None)
        if student_summary is None
        else student_summary.select(avg("mean_sentiment")).scalar()
    )
    metrics = Tables(spark, folder).evaluations.select(
        count("*").alias("evaluations"),
        count_distinct("student_id").alias("students_with_comments"),
        avg("rating").alias("mean_rating"),
    )
    return metrics.withColumn("mean_sentiment", sentiment.cast("double"))
