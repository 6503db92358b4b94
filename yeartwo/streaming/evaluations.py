"""Streaming jobs for course evaluations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from yeartwo.functions.calendar import utc_week_start
from yeartwo.jobs.additions import add_responses
from yeartwo.operators.sentiment import add_author_totals, author_summary
from yeartwo.plans.sentiment import sentiment_totals
from yeartwo.session import new_run_folder
from yeartwo.sources import files
from yeartwo.sources.keyed_table import KeyedTable
from yeartwo.sources.schemas import (
    COURSE_EVALUATIONS,
    FACT_COURSE_EVALUATION,
    TableSpec,
)
from yeartwo.sources.tables import Tables
from yeartwo.sources.warehouse import Warehouse
from yeartwo.streaming.feeds import (
    Feed,
    backfill,
    foreach_batch_writer,
    deduplicate_stream,
)

_COURSE_WEEKS = TableSpec(
    "course_weeks",
    {
        "course_code": "string",
        "week_start": "date",
        "n_evals": "bigint",
        "mean_rating": "double",
    },
)
_SENTIMENT_TOTALS = TableSpec(
    "sentiment_totals",
    {
        "student_id": "string",
        **dict.fromkeys(
            ["n_evals", "rating_sum", "sentiment_units", "negatives"], "bigint"
        ),
        "min_sentiment": "double",
    },
)


def ingest(feed: Feed, warehouse: str) -> StreamingQuery:
    """Append responses to the warehouse. Its key index handles deduplication, so the query is stateless."""
    writer = foreach_batch_writer(
        feed.read(COURSE_EVALUATIONS),
        partial(add_responses, Warehouse(feed.spark, warehouse)),
    )
    return feed.start(writer, warehouse, FACT_COURSE_EVALUATION.name)


def course_weeks_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        files.join(output, _COURSE_WEEKS.name),
        _COURSE_WEEKS,
        ["course_code", "week_start"],
    )


def track_course_ratings(feed: Feed, output: str) -> StreamingQuery:
    """Maintain the response count and mean rating per course and week. Late responses update their submission week."""
    ratings = (
        feed.read(COURSE_EVALUATIONS)
        .filter(col("submitted_at").isNotNull())
        .select(
            "evaluation_id",
            "course_code",
            utc_week_start("submitted_at").alias("week_start"),
            "rating",
        )
    )
    weekly_ratings = (
        deduplicate_stream(ratings, "evaluation_id")
        .groupBy("course_code", "week_start")
        .agg(count("*").alias("n_evals"), avg("rating").alias("mean_rating"))
    )
    return feed.start(
        foreach_batch_writer(
            weekly_ratings, course_weeks_table(feed.spark, output).upsert
        ),
        output,
        _COURSE_WEEKS.name,
    )


def student_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    merge_totals = partial(add_author_totals, author="student_id")
    folder = files.join(output, _SENTIMENT_TOTALS.name)
    return KeyedTable(
        spark, folder, _SENTIMENT_TOTALS, ["student_id"], combine=merge_totals
    )


def track_student_sentiment(
    feed: Feed, output: str, lexicon: DataFrame
) -> StreamingQuery:
    """Maintain rating and sentiment totals per student. Partial totals merge exactly, so the query is stateless."""

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        student_totals_table(feed.spark, output).upsert(
            sentiment_totals(batch_df, lexicon), batch_name
        )

    return feed.start(
        foreach_batch_writer(feed.read(COURSE_EVALUATIONS), upsert_batch),
        output,
        _SENTIMENT_TOTALS.name,
    )


def current_student_sentiment(spark: SparkSession, output: str) -> DataFrame:
    """Return each student's summary as of the last micro-batch written by ``track_student_sentiment``."""
    return author_summary(student_totals_table(spark, output).read(), "student_id")


def stream_evaluation_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's evaluations into a new fact table, and return it with one row per response."""
    run_folder = new_run_folder(spark, "ingest")
    backfill(
        Tables(spark, folder).evaluations,
        files.join(run_folder, "feed"),
        partial(ingest, warehouse=run_folder),
    )
    return Tables(spark, run_folder).evaluations


def stream_course_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's evaluations into weekly course ratings, and return the stored aggregates."""
    run_folder = new_run_folder(spark, "course-ratings")
    backfill(
        Tables(spark, folder).evaluations,
        files.join(run_folder, "feed"),
        partial(track_course_ratings, output=run_folder),
    )
    return course_weeks_table(spark, run_folder).read()


def stream_student_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's evaluations into per-student sentiment, and return the stored summary."""
    tables = Tables(spark, folder)
    run_folder = new_run_folder(spark, "student-sentiment")
    start_query = partial(
        track_student_sentiment, output=run_folder, lexicon=tables.lexicon
    )
    backfill(tables.evaluations, files.join(run_folder, "feed"), start_query)
    return current_student_sentiment(spark, run_folder)
