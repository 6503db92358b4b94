"""Streaming jobs that keep each student's record and risk score up to date."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from yeartwo.jobs.updates import (
    UPDATES_WITHOUT_NAMES,
    merge_updates,
    store_students,
    students_with_last_update,
)
from yeartwo.ml.trees import TreeEnsemble
from yeartwo.plans.risk import with_tree_risk
from yeartwo.plans.views import first_year_aggregations
from yeartwo.session import new_run_folder
from yeartwo.sources import files
from yeartwo.sources.keyed_table import KeyedTable
from yeartwo.sources.schemas import DIM_STUDENT, TERM_ENROLLMENT, TableSpec
from yeartwo.sources.tables import Tables
from yeartwo.sources.warehouse import Warehouse
from yeartwo.streaming.feeds import Feed, backfill, foreach_batch_writer

_LIVE_SCORES = TableSpec(
    "live_scores",
    {
        "student_id": "string",
        "term_rows": "bigint",
        "retention_probability": "double",
        "risk_score": "double",
        "risk_band": "string",
    },
)


def live_scores_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, files.join(output, _LIVE_SCORES.name), _LIVE_SCORES, ["student_id"]
    )


def track_risk_scores(
    feed: Feed, output: str, students: DataFrame, ensemble: TreeEnsemble
) -> StreamingQuery:
    """Rescore the students in each micro-batch of term results, using all their term rows so far.

    The first-year metrics are a streaming aggregation, so per-student state holds a few sums instead of raw rows.
    """

    def upsert_scores(batch_df: DataFrame, source: str) -> None:
        scored_df = with_tree_risk(batch_df.join(students, "student_id"), ensemble)
        live_scores_table(feed.spark, output).upsert(scored_df, source)

    terms_df = feed.read(TERM_ENROLLMENT)
    metrics_df = terms_df.groupBy("student_id").agg(
        count("*").alias("term_rows"), *first_year_aggregations()
    )
    return feed.start(
        foreach_batch_writer(metrics_df, upsert_scores), output, _LIVE_SCORES.name
    )


def track_student_updates(feed: Feed, warehouse: str) -> StreamingQuery:
    """Merge each micro-batch of registrar updates into the warehouse. Student names in the feed are never read."""
    target = Warehouse(feed.spark, warehouse)
    target.require(DIM_STUDENT.name)
    writer = foreach_batch_writer(
        feed.read(UPDATES_WITHOUT_NAMES), partial(merge_updates, target)
    )
    return feed.start(writer, warehouse, UPDATES_WITHOUT_NAMES.name)


def stream_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the term results in `folder` through its saved tree ensemble and return each student's latest score."""
    tables = Tables(spark, folder)
    run_folder = new_run_folder(spark, "live-scores")
    ensemble = TreeEnsemble.from_table(tables.model_nodes)
    job = partial(
        track_risk_scores,
        output=run_folder,
        students=tables.students,
        ensemble=ensemble,
    )
    backfill(tables.terms, files.join(run_folder, "feed"), job)
    return live_scores_table(spark, run_folder).read()


def stream_student_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a student dimension from `folder`, stream the folder's updates into it, and return the dimension."""
    tables = Tables(spark, folder)
    warehouse = store_students(tables.students)
    job = partial(track_student_updates, warehouse=warehouse.folder)
    backfill(tables.updates, new_run_folder(spark, "feed"), job)
    return students_with_last_update(warehouse)
