"""Command-line interface. Run ``python -m yeartwo <command>``, or pass the same arguments through spark-submit."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from yeartwo.errors import YearTwoError
from yeartwo.jobs import (
    additions,
    dashboard,
    experiments,
    export,
    history,
    inspection,
    intake,
    load,
    publish,
    refresh,
    reports,
    revisions,
    text,
    train,
    updates,
    worksheets,
)
from yeartwo.ml.topics import TopicSettings
from yeartwo.ml.trees import TreeEnsemble
from yeartwo.operators.scoring import RISK_BANDS
from yeartwo.plans.catalog import all_plans
from yeartwo.plans.outreach import contact_effect
from yeartwo.session import build_session
from yeartwo.sources.csv_files import read_csv, read_lines
from yeartwo.sources.lexicon import find_lexicon, read_lexicon, starter_lexicon
from yeartwo.sources.results import RESULT_STAGES, Results
from yeartwo.sources.schemas import CONTACTS, TableSpec
from yeartwo.sources.tables import Tables
from yeartwo.sources.warehouse import Warehouse
from yeartwo.streaming import evaluations, students
from yeartwo.streaming.feeds import Feed

_MAX_DISPLAY_ROWS = 300
_OPTION_NAMES = ("results", "cohorts", "bands", "colleges", "split")

_STREAMS = {
    "evaluations": lambda feed, output, tables: evaluations.ingest(feed, output),
    "course-ratings": lambda feed, output, tables: evaluations.track_course_ratings(
        feed, output
    ),
    "student-sentiment": lambda feed, output, tables: evaluations.track_student_sentiment(
        feed, output, find_lexicon(feed.spark, tables.folder)
    ),
    "risk-scores": lambda feed, output, tables: students.track_risk_scores(
        feed, output, tables.students, TreeEnsemble.from_table(tables.model_nodes)
    ),
    "student-updates": lambda feed, output, tables: students.track_student_updates(
        feed, output
    ),
}


def _write_or_show(df: DataFrame, name: str = "", output: str | None = None) -> None:
    """Write the full DataFrame under ``output`` if set, otherwise print its first rows."""
    if output:
        Results(df.sparkSession, output).write(name, df)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _get_selected_options(args: Namespace) -> dict[str, object]:
    return {
        name: getattr(args, name)
        for name in _OPTION_NAMES
        if getattr(args, name, None) is not None
    }


def _load_lexicon(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.starter_lexicon:
        return starter_lexicon(spark)
    return read_lexicon(spark, args.lexicon) if args.lexicon else None


def _load(spark: SparkSession, args: Namespace) -> None:
    """Validate a delivery of CSV files and replace the warehouse with it."""
    report = load.load(
        spark,
        args.delivery,
        args.warehouse,
        _load_lexicon(spark, args),
        args.buckets,
        args.max_loss,
    )
    _write_or_show(report.to_table(spark))
    report.raise_if_rejected()


def _load_changes(spark: SparkSession, args: Namespace) -> None:
    """List the students and programs added, removed or changed by the current load."""
    _write_or_show(
        revisions.changes_since_last_load(spark, args.warehouse),
        "load_changes",
        args.output,
    )


def _undo_load(spark: SparkSession, args: Namespace) -> None:
    """Roll back the warehouse to the previous load."""
    print(f"{Warehouse(spark, args.warehouse).roll_back().load_id} is in force")


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """List every malformed record in a delivery with its file and line, without loading anything."""
    _write_or_show(inspection.inspect(spark, args.delivery, args.output))


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Run the named standard reports, or all eight by default."""
    _write_or_show(
        reports.run_reports(spark, args.warehouse, args.names), "reports", args.output
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement over the warehouse's tables."""
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show(spark.sql(args.statement), "query", args.output)


def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run any named report or view; 'plans' lists them."""
    plan = all_plans().get(args.name)
    if plan is None:
        raise YearTwoError(
            f"No such plan: {args.name}. The 'plans' command lists them."
        )
    unsupported = [
        name
        for name in _get_selected_options(args)
        if name not in inspect.signature(plan).parameters
    ]
    if unsupported:
        raise YearTwoError(f"{args.name} does not take --{unsupported[0]}.")
    _write_or_show(
        plan(spark, args.folder, **_get_selected_options(args)), args.name, args.output
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate, audit and explain the retention model, and score every labelled student."""
    train.train(spark, args.warehouse, args.output)
    _write_or_show(Results(spark, args.output).read_metrics())


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Fit the model to all known outcomes, with no holdout, and save it."""
    train.retrain(spark, args.warehouse, args.model)


def _tune(spark: SparkSession, args: Namespace) -> None:
    """Tune tree count and depth on the validation set, and save the best model for 'score' to use."""
    trials_df = experiments.tune(spark, args.warehouse, args.model, args.candidates)
    _write_or_show(
        trials_df.select("n_trees", "max_depth", "validation_brier", "is_best")
        .distinct()
        .orderBy("n_trees")
    )


def _parse_candidate(text: str) -> tuple[int, int]:
    n_trees, max_depth = text.split("x")
    return int(n_trees), int(max_depth)


def _try_feedback(spark: SparkSession, args: Namespace) -> None:
    """Test whether first-year ratings and sentiment improve the model, and audit both versions."""
    _write_or_show(
        experiments.try_feedback(spark, args.warehouse, args.output)
        .select("auc_gain")
        .limit(1)
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Use a saved model to score students who have no outcome yet."""
    _write_or_show(
        train.score_current(spark, args.warehouse, args.model, args.output)
        .groupBy("risk_band")
        .count()
    )


def _text(spark: SparkSession, args: Namespace) -> None:
    """Score all comments for sentiment and topics, and summarise them per student."""
    settings = TopicSettings(distributed=args.distributed_topics)
    text.analyze(
        spark,
        args.warehouse,
        args.output,
        _load_lexicon(spark, args),
        args.labels,
        settings,
    )


def _relabel(spark: SparkSession, args: Namespace) -> None:
    """Relabel the stored topics by position, without refitting the topic model."""
    _write_or_show(text.relabel_topics(Results(spark, args.results), args.labels))


def _place_comments(spark: SparkSession, args: Namespace) -> None:
    """Assign the warehouse's comments, including new ones, to the stored topics."""
    assignments_df = text.place_in_topics(
        Tables(spark, args.warehouse).evaluations, Results(spark, args.results)
    )
    _write_or_show(assignments_df, "placed_comments", args.output)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the student and term views for BI tools."""
    for view, write_stats in export.export(
        spark, args.warehouse, args.output, args.results
    ).items():
        print(
            f"{view}: {write_stats.rows_written:,} rows in {Results(spark, args.output).path(view)}"
        )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the load, train, text and export stages in order, or a range of them."""
    pipeline = refresh.Refresh(
        spark,
        args.delivery,
        args.output,
        lexicon=_load_lexicon(spark, args),
        max_loss=args.max_loss,
    )
    pipeline.run(args.start_at, args.stop_after)


def _runs(spark: SparkSession, args: Namespace) -> None:
    """List each stage's completed runs and their result paths, newest first."""
    _write_or_show(history.list_stage_runs(spark, args.results))


def _changes(spark: SparkSession, args: Namespace) -> None:
    """Compare each student's stored risk between the current and previous training runs."""
    _write_or_show(
        history.changes_since_last_run(spark, args.results), "risk_changes", args.output
    )


def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back a stage to its previous run, including its model and all results."""
    print(f"{Results(spark, args.results).roll_back(args.stage).run_id} is in force")


def _worksheets(spark: SparkSession, args: Namespace) -> None:
    """Build the four BI worksheets from an exported student view."""
    _write_or_show(
        worksheets.worksheets_from_export(
            spark, args.exports, **_get_selected_options(args)
        ),
        "worksheets",
        args.output,
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Build the feature, fairness and sentiment panels from stored results."""
    _write_or_show(
        dashboard.dashboard_panels(spark, args.results), "dashboard", args.output
    )


def _effect(spark: SparkSession, args: Namespace) -> None:
    """Compare retention for each treatment arm in a CSV contact log against the control arm."""
    contacts_df = read_csv(spark, args.contacts, CONTACTS)
    _write_or_show(
        contact_effect(contacts_df, args.warehouse, args.control, args.results),
        "outreach_effect",
        args.output,
    )


def _outreach(spark: SparkSession, args: Namespace) -> None:
    """Write the advisor outreach list."""
    outreach_df = publish.advisor_outreach_list(
        spark, args.warehouse, args.output, **_get_selected_options(args)
    )
    print(f"{outreach_df.count():,} students listed")


def _transparency(spark: SparkSession, args: Namespace) -> None:
    """Build the transparency table for publication from a training run's stored metrics and audit."""
    build_table = (
        publish.transparency_text if args.as_text else publish.transparency_table
    )
    _write_or_show(build_table(spark, args.results), "transparency", args.output)


def _parse_lines(spark: SparkSession, args: Namespace) -> None:
    """Parse raw term files into typed records, separating out malformed lines."""
    _write_or_show(
        intake.split_valid_and_invalid_lines(read_lines(spark, args.files), args.output)
        .groupBy("status")
        .count()
    )


def _merge_updates(spark: SparkSession, args: Namespace) -> None:
    """Upsert a CSV file or folder of the registrar's changes into the warehouse's student dimension."""
    warehouse = Warehouse(spark, args.warehouse)
    updates.merge_updates(
        warehouse, read_csv(spark, args.updates, updates.UPDATES_WITHOUT_NAMES)
    )
    if args.compact:
        warehouse.current_students().compact()


def _check_added(spark: SparkSession, args: Namespace) -> None:
    """List the response IDs in a CSV file or folder that are null, duplicated or already in the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.require("fact_course_evaluation")
    responses = read_csv(
        spark, args.responses, TableSpec("responses", {"evaluation_id": "bigint"})
    )
    _write_or_show(
        additions.id_conflicts(warehouse, responses), "id_conflicts", args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    feed = Feed(spark, args.feed, args.files_per_batch, args.every)
    _STREAMS[args.job](
        feed, args.output, Tables(spark, args.tables or args.output)
    ).awaitTermination()


def _add_filters(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cohorts", nargs="*", type=int, help="cohort years; none listed means all"
    )
    parser.add_argument("--colleges", nargs="*", help="colleges; none listed means all")


def _add_selection_options(parser: ArgumentParser) -> None:
    _add_filters(parser)
    parser.add_argument(
        "--results", help="use the scores, sentiment and topics stored in this folder"
    )
    parser.add_argument(
        "--bands",
        nargs="*",
        choices=RISK_BANDS,
        help="risk bands; none listed means all",
    )


def _add_lexicon(parser: ArgumentParser) -> None:
    lexicon_group = parser.add_mutually_exclusive_group()
    lexicon_group.add_argument(
        "--lexicon",
        help="a .csv of token, kind and weight, or a tab-separated list of valences",
    )
    lexicon_group.add_argument(
        "--starter-lexicon",
        action="store_true",
        help="score sentiment with the small built-in list",
    )


def _add_load_options(parser: ArgumentParser) -> None:
    _add_lexicon(parser)
    parser.add_argument(
        "--max-loss",
        type=float,
        help="the share of its students or programs that a table may lose",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="yeartwo", description="First-year student retention analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("plans", help="List the named reports and views.")

    def add_command(
        name: str, handler: Callable, *positional: str, with_output: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(
                argument, choices=_STREAMS if argument == "job" else None
            )
        if with_output:
            subparser.add_argument(
                "--output", help="write the whole result as CSV inside this folder"
            )
        return subparser

    subparser = add_command("load", _load, "delivery", "warehouse")
    _add_load_options(subparser)
    subparser.add_argument(
        "--buckets",
        type=int,
        help="buckets for the student tables; by default their size decides",
    )
    add_command("load-changes", _load_changes, "warehouse", with_output=True)
    add_command("undo-load", _undo_load, "warehouse")
    add_command("inspect", _inspect, "delivery", "output")
    add_command("reports", _reports, "warehouse", with_output=True).add_argument(
        "names", nargs="*"
    )
    add_command("sql", _sql, "warehouse", "statement", with_output=True)
    subparser = add_command("plan", _plan, "name", "folder", with_output=True)
    subparser.add_argument(
        "--split",
        choices=("train", "test"),
        help="only these rows of the stored scores",
    )
    _add_selection_options(subparser)
    add_command("train", _train, "warehouse", "output")
    add_command("retrain", _retrain, "warehouse", "model")
    add_command("tune", _tune, "warehouse", "model").add_argument(
        "--candidates",
        nargs="+",
        type=_parse_candidate,
        default=experiments.CANDIDATES,
        help="trees and depth, as in 200x3",
    )
    add_command("try-feedback", _try_feedback, "warehouse", "output")
    add_command("score", _score, "warehouse", "model", "output")
    subparser = add_command("text", _text, "warehouse", "output")
    _add_lexicon(subparser)
    subparser.add_argument(
        "--labels", nargs="*", default=(), help="topic labels, by position"
    )
    subparser.add_argument(
        "--distributed-topics",
        action="store_true",
        help="for a vocabulary too large for one machine",
    )
    add_command("relabel", _relabel, "results").add_argument("labels", nargs="+")
    add_command(
        "place-comments", _place_comments, "warehouse", "results", with_output=True
    )
    subparser = add_command("export", _export, "warehouse", "output")
    subparser.add_argument(
        "--results", help="add the risk and sentiment stored in this folder"
    )
    subparser = add_command("refresh", _refresh, "delivery", "output")
    subparser.add_argument(
        "--start-at", choices=refresh.STAGES, default=refresh.STAGES[0]
    )
    subparser.add_argument(
        "--stop-after", choices=refresh.STAGES, default=refresh.STAGES[-1]
    )
    _add_load_options(subparser)
    add_command("runs", _runs, "results")
    add_command("changes", _changes, "results", with_output=True)
    add_command("roll-back", _roll_back, "results").add_argument(
        "stage", choices=RESULT_STAGES
    )
    _add_filters(add_command("worksheets", _worksheets, "exports", with_output=True))
    add_command("dashboard", _dashboard, "results", with_output=True)
    _add_selection_options(add_command("outreach", _outreach, "warehouse", "output"))
    subparser = add_command(
        "outreach-effect", _effect, "warehouse", "contacts", with_output=True
    )
    subparser.add_argument(
        "--control",
        default="control",
        help="the name of the arm that the others are compared with",
    )
    subparser.add_argument(
        "--results", help="take the risk bands from the scores stored in this folder"
    )
    subparser = add_command("transparency", _transparency, "results", with_output=True)
    subparser.add_argument(
        "--as-text",
        action="store_true",
        help="format the figures, with a dash for none",
    )
    add_command("parse-lines", _parse_lines, "files", "output")
    subparser = add_command("merge-updates", _merge_updates, "updates", "warehouse")
    subparser.add_argument(
        "--compact",
        action="store_true",
        help="fold all changes into a new snapshot afterwards",
    )
    add_command("check-added", _check_added, "responses", "warehouse", with_output=True)
    subparser = add_command("stream", _stream, "job", "feed", "output")
    subparser.add_argument(
        "--tables",
        help="folder with the job's static tables: students, lexicon or model nodes",
    )
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    subparser.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in all_plans().items():
            print(f"{name:30} {inspect.getdoc(plan).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("yeartwo").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except YearTwoError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
