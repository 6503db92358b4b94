"""Storage layer for the star schema.

Each load has its own folder containing one Parquet folder per table, its lexicon, and any incremental changes.
A state file points to the current load. Updating it swaps all tables atomically, so a failed or rejected load
leaves the previous one readable, and a successful load starts clean. Each load records the one it replaced,
allowing comparison and rollback; expiring old loads is left to the storage lifecycle policy.

Students, term enrollments and outcomes are co-bucketed by student, so the views that join them need no shuffle.
Evaluations are not bucketed, since they can be heavily skewed toward one account; their IDs are indexed instead.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yeartwo.errors import MissingInputError
from yeartwo.sources import buckets, files
from yeartwo.sources.change_log import ChangeLog
from yeartwo.sources.key_index import IndexFile, get_or_build_key_index
from yeartwo.sources.keyed_table import KeyedTable
from yeartwo.sources.schemas import (
    DIM_STUDENT,
    FACT_COURSE_EVALUATION,
    RECENCY_COLUMNS,
    SENTIMENT_LEXICON,
    STAR_SCHEMA,
    STUDENT_CHANGES,
    TableSpec,
)

_STATE_FILE = "_load_state"
_REPLACED_FILE = "_replaced_load"
_ARRIVED_EVALUATIONS = "arrived_evaluations"
_EVALUATION_IDS = "evaluation_ids"
_WAREHOUSE_TABLES = STAR_SCHEMA | {SENTIMENT_LEXICON.name: SENTIMENT_LEXICON}


def write_table(rows: DataFrame, folder: str, spec: TableSpec) -> None:
    """Write ``rows`` as a new table named ``spec.name`` under ``folder``."""
    rows = spec.conform(rows)
    path = files.join(folder, spec.name)
    if spec.bucket_by and spec.n_buckets:
        buckets.write_bucketed(rows, path, spec)
    else:
        rows.write.partitionBy(*spec.partition_by).parquet(path, compression="zstd")


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table written by ``write_table``. The explicit schema keeps empty tables readable."""
    path = files.join(folder, spec.name)
    if buckets.is_bucketed(spark, path):
        return buckets.read_bucketed(spark, path, spec).selectExpr(*spec.columns)
    return spark.read.schema(spec.ddl).parquet(path).selectExpr(*spec.columns)


class Warehouse:
    """A view of the warehouse pinned to ``load_id``. If omitted, the current load is resolved on each call."""

    def __init__(self, spark: SparkSession, folder: str, load_id: str | None = None):
        self.spark = spark
        self.folder = folder
        self._load_id = load_id
        self._state_file = files.join(folder, _STATE_FILE)

    @property
    def load_id(self) -> str | None:
        return self._load_id or files.read_marker(self.spark, self._state_file)

    @property
    def load_folder(self) -> str:
        """The load's folder. Before the first load, individually written tables are stored in the warehouse root."""
        load_id = self.load_id
        return files.join(self.folder, load_id) if load_id else self.folder

    @contextmanager
    def new_load(self) -> Iterator["Warehouse"]:
        """Yield an empty staged load, invisible to readers. Commit it on success, or delete its folder on failure."""
        staged = Warehouse(self.spark, self.folder, f"load-{uuid.uuid4().hex}")
        with files.undone_on_error(self.spark, staged.load_folder):
            yield staged
            if previous_id := files.read_marker(self.spark, self._state_file):
                files.write_note(
                    self.spark,
                    files.join(staged.load_folder, _REPLACED_FILE),
                    previous_id,
                )
        files.write_note(self.spark, self._state_file, staged.load_id)

    def previous(self) -> "Warehouse":
        """Return the load that this one replaced. Raise if there is none or any of its tables have expired."""
        previous_id = files.read_marker(
            self.spark, files.join(self.load_folder, _REPLACED_FILE)
        )
        if previous_id is None:
            raise MissingInputError(["an earlier load"], self.folder)
        previous_load = Warehouse(self.spark, self.folder, previous_id)
        if expired := [name for name in STAR_SCHEMA if not previous_load.has(name)]:
            raise MissingInputError(expired, previous_load.load_folder)
        return previous_load

    def roll_back(self) -> "Warehouse":
        """Roll back to the previous load as of the time it was replaced. No data is deleted.

        Updates and responses ingested since then remain in the load that received them and must be replayed.
        """
        previous_load = self.previous()
        files.write_note(self.spark, self._state_file, previous_load.load_id)
        return previous_load

    def has(self, name: str) -> bool:
        is_stored = files.exists(self.spark, files.join(self.load_folder, name))
        return is_stored or (
            name == FACT_COURSE_EVALUATION.name
            and bool(self.arrived_evaluations().manifest().parts)
        )

    def require(self, *names: str) -> None:
        """Raise if any of the named tables is missing. Defaults to all star schema tables."""
        missing = [name for name in names or STAR_SCHEMA if not self.has(name)]
        if missing:
            raise MissingInputError(missing, self.folder, run_first="load")

    def table(self, name: str) -> DataFrame:
        """Read a table, including any student changes or evaluations ingested since the load."""
        self.require(name)
        if name == DIM_STUDENT.name and self.has(STUDENT_CHANGES.name):
            return self.current_students().read().drop(*RECENCY_COLUMNS)
        if name == FACT_COURSE_EVALUATION.name:
            return self._all_evaluations()
        return read_table(self.spark, self.load_folder, _WAREHOUSE_TABLES[name])

    def is_bucketed(self, name: str) -> bool:
        """Return whether a table was loaded into buckets, which implies it has no skewed keys."""
        return buckets.is_bucketed(self.spark, files.join(self.load_folder, name))

    def current_students(self) -> KeyedTable:
        """Return the student dimension as a table that supports upserts and preserves its original bucketing."""
        self.require(DIM_STUDENT.name)
        folder = self.load_folder
        changes_path = files.join(folder, STUDENT_CHANGES.name)
        base_df = read_table(self.spark, folder, DIM_STUDENT)
        n_buckets = buckets.read_bucket_count(
            self.spark, files.join(folder, DIM_STUDENT.name)
        )
        spec = replace(
            STUDENT_CHANGES,
            key=DIM_STUDENT.key,
            bucket_by=DIM_STUDENT.bucket_by,
            n_buckets=n_buckets,
        )
        return KeyedTable(
            self.spark,
            changes_path,
            spec,
            [DIM_STUDENT.key],
            RECENCY_COLUMNS,
            base=base_df,
        )

    def arrived_evaluations(self) -> ChangeLog:
        """Return the change log of evaluations appended since the load."""
        return ChangeLog(
            self.spark,
            files.join(self.load_folder, _ARRIVED_EVALUATIONS),
            FACT_COURSE_EVALUATION,
        )

    def evaluation_ids(self) -> list[IndexFile]:
        """Get or build the evaluation ID indexes: one for the base fact table and one per appended part."""
        folder = self.load_folder
        parts = self.arrived_evaluations().manifest().parts
        paths = [files.join(_ARRIVED_EVALUATIONS, part.path) for part in parts]
        if files.exists(self.spark, files.join(folder, FACT_COURSE_EVALUATION.name)):
            paths.append(FACT_COURSE_EVALUATION.name)

        def read_ids(path: str) -> DataFrame:
            df = self.spark.read.schema("evaluation_id long").parquet(
                files.join(folder, path)
            )
            return df.select("evaluation_id")

        index_paths = {
            path: files.join(folder, _EVALUATION_IDS, path.replace("=", "-"))
            for path in paths
        }
        return [
            file
            for path, index_path in index_paths.items()
            for file in get_or_build_key_index(
                self.spark, index_path, partial(read_ids, path)
            )
        ]

    def register_views(self) -> None:
        """Register each star schema table as a temporary view of the same name."""
        self.require()
        for name in STAR_SCHEMA:
            self.table(name).createOrReplaceTempView(name)

    def _all_evaluations(self) -> DataFrame:
        folder = self.load_folder
        appended_df = self.arrived_evaluations().read()
        has_base = files.exists(
            self.spark, files.join(folder, FACT_COURSE_EVALUATION.name)
        )
        return (
            read_table(self.spark, folder, FACT_COURSE_EVALUATION).unionByName(
                appended_df
            )
            if has_base
            else appended_df
        )
