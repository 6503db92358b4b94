"""Test helpers for writing input tables and comparing results."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from yeartwo.sources import schemas

INPUT_TABLES = (
    schemas.STUDENTS,
    schemas.PROGRAMS,
    schemas.TERM_ENROLLMENT,
    schemas.RETENTION_OUTCOMES,
    schemas.COURSE_EVALUATIONS,
    schemas.STUDENT_UPDATES,
    schemas.ENROLLMENT_LINES,
    schemas.SENTIMENT_LEXICON,
    schemas.MODEL_NODES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Simulate large-table query plans by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)


def arrow_table(spec: schemas.TableSpec, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples of all columns, or from dicts where omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.types.items()}),
    )


def write_tables(folder: Path, **rows: Iterable[dict | tuple]) -> str:
    """Write all input tables as Parquet extracts; unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            arrow_table(spec, rows.get(spec.name, [])), folder / f"{spec.name}.parquet"
        )
    return str(folder)


def run_duckdb_query(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB query against the Parquet extracts in a folder."""
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(statement).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                (True, 0)
                if v is None
                else (False, round(v, 7) if isinstance(v, float) else v)
            )
            for v in row
        ]

    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*[column.to_pylist() for column in table.columns], strict=True),
        key=sort_key,
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.columns == expected.schema.names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(left: object, right: object) -> bool:
    if type(left) is not type(right):
        return False
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
        if isinstance(left, float)
        else left == right
    )


def column(rows: DataFrame, name: str) -> list:
    return rows.select(name).toArrow()[name].to_pylist()


def folder_contains_text(folder: str | Path, text: str) -> bool:
    """Return whether any file under the folder contains the text, decoding Parquet files first."""
    paths = [path for path in Path(folder).rglob("*") if path.is_file()]
    assert paths
    return any(
        text
        in str(
            pq.ParquetFile(path).read().to_pydict()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )
        for path in paths
    )


def in_force(folder: str | Path) -> Path:
    """Resolve a result's current version directory without using the library under test.

    Check the stage's run manifest first, then the result's own `_current` pointer, then use the folder itself.
    """
    folder = Path(folder)
    for pointer in folder.parent.glob("_*_runs/_current"):
        subfolders = json.loads(
            pointer.with_name(f"{pointer.read_text()}.json").read_text()
        )["subfolders"]
        if folder.name in subfolders:
            return folder / subfolders[folder.name]
    return (
        folder / (folder / "_current").read_text()
        if (folder / "_current").exists()
        else folder
    )


def read_result(folder: str | Path) -> pd.DataFrame:
    """Read a result's CSV part files with pandas, as a non-Spark consumer would."""
    return pd.concat(
        map(pd.read_csv, sorted(in_force(folder).glob("part-*.csv"))), ignore_index=True
    )


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def executed_plan(rows: DataFrame) -> str:
    """Execute the query and return its final AQE physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and count the completed tasks across all of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )
