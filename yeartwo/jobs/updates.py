"""Incrementally merge the registrar's change records into the warehouse's student dimension.

Precedence is determined by each update's own columns, so late, duplicate and out-of-order updates are safe.
Personal names are never stored, even for rejected updates.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from yeartwo.session import new_run_folder, run_concurrently
from yeartwo.sources import files
from yeartwo.sources.change_log import ChangeLog
from yeartwo.sources.keyed_table import latest_per_key
from yeartwo.sources.schemas import (
    DIM_STUDENT,
    PERSONAL_NAMES,
    RECENCY_COLUMNS,
    STUDENT_UPDATES,
    TableSpec,
)
from yeartwo.sources.tables import Tables
from yeartwo.sources.warehouse import Warehouse, write_table

UPDATES_WITHOUT_NAMES = STUDENT_UPDATES.without(*PERSONAL_NAMES)
REJECTED_UPDATES = TableSpec(
    "unusable_updates", {**UPDATES_WITHOUT_NAMES.types, "source": "string"}
)


def get_rejected_updates_log(warehouse: Warehouse) -> ChangeLog:
    """Return the log of rejected updates, each tagged with its ``source``."""
    return ChangeLog(
        warehouse.spark,
        files.join(warehouse.folder, REJECTED_UPDATES.name),
        REJECTED_UPDATES,
    )


def merge_updates(
    warehouse: Warehouse, updates: DataFrame, source: str | None = None
) -> None:
    """Upsert full student records. Updates with a null student ID, cohort year or timestamp are logged as rejected.

    Pass a stable ``source`` to make retries idempotent: a retry then replaces the earlier attempt.
    """
    source = source or f"merge-{uuid.uuid4().hex}"
    dimension, updates = warehouse.current_students(), UPDATES_WITHOUT_NAMES.conform(
        updates
    )
    is_valid = expr(
        "student_id IS NOT NULL AND cohort_year IS NOT NULL AND changed_at IS NOT NULL"
    )
    rejected_df = updates.filter(~is_valid).withColumn("source", lit(source))
    run_concurrently(
        warehouse.spark,
        [
            lambda: dimension.upsert(
                latest_per_key(
                    updates.filter(is_valid), dimension.key, RECENCY_COLUMNS
                ),
                source,
            ),
            lambda: get_rejected_updates_log(warehouse).append(rejected_df, source),
        ],
    )


def students_with_last_update(warehouse: Warehouse) -> DataFrame:
    """Return the student dimension with each record's latest ``update_id``, or null if it was never updated."""
    return warehouse.current_students().read().drop("changed_at")


def store_students(students: DataFrame) -> Warehouse:
    """Create a warehouse on shared storage that contains only the student dimension."""
    warehouse = Warehouse(
        students.sparkSession, new_run_folder(students.sparkSession, "students")
    )
    write_table(students, warehouse.folder, DIM_STUDENT)
    return warehouse


def merge_student_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Load the students in ``folder`` into a new warehouse, merge their updates, and return the stored dimension."""
    tables = Tables(spark, folder)
    warehouse = store_students(tables.students)
    merge_updates(warehouse, tables.updates)
    return students_with_last_update(warehouse)
