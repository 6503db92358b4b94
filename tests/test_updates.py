import pytest

from tests.odd_rows import FIRST_NAME
from tests.support import assert_same_rows, run_duckdb_query, folder_contains_text
from yeartwo.jobs.updates import (
    merge_updates,
    store_students,
    students_with_last_update,
    get_rejected_updates_log,
)
from yeartwo.jobs.updates_sql import CURRENT_STUDENTS
from yeartwo.sources.tables import Tables


def test_invalid_updates_are_quarantined_without_student_names(spark, odd):
    warehouse = store_students(spark.read.parquet(f"{odd}/students.parquet"))
    merge_updates(warehouse, spark.read.parquet(f"{odd}/student_updates.parquet"))
    invalid_updates_sql = "FROM student_updates WHERE student_id IS NULL OR cohort_year IS NULL OR changed_at IS NULL"
    assert (
        get_rejected_updates_log(warehouse).read().count()
        == run_duckdb_query(odd, invalid_updates_sql).num_rows
    )
    assert not folder_contains_text(warehouse.folder.removeprefix("file:"), FIRST_NAME)


def test_replaying_updates_after_compaction_is_idempotent(spark, odd):
    tables = Tables(spark, odd)
    warehouse = store_students(tables.students)
    merge_updates(warehouse, tables.updates)
    warehouse.current_students().compact()
    for replayed_df in (tables.updates.filter("update_id < 60"), tables.updates):
        merge_updates(warehouse, replayed_df)
        assert_same_rows(
            students_with_last_update(warehouse),
            run_duckdb_query(odd, CURRENT_STUDENTS),
        )
