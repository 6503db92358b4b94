"""Tests that bucketed student tables in the warehouse join without a shuffle, unless a join key is skewed."""

import re
from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import pytest

from tests.support import LARGE_TABLE_CONF, assert_same_rows, executed_plan
from yeartwo.jobs.updates import (
    merge_student_updates,
    merge_updates,
    students_with_last_update,
)
from yeartwo.plans import views
from yeartwo.sources.buckets import MAX_BUCKETS, choose_bucket_count
from yeartwo.sources.schemas import (
    DIM_STUDENT,
    FACT_RETENTION,
    FACT_TERM_ENROLLMENT,
    STUDENTS,
    TERM_ENROLLMENT,
)
from yeartwo.sources.tables import Tables
from yeartwo.sources.warehouse import Warehouse, write_table

pytestmark = pytest.mark.usefixtures("as_if_large")

VIEWS = [
    views.cohort_view,
    views.modeling_table,
    views.student_view,
    views.term_view,
    views.student_term_view,
]


def reset_catalog(spark) -> None:
    for table in spark.sql("SHOW TABLES LIKE 'yeartwo_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")


def find_shuffles(df) -> list[str]:
    return re.findall(r"\bExchange (\w+\(\w+)", executed_plan(df))


def test_skewed_table_is_read_unbucketed_and_is_the_only_one_shuffled(
    spark, small, tmp_path
):
    source = Tables(spark, small)
    replicated_df = source.terms.selectExpr("*", "explode(sequence(1, 9)) AS copy")
    hot_key_df = replicated_df.selectExpr(
        "* EXCEPT (student_id, copy)", "'S100000' AS student_id"
    )
    terms_df = source.terms.unionByName(hot_key_df)
    store = partial(write_table, folder=str(tmp_path))
    store(
        terms_df.selectExpr("*", "'any' AS term_key"),
        spec=replace(FACT_TERM_ENROLLMENT, n_buckets=8),
    )
    store(source.students, spec=replace(DIM_STUDENT, n_buckets=8))

    stored_tables = Tables(spark, str(tmp_path))
    assert stored_tables.is_bucketed(STUDENTS) and not stored_tables.is_bucketed(
        TERM_ENROLLMENT
    )
    enrolled_df = views.enrolled_students(stored_tables)
    assert find_shuffles(enrolled_df) == ["hashpartitioning(student_id"]
    assert_same_rows(
        enrolled_df, source.students.join(views.roll_up_terms(terms_df), "student_id")
    )


def test_merges_updates_into_bucketed_dimension(spark, odd, tmp_path):
    write_table(
        Tables(spark, odd).students, str(tmp_path), replace(DIM_STUDENT, n_buckets=4)
    )
    warehouse = Warehouse(spark, str(tmp_path))
    merge_updates(warehouse, Tables(spark, odd).updates)
    expected_df = merge_student_updates(spark, odd)
    assert_same_rows(students_with_last_update(warehouse), expected_df)
    warehouse.current_students().compact()
    merge_updates(warehouse, Tables(spark, odd).updates)
    assert_same_rows(students_with_last_update(warehouse), expected_df)


def test_dimension_stays_bucketed_after_merge_and_compaction(
    spark, configure, small, tmp_path
):
    source = Tables(spark, small)
    tables = [
        (source.students, DIM_STUDENT),
        (source.terms.selectExpr("*", "'any' AS term_key"), FACT_TERM_ENROLLMENT),
        (source.outcomes, FACT_RETENTION),
    ]
    unbucketed, bucketed = (
        Warehouse(spark, str(tmp_path / name)) for name in ("plain", "bucketed")
    )
    for warehouse, n_buckets in ((unbucketed, None), (bucketed, 4)):
        for df, spec in tables:
            write_table(df, warehouse.folder, replace(spec, n_buckets=n_buckets))
        merge_updates(warehouse, source.updates)

    expected_df, merged_df = (
        views.modeling_table(spark, warehouse.folder)
        for warehouse in (unbucketed, bucketed)
    )
    plan_above_anti_join, _ = executed_plan(merged_df).split("LeftAnti")
    assert "Exchange" not in plan_above_anti_join
    assert_same_rows(merged_df, expected_df)
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert_same_rows(views.modeling_table(spark, bucketed.folder), expected_df)

    configure(LARGE_TABLE_CONF)
    bucketed.current_students().compact()
    compacted_df = views.modeling_table(spark, bucketed.folder)
    assert find_shuffles(compacted_df) == []
    assert_same_rows(compacted_df, expected_df)


def test_bucket_count_scales_with_parallelism_then_table_size():
    mock_spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=100))
    counts = [
        choose_bucket_count(mock_spark, size_bytes)
        for size_bytes in (0, 3 << 20, 1 << 30, 1 << 40, 1 << 50)
    ]
    assert counts == [1, 4, 128, 2048, MAX_BUCKETS]
