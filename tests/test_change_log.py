import pytest
from pyspark.sql import functions as F

from tests.support import sorted_rows
from yeartwo.sources import files
from yeartwo.sources.change_log import PARTS_PER_MERGE
from yeartwo.sources.keyed_table import KeyedTable
from yeartwo.sources.literals import local_table
from yeartwo.sources.schemas import TableSpec

COUNTS = TableSpec("counts", {"k": "string", "n": "bigint"})


def totals(spark, folder) -> KeyedTable:
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    return KeyedTable(spark, str(folder), COUNTS, ["k"], combine=sum_by_key)


def count_input_folders(table: KeyedTable) -> int:
    return len({path.rpartition("/")[0] for path in table.read().inputFiles()})


def test_read_returns_latest_upsert_and_ignores_uncommitted_writes(
    spark, monkeypatch, tmp_path
):
    def failing_write(*_):
        raise OSError("disk full")

    assert KeyedTable(spark, str(tmp_path), COUNTS, ["k"]).read().isEmpty()
    table = KeyedTable(
        spark,
        str(tmp_path),
        COUNTS,
        ["k"],
        base=local_table(spark, [("a", 1), ("b", 1)], COUNTS.ddl),
    )
    for n in range(2, 12):
        table.upsert(local_table(spark, [("b", n), ("c", -n)], COUNTS.ddl), f"set-{n}")
    last_batch_df = local_table(spark, [("b", 12), ("c", -12)], COUNTS.ddl)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_note", failing_write)
        table.upsert(last_batch_df, "set-12")
    assert sorted_rows(table.read()) == [("a", 1), ("b", 11), ("c", -11)]
    table.upsert(last_batch_df, "set-12")
    assert sorted_rows(table.read()) == [("a", 1), ("b", 12), ("c", -12)]


def test_running_totals_are_correct_after_retries_compaction_and_part_expiry(
    spark, tmp_path
):
    table = totals(spark, tmp_path)
    increments_df = local_table(spark, [("a", 1), ("b", 1)], COUNTS.ddl)
    for source in ("first", "second", "second"):
        table.upsert(increments_df, source)
    superseded_files = list(tmp_path.rglob("*.parquet"))
    table.compact()
    table.compact()
    table.upsert(increments_df, "second")
    assert (
        sorted_rows(table.read()) == [("a", 2), ("b", 2)]
        and count_input_folders(table) == 1
    )
    for path in superseded_files:
        path.unlink()
    table.upsert(increments_df.limit(1), "third")
    assert sorted_rows(table.read()) == [("a", 3), ("b", 2)]


def test_part_count_stays_bounded_and_replays_are_idempotent_across_merges(
    spark, tmp_path
):
    table = totals(spark, tmp_path)
    n_batches = PARTS_PER_MERGE**2 + 1
    increment_df = local_table(spark, [("a", 1)], COUNTS.ddl)
    for batch in range(n_batches):
        for _ in range(2):
            table.upsert(increment_df, f"batch-{batch}")
        if batch % 7 == 6:
            assert count_input_folders(table) < 2 * PARTS_PER_MERGE
    assert (
        sorted_rows(table.read()) == [("a", n_batches)]
        and count_input_folders(table) == 2
    )
