"""Tests for readers, writers and shared storage. The malformed files are synthetic."""

import json
import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, repeat

from tests.support import in_force, sorted_rows
from yeartwo.errors import ColumnError, MissingInputError, YearTwoError
from yeartwo.operators import sizing
from yeartwo.operators.sizing import collect_bounded
from yeartwo.session import get_shared_folder
from yeartwo.sources import files
from yeartwo.sources.csv_files import read_csv, write_csv
from yeartwo.sources.literals import local_table
from yeartwo.sources.results import FAIRNESS_AUDIT, RISK_SCORES, Results
from yeartwo.sources.schemas import PERSONAL_NAMES, TableSpec
from yeartwo.sources.tables import Tables

NOTES = TableSpec(
    "notes", {"head": "string", "id": "int", "tail": "string"}, optional=("tail",)
)


def test_csv_round_trips_arbitrary_text_and_second_write_replaces_first(
    spark, tmp_path
):
    rng = random.Random(1)
    fragments = [
        *"a \"\\,\n\r\t#\x00\ufeffé😀'\x1a\u2028\ufffe\uffff01",
        "\r\n",
        "null",
        "\\N",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(1, 5)))

    df = local_table(
        spark,
        [(random_text(), i, random_text()) for i in range(5000)] + [(None,) * 3],
        NOTES.ddl,
    )
    results = Results(spark, str(tmp_path))
    results.write(NOTES.name, df.limit(7))
    results.write(NOTES.name, df)
    assert sorted_rows(read_csv(spark, results.path(NOTES.name), NOTES)) == sorted_rows(
        df
    )


def test_write_csv_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("the only copy")
    (tmp_path / "_SUCCESS").touch()
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(YearTwoError, match="Refusing to replace"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "the only copy"


def test_resolves_columns_by_name_in_spreadsheet_export(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\ufeffid,extra,"head"\r\n1,x,"p\r\nq\nr"\r\n2,y,z\r\n'.encode()
    )
    assert sorted_rows(read_csv(spark, str(tmp_path), NOTES)) == [
        ("p\r\nq\nr", 1),
        ("z", 2),
    ]


@pytest.mark.parametrize("content", ["", "head,number\na,1\n"])
def test_invalid_header_fails_fast(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(ColumnError):
        read_csv(spark, str(tmp_path), NOTES)


@pytest.mark.parametrize(
    "second", ["head,id\na\n", "head,id\na,1,2\n", "id,head\n1,2\n", 'head,id\n"a,1\n']
)
def test_malformed_record_or_header_mismatch_fails_regardless_of_projection(
    spark, tmp_path, second
):
    (tmp_path / "a.csv").write_text("head,id\na long and well-formed record,1\n")
    (tmp_path / "b.csv").write_bytes(second.encode())
    df = read_csv(spark, str(tmp_path), NOTES)
    for columns in (["head", "id"], ["head"]):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            df.select(*columns).collect()


def test_non_numeric_value_fails_when_numeric_column_is_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("head,id\na,one\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), NOTES).collect()


def test_read_metrics_reports_missing_input_and_parses_multiline_json(spark, tmp_path):
    results = Results(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="metrics.*'train' stage"):
        results.read_metrics()
    (tmp_path / "metrics").mkdir()
    (tmp_path / "metrics" / "by-hand.json").write_text(
        json.dumps({"roc_auc": 0.7, "n": 12}, indent=2)
    )
    (tmp_path / "metrics" / "_SUCCESS").touch()
    [record] = results.read_metrics().collect()
    assert (record.roc_auc, record.n, record.brier) == (0.7, 12, None)


def test_personal_name_columns_are_excluded(spark, odd):
    tables = Tables(spark, odd)
    assert not set(PERSONAL_NAMES) & {*tables.students.columns, *tables.updates.columns}


def test_reading_result_requires_completed_write_and_stage_for_current_load(
    spark, tmp_path
):
    results = Results(spark, str(tmp_path), "load-1")
    df = local_table(spark, [], RISK_SCORES.spec.ddl)
    with pytest.raises(OSError), results.stage("train") as staged:
        staged.write(RISK_SCORES.name, df)
        raise OSError("disk full")
    with pytest.raises(MissingInputError, match="run that finished.*'train' stage"):
        results.read_if_present(RISK_SCORES)

    with results.stage("train") as staged:
        staged.write(RISK_SCORES.name, df)
    assert results.has(RISK_SCORES) and not results.has(FAIRNESS_AUDIT)
    with pytest.raises(MissingInputError, match="current load.*'train' stage"):
        Results(spark, str(tmp_path), "load-2").read_if_present(RISK_SCORES)

    (in_force(tmp_path / RISK_SCORES.name) / "_SUCCESS").unlink()
    with pytest.raises(MissingInputError, match="writing finished.*'train' stage"):
        results.read_if_present(RISK_SCORES)


def test_marker_file_is_readable_after_crash_during_replacement(spark, tmp_path):
    marker_path = tmp_path / "state"
    files.write_note(spark, str(marker_path), "first")
    marker_path.rename(tmp_path / "state.next")
    assert files.read_marker(spark, str(marker_path)) == "first"
    files.write_note(spark, str(marker_path), "second")
    assert files.read_marker(spark, str(marker_path)) == "second"


def test_few_rows_with_large_strings_are_not_broadcastable(spark, monkeypatch):
    monkeypatch.setattr(sizing, "estimated_bytes", lambda _: 2**40)
    df = spark.range(100).select(col("id").cast("string").alias("word"))
    assert sizing.is_broadcastable(df) and not sizing.is_broadcastable(
        df.select(repeat("word", 100_000).alias("word"))
    )


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(YearTwoError, match="at most 3"):
        collect_bounded(spark.range(4), 3, "ids")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf: dict[str, str]):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_dirs = []
    with pytest.raises(YearTwoError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))
    assert (
        [
            get_shared_folder(
                mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
            )
        ]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )
