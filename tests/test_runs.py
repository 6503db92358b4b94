"""Stage reruns replace results atomically and can be compared and rolled back."""

from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    column,
    run_duckdb_query,
    read_result,
    sorted_rows,
)
from yeartwo.cli import main
from yeartwo.errors import MissingInputError
from yeartwo.jobs.history import changes_since_last_run, risk_changes, list_stage_runs
from yeartwo.jobs.history_sql import RISK_CHANGES
from yeartwo.session import run_concurrently
from yeartwo.sources.literals import local_table
from yeartwo.sources.results import (
    FAIRNESS_AUDIT,
    FEATURE_IMPORTANCE,
    RISK_SCORES,
    Results,
)

SCORES_SCHEMA = "student_id string, risk_score double, risk_band string"


def importance(spark, feature: str):
    return local_table(spark, [(feature, 1.0, 1)], FEATURE_IMPORTANCE.spec.ddl)


def train(results: Results, tag: str, scores: list[tuple] | None = None) -> None:
    with results.stage("train") as staged:
        staged.write(
            RISK_SCORES.name,
            local_table(results.spark, scores or [(tag, 0.1, "Low")], SCORES_SCHEMA),
        )
        staged.write(FEATURE_IMPORTANCE.name, importance(results.spark, tag))


def read_run_tags(results: Results) -> list[str]:
    return column(results.read(RISK_SCORES), "student_id") + column(
        results.read(FEATURE_IMPORTANCE), "feature"
    )


@pytest.fixture
def results(spark, tmp_path) -> Results:
    store = Results(spark, str(tmp_path), "load-1")
    train(store, "first")
    return store


def test_in_progress_or_failed_rerun_is_not_visible_to_readers(spark, results):
    with pytest.raises(Exception, match="executor lost"), results.stage(
        "train"
    ) as staged:
        staged.write(FEATURE_IMPORTANCE.name, importance(spark, "second"))
        assert (
            column(staged.read(FEATURE_IMPORTANCE), "feature") == ["second"]
            and read_run_tags(results) == ["first"] * 2
        )
        staged.write(
            RISK_SCORES.name,
            spark.range(1).selectExpr(
                "string(raise_error('executor lost')) AS student_id"
            ),
        )
    assert read_run_tags(Results(spark, results.folder)) == ["first"] * 2


def test_rerun_preserves_snapshot_isolation_and_existing_files(results, tmp_path):
    snapshot = results.snapshot()
    lazy_scores_df = results.read(RISK_SCORES)
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("part-*")}
    train(results, "second")
    assert (
        read_run_tags(results) == ["second"] * 2
        and read_run_tags(snapshot) == ["first"] * 2
    )
    assert column(lazy_scores_df, "student_id") == ["first"]
    assert original_files and all(
        path.read_bytes() == content for path, content in original_files.items()
    )


def test_concurrent_writes_update_current_run_and_preserve_load_id(spark, results):
    writer = Results(spark, results.folder)
    tables = {
        FEATURE_IMPORTANCE.name: importance(spark, "amended"),
        FAIRNESS_AUDIT.name: local_table(spark, [], FAIRNESS_AUDIT.spec.ddl),
    }
    run_concurrently(
        spark, [partial(writer.write, name, df) for name, df in tables.items()]
    )
    assert read_run_tags(results) == ["first", "amended"] and results.has(
        FAIRNESS_AUDIT
    )
    with pytest.raises(MissingInputError, match="current load"):
        Results(spark, results.folder, "load-2").read(FEATURE_IMPORTANCE)


def test_failed_export_keeps_previous_export_active(spark, tmp_path):
    exports = Results(spark, str(tmp_path))
    exports.write("view", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        exports.write(
            "view",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id"),
        )
    assert sorted(read_result(tmp_path / "view").id) == [0, 1, 2]
    exports.write("view", spark.range(1))
    assert list(read_result(tmp_path / "view").id) == [0]


def test_lists_runs_and_rolls_back_one_at_a_time(spark, results, capsys):
    for tag in ("second", "third"):
        train(results, tag)
    runs = (
        list_stage_runs(spark, results.folder)
        .filter("result = 'feature_importance'")
        .collect()
    )
    assert [(read_result(run.path).feature[0], run.in_force) for run in runs] == [
        ("third", True),
        ("second", False),
        ("first", False),
    ]
    assert main(["runs", results.folder]) == main(["changes", results.folder]) == 0
    assert runs[0].run_id in capsys.readouterr().out
    for tag in ("second", "first"):
        assert (
            main(["roll-back", results.folder, "train"]) == 0
            and read_run_tags(results) == [tag] * 2
        )
    assert main(["roll-back", results.folder, "train"]) == 1
    assert "an earlier run of the 'train' stage" in capsys.readouterr().err


def test_rollback_rejects_run_with_expired_result(results, tmp_path):
    old_result_path = Path(results.path(FEATURE_IMPORTANCE.name))
    train(results, "second")
    old_result_path.rename(tmp_path / "archived")
    with pytest.raises(
        MissingInputError, match="feature_importance.*cannot be put back"
    ):
        results.roll_back("train")
    assert read_run_tags(results) == ["second"] * 2


def test_changes_between_loads_match_hand_computed_values(spark, tmp_path):
    before = [
        ("a", 0.1, "Low"),
        ("b", 0.7, "High"),
        ("c", 0.5, "Elevated"),
        ("d", 0.9, "High"),
        ("e", 0.1, "Low"),
    ]
    after = [
        ("a", 0.45, "Elevated"),
        ("b", 0.5, "Elevated"),
        ("c", 0.4, "Moderate"),
        ("e", 0.2, "Low"),
    ]
    train(Results(spark, str(tmp_path), "load-1"), "first", before)
    train(
        Results(spark, str(tmp_path), "load-2"), "second", [*after, ("f", 0.8, "High")]
    )
    changes = changes_since_last_run(spark, str(tmp_path)).select(
        "student_id", "score_change", "movement", "worklist"
    )
    assert sorted_rows(changes) == [
        ("a", 0.35, "up", "joins"),
        ("b", -0.2, "down", "stays"),
        ("c", -0.1, "down", "leaves"),
        ("d", None, "gone", "leaves"),
        ("e", 0.1, "same", None),
        ("f", None, "new", "joins"),
    ]


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_risk_changes_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        risk_changes(spark, folder), run_duckdb_query(folder, RISK_CHANGES)
    )
