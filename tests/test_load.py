"""Tests for the load stage. The personal data and malformed deliveries are synthetic."""

from pathlib import Path

import pytest

from tests.odd_rows import FIRST_NAME
from tests.support import column, folder_contains_text, read_result, sorted_rows
from yeartwo.jobs.inspection import inspect
from yeartwo.sources.schemas import STUDENTS, TERM_ENROLLMENT
from yeartwo.sources.warehouse import Warehouse, write_table

FILES = {
    "students": [
        ",".join(STUDENTS.columns),
        f'S1,{FIRST_NAME},"Doe, Jr.",2022,F,A,Yes,No,NaN,1200.0,BIO,100.0,0.0,5000.0,12',
        f"S2,{FIRST_NAME},Roe,2023,M,B,No,No,3.5,,BIO,100.0,0.0,5000.0,12",
    ],
    "programs": ["college,program_code,program_name", "Science,BIO,Biology"],
    "term_enrollment": [
        ",".join(TERM_ENROLLMENT.columns),
        *["S1,2022,Fall,1,3.0,15,15,5,1,0"] * 2,
    ],
    "retention": [
        "student_id,cohort_year,retention_probability_true,returned_year_2",
        "S1,2022,0.8,1",
        "S9,2021,,0",
    ],
    "course_evaluations": [
        "student_id,term_year,term_season,course_code,rating,comment",
        *["S1,2022,Fall,C,5,ok"] * 2,
    ],
}


def write_delivery(folder: Path, **overrides: list[str] | None) -> str:
    folder.mkdir()
    for name, lines in (FILES | overrides).items():
        if lines is not None:
            (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


def read_warehouse_files(warehouse: Warehouse) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in Path(warehouse.folder).rglob("*")
        if path.is_file()
    }


def test_inspect_reports_all_malformed_records_without_leaking_names(spark, tmp_path):
    students = [
        *FILES["students"],
        f"S3,{FIRST_NAME}",
        f'S4,"{FIRST_NAME}\nB",Roe,x' + "," * 11,
        f'S5,"{FIRST_NAME}',
    ]
    summary_df = inspect(
        spark,
        write_delivery(tmp_path / "spoiled", students=students),
        str(tmp_path / "output"),
    )
    assert [row for row in sorted_rows(summary_df) if row[-1]] == [
        ("students", 5, 6, 1, 3)
    ]
    errors = read_result(tmp_path / "output" / "delivery_faults").sort_values("line")
    assert list(errors.line) == [4, 5, 7] and not folder_contains_text(
        tmp_path / "output", FIRST_NAME
    )
