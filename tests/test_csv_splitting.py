"""CSV parsing returns the same rows and errors at every split size. The edge-case files are synthetic."""

import csv
import gzip
import io
import random
import re

import pytest

from tests.support import executed_plan, sorted_rows
from yeartwo.errors import ColumnError
from yeartwo.sources.csv_files import parse_csv, read_csv, extract_read_errors
from yeartwo.sources.schemas import TableSpec

NOTES = TableSpec("notes", {"id": "int", "head": "string", "tail": "string"})
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Pairs of raw CSV text and the expected row or parse error.
EDGE_CASE_RECORDS = [
    ('\ufeffid,"head",tail\r\n', None),
    ("1,plain,text\n", (1, "plain", "text")),
    ("\n\r\n   \n \t\r\n", None),
    ('2,5" disk,"quoted\n\n   \nbreaks"\r\n', (2, '5" disk', "quoted\n\n   \nbreaks")),
    (
        '3,"""\r\n""","\n4,like a,record\nid,head,tail\n"\n',
        (3, '"\r\n"', "\n4,like a,record\nid,head,tail\n"),
    ),
    ('5,"closed"early,x\n', "a quote is misplaced"),
    ("6,short\n", "3 fields are expected"),
    ('7,"a\nb",c,d\n', "3 fields are expected"),
    ("eight,a,b\n", "a value is not of its column's type"),
    ("9.5,a,b\n", "id holds 9.5"),
    ('10,"' + "long\n" * 19 + '",b\n', "it is too long, or a quote is never closed"),
    ('11,"' + "fits\n" * 18 + '",just\n', (11, "fits\n" * 18, "just")),
    ("12.0,\ufeff\uffff\r #,\n", (12, "\ufeff\uffff\r #", None)),
    ('13,a,"never\nclosed', "a quote is misplaced"),
]


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"),
    [(7, 100), (41, 2), (150, 100), (10**8, 3), (10**8, 100)],
)
def test_rows_errors_and_line_numbers_are_split_independent(
    spark, configure, tmp_path, split_bytes, batch_rows
):
    configure(
        {
            MAX_PARTITION_BYTES_KEY: str(split_bytes),
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        }
    )
    (tmp_path / "a.csv").write_bytes(
        "".join(text for text, _ in EDGE_CASE_RECORDS).encode()
    )
    expected, line = [], 1
    for text, outcome in EDGE_CASE_RECORDS:
        expected += [(line, outcome)] if outcome else []
        line += text.count("\n")
    records = parse_csv(spark, str(tmp_path), NOTES, max_record_bytes=100).collect()
    assert (
        sorted((record.line, record.fault or tuple(record.row)) for record in records)
        == expected
    )


@pytest.mark.parametrize("split_bytes", [997, 10**8])
def test_random_files_match_sequential_csv_reader(
    spark, configure, tmp_path, split_bytes
):
    configure({MAX_PARTITION_BYTES_KEY: str(split_bytes)})
    rng = random.Random(1)
    expected = []
    line_offset = 0
    for name, line_end, codec in [
        ("a.csv", "\n", bytes),
        ("b.csv.gz", "\n", gzip.compress),
        ("c.csv", "\r\n", bytes),
    ]:
        texts = [
            [
                "".join(rng.choices(['"', ",", "\n", "\r\n", "é", " "], k=8))
                for _ in "ab"
            ]
            for _ in range(400)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows(
            [NOTES.columns, *[(n, *t) for n, t in enumerate(texts)]]
        )
        (tmp_path / name).write_bytes(codec(buffer.getvalue().encode()))

        reader = csv.reader(io.StringIO(buffer.getvalue()))
        line = 1
        for row in reader:
            expected += (
                [(int(row[0]), *row[1:], line_offset + line)] if line > 1 else []
            )
            line = reader.line_num + 1
        line_offset += reader.line_num
    assert sorted_rows(
        read_csv(spark, str(tmp_path), NOTES, position="position")
    ) == sorted(expected)


@pytest.mark.parametrize("split_bytes", [50, 10**8])
def test_malformed_record_raises_same_error_on_count_and_filter(
    spark, configure, tmp_path, split_bytes
):
    configure({MAX_PARTITION_BYTES_KEY: str(split_bytes)})
    (tmp_path / "a.csv").write_text(
        "id,head,tail\n" + '1,"a\nb",c\n' * 20 + '2,"a\nb"\n'
    )
    df = read_csv(spark, str(tmp_path), NOTES)
    for action in (df.count, df.filter("id = 1").collect):
        with pytest.raises(Exception, match="FAILED_READ_FILE") as exc_info:
            action()
        [error] = extract_read_errors(exc_info.value)
        assert (
            error
            == f"[FAILED_READ_FILE] file:{tmp_path}/a.csv, line 42: 3 fields are expected"
        )


def test_rows_are_correct_when_split_size_changes_before_execution(
    spark, configure, tmp_path
):
    (tmp_path / "a.csv").write_text("id,head,tail\n" + '1,"a\n2,b\n",c\n' * 50)
    configure({MAX_PARTITION_BYTES_KEY: "100"})
    df = read_csv(spark, str(tmp_path), NOTES)
    configure({MAX_PARTITION_BYTES_KEY: "77"})
    assert sorted_rows(df) == [(1, "a\n2,b\n", "c")] * 50


@pytest.mark.parametrize(
    "first", ['0,"a b",c\n', '0,"a\nb",c\n'], ids=["one_line", "two_lines"]
)
def test_records_within_split_boundaries_are_parsed_once_without_shuffle(
    spark, configure, tmp_path, first
):
    configure({MAX_PARTITION_BYTES_KEY: "100"})
    (tmp_path / "a.csv").write_text("id,head,tail\n" + first + '1,"a,b",c\n' * 50)
    plan = executed_plan(read_csv(spark, str(tmp_path), NOTES).filter("id = 1"))
    assert not re.search(r"\bExchange", plan) and plan.count("from_csv(") == 1
    assert ("MapInArrow" in plan) == (first.count("\n") > 1)


@pytest.mark.parametrize("split_bytes", [1999, 10**8])
def test_multiline_record_does_not_affect_parsing_of_other_records(
    spark, configure, tmp_path, split_bytes
):
    configure({MAX_PARTITION_BYTES_KEY: str(split_bytes)})
    rng = random.Random(2)
    fields = [
        "1",
        "",
        " ",
        '"a,b"',
        '""',
        '"""x"""',
        '5" disk',
        '"a"b',
        "é\r",
        "long" * 30,
    ]
    for name, n_lines in [("b [1] 50%.csv", 1200), ("a.csv", 40)]:
        lines = [
            ",".join(rng.choices(fields, k=rng.choice([1, 3, 3, 3])))
            for _ in range(n_lines)
        ]
        (tmp_path / name).write_bytes(
            "\n".join(["\ufeffid,head,tail", *lines, ""]).encode() + b"2,\xff\xc3,z\n"
        )
    (tmp_path / "0 empty.csv").touch()

    def parse_records() -> list:
        return (
            parse_csv(spark, str(tmp_path), NOTES, max_record_bytes=100)
            .orderBy("position")
            .collect()
        )

    baseline = parse_records()
    with open(tmp_path / "b [1] 50%.csv", "a") as last_file:
        last_file.write('3,"a late\nbreak",z\n')
    *existing, appended = parse_records()
    assert existing == baseline and len({record.fault for record in baseline}) == 5
    assert (appended.line, appended.position, tuple(appended.row)) == (
        1203,
        1245,
        (3, "a late\nbreak", "z"),
    )


def test_rejects_duplicate_header_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,head,tail,id\n")
    with pytest.raises(ColumnError, match="repeats the columns: id"):
        read_csv(spark, str(tmp_path), NOTES)


@pytest.mark.parametrize(
    ("name", "pack"), [("a b%20é#+.csv", bytes), ("a.csv.gz", gzip.compress)]
)
@pytest.mark.parametrize("scheme", ["", "file://"])
def test_header_detection_handles_uris_and_special_characters(
    spark, configure, tmp_path, name, pack, scheme
):
    configure({MAX_PARTITION_BYTES_KEY: "20"})
    (folder := tmp_path / "dean's 100% delivery").mkdir()
    (folder / name).write_bytes(pack(b"id,head,tail\n" + b"1,a,b\n" * 9))
    for path in (folder, folder / name):
        assert (
            sorted_rows(read_csv(spark, f"{scheme}{path}", NOTES))
            == [(1, "a", "b")] * 9
        )
