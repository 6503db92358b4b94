"""Data exchange outside the full load: ingest raw term files and export evaluations as CSV."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yeartwo.functions.calendar import term_key
from yeartwo.operators.records import OK, parse_lines
from yeartwo.operators.sizing import repartition_if_small
from yeartwo.session import cached, new_run_folder, run_concurrently
from yeartwo.sources.csv_files import read_csv
from yeartwo.sources.results import Results
from yeartwo.sources.schemas import (
    COURSE_EVALUATIONS,
    ENROLLMENT_LINES,
    FACT_TERM_ENROLLMENT,
    TERM_ENROLLMENT,
    TableSpec,
)
from yeartwo.sources.tables import Tables
from yeartwo.sources.warehouse import read_table, write_table

TERM_RECORDS = TableSpec(
    "term_records", {"line_id": "bigint", **FACT_TERM_ENROLLMENT.types}
)
BROKEN_LINES = replace(
    ENROLLMENT_LINES,
    name="broken_lines",
    types={**ENROLLMENT_LINES.types, "status": "string"},
)


def split_valid_and_invalid_lines(lines_df: DataFrame, output: str) -> DataFrame:
    """Write valid lines as typed records, and quarantine invalid lines with their file, raw text and error status.

    Blank lines and headers are skipped. Returns the ``status`` and typed values of all remaining lines.
    """
    spark = lines_df.sparkSession
    raw_line = col("raw_line")
    records_df = lines_df.filter(
        (raw_line != "") & ~raw_line.startswith(f"{TERM_ENROLLMENT.columns[0]},")
    )
    with cached(
        parse_lines(records_df, "raw_line", TERM_ENROLLMENT).withColumn(
            "term_key", term_key()
        )
    ) as parsed_df:
        run_concurrently(
            spark,
            [
                lambda: write_table(
                    parsed_df.filter(col("status") == OK), output, TERM_RECORDS
                ),
                lambda: write_table(
                    parsed_df.filter(col("status") != OK), output, BROKEN_LINES
                ),
            ],
        )
    valid_df = read_table(spark, output, TERM_RECORDS).withColumn("status", lit(OK))
    return valid_df.unionByName(
        read_table(spark, output, BROKEN_LINES), allowMissingColumns=True
    ).select("line_id", "status", *FACT_TERM_ENROLLMENT.columns)


def export_evaluations_csv(evaluations_df: DataFrame, output: str) -> DataFrame:
    """Write evaluations as CSV, overwriting any previous export, and read them back as a consumer would."""
    spark = evaluations_df.sparkSession
    path = Results(spark, output).write(
        COURSE_EVALUATIONS.name, COURSE_EVALUATIONS.conform(evaluations_df)
    )
    return read_csv(spark, path, COURSE_EVALUATIONS)


def parse_enrollment_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw term enrollment lines in ``folder`` and classify each as valid or invalid."""
    return split_valid_and_invalid_lines(
        repartition_if_small(Tables(spark, folder).lines),
        new_run_folder(spark, "term-lines"),
    )


def evaluation_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the evaluations in ``folder`` through CSV, preserving text and microsecond timestamps exactly."""
    return export_evaluations_csv(
        repartition_if_small(Tables(spark, folder).evaluations),
        new_run_folder(spark, "hand-over"),
    )
