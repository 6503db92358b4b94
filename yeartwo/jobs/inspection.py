"""Pre-load validation of a delivery. A load fails on the first malformed record; this job reports all of them."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from yeartwo.jobs.load import DELIVERED, delivered_paths, extract_inputs, write_delivery
from yeartwo.operators.joins import union_all
from yeartwo.session import checkpoint, new_run_folder, run_concurrently
from yeartwo.sources import files
from yeartwo.sources.csv_files import parse_csv
from yeartwo.sources.literals import local_table
from yeartwo.sources.results import Results

DELIVERY_FAULTS = "delivery_faults"

_TOTALS = {
    "n_records": "count(*)",
    "n_lines": "coalesce(sum(n_lines), 0)",
    "multi_line_records": "count_if(n_lines > 1)",
    "faults": "count(fault)",
}


def inspect(spark: SparkSession, delivery_folder: str, output: str) -> DataFrame:
    """Write each malformed record's input name, file, line and parse error so that the sender can fix it.

    Returns one row per input with its counts of records, lines, multiline records and parse errors.
    """

    def inspect_input(name: str, path: str) -> tuple[DataFrame, tuple]:
        observation = Observation()
        parsed_df = parse_csv(spark, path, DELIVERED[name]).drop("row")
        parsed_df = parsed_df.observe(
            observation,
            *[F.expr(expr).alias(column) for column, expr in _TOTALS.items()],
        )
        errors_df = parsed_df.dropna(subset="fault").select(
            lit(name).alias("input_name"), "file", "line", "fault"
        )
        return checkpoint(errors_df), (
            name,
            *[observation.get[column] for column in _TOTALS],
        )

    tasks = [
        partial(inspect_input, *entry)
        for entry in delivered_paths(spark, delivery_folder).items()
    ]
    error_dfs, summary = zip(*run_concurrently(spark, tasks), strict=True)
    Results(spark, output).write(
        DELIVERY_FAULTS, union_all(error_dfs).orderBy("file", "line")
    )
    return local_table(
        spark,
        summary,
        ", ".join(["input_name string", *[f"{column} bigint" for column in _TOTALS]]),
    )


def inspect_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Write the extracts in ``folder`` as a CSV delivery, then count each input's records, lines and parse errors."""
    run_folder = new_run_folder(spark, "inspection")
    write_delivery(
        spark, extract_inputs(spark, folder), files.join(run_folder, "delivery")
    )
    return inspect(spark, files.join(run_folder, "delivery"), run_folder)
