"""Append survey responses to a loaded warehouse. ID lookups use the key index, never the fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from yeartwo.session import cached, checkpoint, new_run_folder
from yeartwo.sources.key_index import flag_existing_keys
from yeartwo.sources.schemas import FACT_COURSE_EVALUATION, MOBILE_EVALUATIONS
from yeartwo.sources.tables import Tables
from yeartwo.sources.warehouse import Warehouse, write_table


def filter_new_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Return the responses whose IDs are not yet in the warehouse."""
    return (
        flag_existing_keys(responses, "evaluation_id", warehouse.evaluation_ids())
        .filter("NOT is_stored")
        .drop("is_stored")
    )


def add_responses(warehouse: Warehouse, responses: DataFrame, source: str) -> None:
    """Deduplicate responses by ID and append the new ones. Retries with the same ``source`` are idempotent."""
    with cached(responses.dropDuplicates(["evaluation_id"])) as deduplicated_df:
        warehouse.arrived_evaluations().append(
            filter_new_responses(warehouse, deduplicated_df), source
        )


def id_conflicts(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Return each null, duplicate or already stored ID, with its response count (``n_rows``) and ``is_stored`` flag.

    ``add_responses`` would treat these rows as duplicates. A source with its own ID sequence would
    lose responses that way, so its IDs must be remapped first.
    """
    id_counts_df = checkpoint(
        responses.groupBy("evaluation_id").agg(count("*").alias("n_rows"))
    )
    flagged_df = flag_existing_keys(
        id_counts_df, "evaluation_id", warehouse.evaluation_ids()
    )
    return flagged_df.filter("is_stored OR n_rows > 1 OR evaluation_id IS NULL")


def check_added_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder's course evaluations into a new warehouse and return its mobile responses' ID conflicts."""
    tables = Tables(spark, folder)
    warehouse = Warehouse(spark, new_run_folder(spark, "added-keys"))
    write_table(tables.evaluations, warehouse.folder, FACT_COURSE_EVALUATION)
    return id_conflicts(warehouse, tables.read(MOBILE_EVALUATIONS))
