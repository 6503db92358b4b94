"""Facet filters for reports, and the values available for each facet."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, when


def facet_filter(df: DataFrame, filters: Mapping[str, Sequence]) -> DataFrame:
    """Keep rows that match an allowed value for every column in ``filters``. An empty list means no filter."""
    for column, values in filters.items():
        if values:
            df = df.filter(col(column).isin(list(values)))
    return df


def filter_latest(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` equals its global maximum."""
    return df.filter(col(column) == df.select(F.max(column)).scalar())


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each categorical column's distinct non-null values as strings, in one scan.

    Values are ranked in the sort order of the column's original type.
    """
    facet = coalesce(*[when(col(column).isNotNull(), column) for column in columns])
    return (
        df.groupingSets([[column] for column in columns], *columns)
        .agg(facet.alias("facet"))
        .filter(col("facet").isNotNull())
        .select(
            "facet",
            coalesce(*[col(column).cast("string") for column in columns]).alias(
                "facet_value"
            ),
            row_number()
            .over(Window.partitionBy("facet").orderBy(*columns))
            .alias("row_rank"),
        )
    )


def unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot into ``attribute`` and ``group_value``, with one row per input row and non-null attribute.

    Grouping the result aggregates a measure by every attribute in one scan and one shuffle.
    """
    string_cols = [
        col(attribute).cast("string").alias(attribute) for attribute in attributes
    ]
    return (
        df.select(*id_cols, *string_cols)
        .unpivot(list(id_cols), list(attributes), "attribute", "group_value")
        .filter(col("group_value").isNotNull())
    )
