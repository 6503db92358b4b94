"""Column expressions for small arrays."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, array_position, inline, lit, struct


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the largest element."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per record. Fields may be columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))
