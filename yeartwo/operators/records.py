"""Parse raw CSV lines against a table schema and report a rejection reason for each invalid line.

``from_csv`` is too permissive for this: it repairs stray quotes and accepts ``1e3`` or ``NaN`` as
numbers, yet rejects ``15.0`` as an integer.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    regexp_extract_all,
    replace,
    substring_index,
    when,
)

from yeartwo.sources.schemas import TableSpec

OK = "ok"

# Possessive quantifiers avoid a regex stack overflow on long fields.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED = r'[^,"]*+'
_INTEGER = r"(?:-?[0-9]++(?:\.0++)?)?"
_NUMBER_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"(?:-?[0-9]++(?:\.[0-9]++)?)?",
}
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED}|{_UNQUOTED})"?+,'


def _line_pattern(dtypes: Iterable[str]) -> str:
    """Build a regex for a CSV line in which each field is either fully quoted or contains no quotes."""
    fields = [
        f'(?:"{_NUMBER_PATTERNS.get(dtype, _QUOTED)}"|{_NUMBER_PATTERNS.get(dtype, _UNQUOTED)})'
        for dtype in dtypes
    ]
    return rf"\A{','.join(fields)}\z"


def _cast_field(raw_value: Column, dtype: str) -> Column:
    if dtype == "string":
        return when(raw_value != "", replace(raw_value, lit('""'), lit('"')))
    return (
        raw_value if dtype == "double" else substring_index(raw_value, ".", 1)
    ).try_cast(dtype)


def parse_lines(lines: DataFrame, line_col: str, spec: TableSpec) -> DataFrame:
    """Add ``status`` and the table's typed columns, which are null unless the status is ``ok``.

    In order of precedence, the status is ``bad_shape``, ``bad_number``, ``missing_value`` or
    ``ok``. Whitespace is not trimmed, and an empty field is null whether or not it is quoted.
    """
    is_well_formed = col(line_col).rlike(_line_pattern(["string"] * len(spec.types)))
    has_valid_types = col(line_col).rlike(_line_pattern(spec.types.values()))
    fields = when(
        has_valid_types,
        regexp_extract_all(concat(line_col, lit(",")), lit(_FIELD_CONTENT), 1),
    )
    typed_cols = {
        name: _cast_field(get("_fields", index), spec.types[name])
        for index, name in enumerate(spec.types)
    }
    overflow_sql = " OR ".join(
        f"{name} IS NULL AND _fields[{index}] != ''"
        for index, name in enumerate(spec.types)
    )
    missing_value_sql = (
        " OR ".join(f"{name} IS NULL" for name in spec.not_null) or "false"
    )
    status = (
        when(col("_fields").isNull() & ~is_well_formed, "bad_shape")
        .when(col("_fields").isNull() | expr(overflow_sql), "bad_number")
        .when(expr(missing_value_sql), "missing_value")
        .otherwise(OK)
    )
    return (
        lines.withColumn("_fields", fields)
        .withColumns(typed_cols)
        .withColumn("status", status)
        .select(
            *lines.columns,
            "status",
            *[when(col("status") == OK, col(name)).alias(name) for name in spec.types],
        )
    )
