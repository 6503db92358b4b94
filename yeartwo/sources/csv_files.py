"""Read and write CSV without altering free text or inferring the schema.

The same parsing rules apply to every file, regardless of its size or how it is split across tasks:

- Records end in LF or CRLF. A quoted field may contain commas, doubled quotes and line breaks, which are preserved.
- A quote inside an unquoted field is a literal character. Text after a closing quote is a parse error.
- The first line is the header. Empty lines are skipped, as are whitespace-only lines in multi-column files.
- An empty field is null.
"""

import csv
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    from_csv,
    inline_outer,
    left,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    struct,
    translate,
    when,
)

from yeartwo.errors import ColumnError
from yeartwo.sources import files
from yeartwo.sources.csv_records import FIELD, MAX_RECORD_BYTES, read_records
from yeartwo.sources.schemas import TableSpec

# RFC 4180. Spark's defaults would escape with backslashes, trim surrounding whitespace, drop NUL
# characters inside quotes and truncate timestamps to milliseconds.
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_GZIP = {"compression": "gzip", "zlib.compress.level": "FOUR"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_READ_ERROR_PATTERN = re.compile(r"\[FAILED_READ_FILE.*?(?= SQLSTATE|$)", re.MULTILINE)

# Spark's parser treats U+FFFF as a line ending, so it is escaped as a two-character sequence during parsing.
_NONCHARACTER_ESCAPES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1"}


def write_csv(df: DataFrame, folder: str, compressed: bool = False) -> None:
    """Write one CSV file per task, each with a header, to a new or empty folder. ``compressed`` enables gzip."""
    writer = files.create_output_writer(df, folder).options(
        **_DIALECT, **(_GZIP if compressed else {})
    )
    writer.csv(folder, header=True, lineSep="\n", timestampFormat=_TIMESTAMP_FORMAT)


def read_csv(
    spark: SparkSession, path: str, spec: TableSpec, position: str | None = None
) -> DataFrame:
    """Read a CSV file or folder, matching its columns to ``spec`` by name.

    Returns the columns present in both the file and ``spec``. If given, ``position`` names an extra column holding
    each record's line number across all files. A missing required column raises immediately. Any parse error
    from ``parse_csv`` fails every scan, reporting the file and line.
    """
    message = format_string(
        "[FAILED_READ_FILE] %s, line %d: %s", "file", "line", "fault"
    )
    # A generator runs for every record even if all columns are pruned, and filters are not pushed down past it.
    validated = when(col("fault").isNull(), array("row")).otherwise(
        raise_error(message)
    )
    position_cols = [col("position").alias(position)] if position else []
    return parse_csv(spark, path, spec).select(inline_outer(validated), *position_cols)


def parse_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Parse each record into a typed ``row``, reporting any parse error in ``fault``.

    The result also includes ``file``, ``line``, ``position`` and ``n_lines``. A header that differs from that of
    the first file in name order is also an error. Error messages never include text values, because records
    contain personal names.
    """
    first_line, records = read_records(spark, path, max_record_bytes)
    if first_line is None:
        raise ColumnError(f"{path} has no header for {spec.name}.")
    header = _Header(next(csv.reader([first_line.replace("\r", "")])), spec)
    header.check(path)

    text = col("record")
    without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    is_skipped = when(col("line") == 1, header.matches(text)).otherwise(
        header.is_blank(text)
    )
    data_records = records.filter(text.isNull() | ~is_skipped).withColumn(
        "record", without_cr
    )
    return data_records.withColumn("fields", header.fields(text)).select(
        *["file", "line", "position"],
        (octet_length(text) - octet_length(replace(text, lit("\n"))) + 1).alias(
            "n_lines"
        ),
        header.fault(text, col("line"), col("fields")).alias("fault"),
        header.row(col("fields")).alias("row"),
    )


@dataclass(frozen=True)
class _Header:
    """A file's column names, and the expressions that parse and validate its records against a table spec."""

    names: list[str]
    spec: TableSpec

    @property
    def _declared(self) -> dict[str, str]:
        """Map each spec column present in the file to its parser field name."""
        return {
            name: f"field_{self.names.index(name)}"
            for name in self.spec.columns
            if name in self.names
        }

    def check(self, path: str) -> None:
        missing = [
            name
            for name in self.spec.columns
            if name not in self.names and name not in self.spec.optional
        ]
        if missing:
            raise ColumnError(
                f"The header of {path} lacks the columns: {', '.join(missing)}."
            )
        duplicates = [name for name in self.spec.columns if self.names.count(name) > 1]
        if duplicates:
            raise ColumnError(
                f"The header of {path} repeats the columns: {', '.join(duplicates)}."
            )

    def matches(self, record: Column) -> Column:
        return translate(record, '"\r', "") == ",".join(self.names).replace('"', "")

    def is_blank(self, record: Column) -> Column:
        return ltrim(record, lit(" \t\r" if len(self.names) > 1 else "\r")) == ""

    def fields(self, record: Column) -> Column:
        """Parse a record, reading integers as doubles because many tools write ``15.0`` in columns with nulls."""
        dtypes = [self.spec.types.get(name, "string") for name in self.names]
        schema = [
            f"field_{i} {'double' if dtype == 'int' else dtype}"
            for i, dtype in enumerate(dtypes)
        ]
        for character, escaped in _NONCHARACTER_ESCAPES.items():
            record = replace(record, lit(character), lit(escaped))
        # Prepend an empty field so that the parser does not strip a leading byte-order mark.
        options = _DIALECT | {
            "multiLine": True,
            "columnNameOfCorruptRecord": "rejected",
        }
        return from_csv(
            concat(lit(","), record),
            ", ".join(["lead string", *schema, "rejected string"]),
            options,
        )

    def row(self, fields: Column) -> Column:
        def convert_field(name: str, field: Column) -> Column:
            if self.spec.types[name] != "string":
                return field.try_cast(self.spec.types[name])
            for character, escaped in reversed(_NONCHARACTER_ESCAPES.items()):
                field = replace(field, lit(escaped), lit(character))
            return field

        return struct(
            *[
                convert_field(name, fields[field]).alias(name)
                for name, field in self._declared.items()
            ]
        )

    def fault(self, record: Column, line: Column, fields: Column) -> Column:
        """Return the parse error, or null. The parser checks field count and types, but quoting is checked here."""
        is_misquoted = record.contains('"') & ~record.rlike(
            rf"\A{FIELD}(?:,{FIELD})*+\z"
        )
        has_all_fields = record.rlike(
            rf"\A{FIELD}(?:,{FIELD}){{{len(self.names) - 1}}}+\z"
        )
        error = (
            when(record.isNull(), "it is too long, or a quote is never closed")
            .when(line == 1, "the header differs from the first file's")
            .when(is_misquoted, "a quote is misplaced")
            .when(
                fields["rejected"].isNotNull() & has_all_fields,
                "a value is not of its column's type",
            )
            .when(
                fields["rejected"].isNotNull(), f"{len(self.names)} fields are expected"
            )
        )
        for name, field in self._declared.items():
            if self.spec.types[name] == "int":
                is_integer = fields[field].eqNullSafe(fields[field].try_cast("int"))
                error = error.when(
                    ~is_integer,
                    concat(lit(f"{name} holds "), fields[field].cast("string")),
                )
        return error


def extract_read_errors(error: Exception) -> list[str]:
    """Return the distinct file and record read errors in a Spark exception, or an empty list for other failures."""
    return list(dict.fromkeys(_READ_ERROR_PATTERN.findall(str(error))))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as unparsed lines, with columns ``line_id``, ``file_name`` and ``raw_line``."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        "_metadata.file_name",
        col("value").alias("raw_line"),
    )
