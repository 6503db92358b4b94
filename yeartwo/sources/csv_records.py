"""Split CSV files into records in parallel, even when quoted fields contain line breaks.

Spark splits text files at line endings, but a task cannot tell whether its split starts inside quotes. Therefore:

1. Each split is scanned for both starting quote states, producing a summary of its end state and boundary lines.
2. A prefix scan over the summaries, one narrow row per split, resolves each split's starting state and line number.
3. Each task then assembles its own lines into records. The few records that span a split boundary are rebuilt
   from the summaries, so no other text is shuffled.

In well-formed files the quote state is the parity of the quotes seen so far. A quote opens a quoted field only at
the start of the field, so one inside unquoted text, as in ``5" disk``, is a literal character.

Most inputs have no line with an unclosed quote and take a fast path: every line is a record, the first pass only
counts lines, and neither pass needs Python workers. The path is chosen by content, not size, and both paths
produce the same records.
"""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    when,
    xxhash64,
)

from yeartwo.session import checkpoint, pin_partitions
from yeartwo.sources.literals import local_table

# Serialize this module's code with task closures, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Without a limit, a single unclosed quote would buffer the rest of the file in one task.
MAX_RECORD_BYTES = 16 << 20

FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'

# Equivalent patterns for Spark and Arrow. Arrow's regex engine neither supports nor needs possessive quantifiers.
_LEAVES_QUOTE_OPEN = rf'\A(?:{FIELD},)*+"(?:[^"]++|"")*+\z'
_ENDS_INSIDE_QUOTES = r'^(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),)*"(?:[^"]|"")*$'
_LOOKAHEAD_LINES = 1000
_FILE_ORDER = [("file", "ascending"), ("start", "ascending")]
_RECORD_SCHEMA = "file string, line long, position long, record binary"
_SPLIT_SUMMARY_SCHEMA = """
    split long, file string, start long, starts_inside boolean, n_lines long, ends_inside boolean,
    head_bytes long, tail_bytes long, tail_line long, head binary, tail binary
"""
_SPLIT_START_DTYPE = np.dtype(
    [("split", "i8"), ("starts_inside", "?"), ("line", "i8"), ("position", "i8")]
)


def read_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> tuple[str | None, DataFrame]:
    """Return the first line of a file or folder, if any, and each unparsed ``record`` without its trailing LF.

    Headers and blank lines count as records. ``line`` is the record's 1-based starting line in its ``file``, and
    ``position`` is the same across all files in name order. A record larger than ``max_record_bytes`` is null. The
    result does not depend on how files are split. Collected and broadcast data scales with the number of splits.
    """
    file = col("_metadata.file_path")
    start = col("_metadata.file_block_start")
    text = spark.read.text(path, lineSep="\n").select(
        file.alias("file"), start.alias("start"), "value"
    )
    # Spark sizes splits by the cores currently available. Pin them so that both passes see the same splits.
    lines = pin_partitions(
        text.withColumns(
            {
                "split": xxhash64("file", "start"),
                "number": monotonically_increasing_id(),
            }
        )
    )
    first_file, records = _read_single_line_records(
        lines, max_record_bytes
    ) or _read_multiline_records(lines, max_record_bytes)
    first_line = (
        first_file
        and text.where((col("file") == first_file) & (col("start") == 0)).first()
    )
    return first_line and first_line.value, records


def _read_single_line_records(
    lines: DataFrame, max_record_bytes: int
) -> tuple[str | None, DataFrame] | None:
    """Return the first file and the records using only built-in functions, or None if a line has an unclosed quote."""
    has_open_quote = col("value").contains('"') & col("value").rlike(_LEAVES_QUOTE_OPEN)
    # Multiline records usually appear early, so checking the first lines often avoids a full scan.
    if any(
        is_open for (is_open,) in lines.select(has_open_quote).head(_LOOKAHEAD_LINES)
    ):
        return None
    aggs = [
        count("*").alias("n_lines"),
        F.min("number").alias("number"),
        bool_or(has_open_quote).alias("is_open"),
    ]
    splits = (
        lines.groupBy("split", "file", "start")
        .agg(*aggs)
        .toArrow()
        .sort_by(_FILE_ORDER)
        .to_pandas()
    )
    if splits.is_open.any():
        return None

    preceding_lines = splits.n_lines.cumsum() - splits.n_lines
    offsets = {"split": splits.split, "shift": preceding_lines + 1 - splits.number}
    offsets["earlier_files"] = preceding_lines.groupby(splits.file).transform("min")
    position = col("number") + col("shift")
    records = lines.join(
        broadcast(lines.sparkSession.createDataFrame(pa.table(offsets))), "split"
    ).select(
        "file",
        (position - col("earlier_files")).alias("line"),
        position.alias("position"),
        when(octet_length("value") <= max_record_bytes, col("value")).alias("record"),
    )
    return min(splits.file, default=None), records


def _read_multiline_records(
    lines: DataFrame, max_record_bytes: int
) -> tuple[str, DataFrame]:
    """Return the first file and the records, concatenating the lines that a quoted field spans."""
    lines = lines.select("split", "file", "start", col("value").cast("binary"))
    summaries = checkpoint(
        lines.mapInArrow(
            lambda batches: _summarize_splits(batches, max_record_bytes),
            _SPLIT_SUMMARY_SCHEMA,
        )
    )
    split_metadata = summaries.drop("head", "tail").toArrow()
    split_starts, boundary_records = _resolve_split_boundaries(
        split_metadata, max_record_bytes
    )
    starts_bc = lines.sparkSession.sparkContext.broadcast(split_starts)
    records = lines.mapInArrow(
        lambda batches: _assemble_records(batches, starts_bc.value, max_record_bytes),
        _RECORD_SCHEMA,
    )
    if boundary_records:
        records = records.union(_merge_boundary_records(summaries, boundary_records))
    return pc.min(split_metadata["file"]).as_py(), records.withColumn(
        "record", col("record").cast("string")
    )


def _resolve_split_boundaries(
    summaries: pa.Table, max_record_bytes: int
) -> tuple[np.ndarray, list[tuple]]:
    """Return each split's starting state and position, and each boundary record with the splits that it spans."""
    split_starts, boundary_records, sizes = [], [], []
    in_quotes, line, position = False, 1, 1
    sorted_summaries = summaries.sort_by(_FILE_ORDER).to_pandas().itertuples()
    for _, candidates in groupby(sorted_summaries, lambda summary: summary.split):
        summary, *alternatives = candidates
        if not summary.start:
            in_quotes, line = False, 1
        summary = summary if summary.starts_inside == in_quotes else alternatives[0]
        split_starts.append((summary.split, in_quotes, line, position))
        if in_quotes:
            boundary_records[-1][-1].append((summary.split, in_quotes))
            sizes[-1] += summary.head_bytes
        if summary.tail_bytes:
            record_start = (line + summary.tail_line, position + summary.tail_line)
            boundary_records.append(
                (summary.file, *record_start, [(summary.split, in_quotes)])
            )
            sizes.append(summary.tail_bytes - 1)
        in_quotes = summary.ends_inside
        line = line + summary.n_lines
        position = position + summary.n_lines
    bounded = [
        (*loc, parts * (size <= max_record_bytes))
        for (*loc, parts), size in zip(boundary_records, sizes)
    ]
    return np.sort(np.array(split_starts, _SPLIT_START_DTYPE)), bounded


def _merge_boundary_records(
    summaries: DataFrame, boundary_records: list[tuple]
) -> DataFrame:
    """Rebuild each boundary record from the tail of its first split and the heads of the following splits."""
    schema = "file string, line long, position long, parts array<struct<split: long, starts_inside: boolean>>"
    parts = local_table(summaries.sparkSession, boundary_records, schema).select(
        "*", posexplode_outer("parts")
    )
    fragments = parts.select("file", "line", "position", "pos", "col.*").join(
        summaries.drop("file"), ["split", "starts_inside"], "left"
    )
    text = when(col("pos") == 0, col("tail")).otherwise(col("head")).cast("string")
    concatenated = array_join(
        sort_array(collect_list(struct("pos", text.alias("text"))))["text"], "\n"
    )
    record = when(count("pos") > 0, concatenated).cast("binary").alias("record")
    return fragments.groupBy("file", "line", "position").agg(record)


def _summarize_splits(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for (split, file, start), chunks in _group_by_split(batches):
        assemblers = {
            state: _RecordAssembler(state, max_bytes) for state in {False, start > 0}
        }
        metadata = {"split": split, "file": file, "start": start}
        for _, lines in chunks:
            end_states = _compute_end_quote_states(lines)
            for assembler in assemblers.values():
                assembler.take(lines, end_states)
        summaries = [
            metadata | {"starts_inside": state} | assembler.edges()
            for state, assembler in assemblers.items()
        ]
        yield pa.RecordBatch.from_pylist(summaries)


def _assemble_records(
    batches: Iterator[pa.RecordBatch], split_starts: np.ndarray, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for (split, file, _), chunks in _group_by_split(batches):
        split_start = split_starts[split_starts["split"].searchsorted(split)]
        assembler = _RecordAssembler(bool(split_start["starts_inside"]), max_bytes)
        for _, lines in chunks:
            for offsets, line_groups in assembler.take(
                lines, _compute_end_quote_states(lines)
            ):
                records = pc.binary_join(line_groups, b"\n")
                records = pc.if_else(
                    pc.less_equal(pc.binary_length(records), max_bytes), records, None
                )
                line_numbers = {
                    name: split_start[name] + offsets for name in ("line", "position")
                }
                yield pa.record_batch(
                    {
                        "file": pa.repeat(file, len(offsets)),
                        **line_numbers,
                        "record": records,
                    }
                )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[tuple[tuple, pa.Array]]]]:
    """Group lines by split. A task reads its splits sequentially, and an Arrow batch may span more than one."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.Array]]:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                split_key = tuple(
                    batch[name][start].as_py() for name in ("split", "file", "start")
                )
                yield split_key, batch["value"][start:stop]

    return groupby(iter_chunks(), lambda chunk: chunk[0])


def _compute_end_quote_states(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside quotes, assuming it starts outside (row 0) or inside (row 1) them."""
    has_quote = pc.match_substring(lines, '"')
    quoted = lines.filter(has_quote)
    end_states = np.tile([[False], [True]], len(lines))
    for states, texts in zip(
        end_states,
        [quoted, pc.binary_join_element_wise(b'"', quoted, b"")],
        strict=True,
    ):
        states[np.asarray(has_quote)] = np.asarray(
            pc.match_substring_regex(texts, _ENDS_INSIDE_QUOTES)
        )
    return end_states


class _PartialRecord:
    """Buffers the lines of an incomplete record, discarding them once it exceeds ``max_bytes``."""

    def __init__(self, line: int, max_bytes: int):
        self.line = line
        self.n_bytes = 0
        self.lines = []
        self._max_bytes = max_bytes

    def extend(self, lines: pa.Array) -> None:
        self.n_bytes += (
            len(lines) + pc.sum(pc.binary_length(lines), min_count=0).as_py()
        )
        self.lines = (
            self.lines + lines.to_pylist()
            if self.n_bytes <= self._max_bytes + 1
            else None
        )

    def text(self) -> bytes:
        return b"\n".join(self.lines or [])


class _RecordAssembler:
    """Groups one split's lines into records, given whether it starts inside quotes."""

    def __init__(self, starts_inside: bool, max_bytes: int):
        self._n_lines = 0
        self._inside = starts_inside
        self._max_bytes = max_bytes
        self._head = _PartialRecord(0, max_bytes)
        self._open = self._head if starts_inside else _PartialRecord(0, max_bytes)

    def take(
        self, lines: pa.Array, end_states: np.ndarray
    ) -> list[tuple[np.ndarray, pa.ListArray]]:
        """Consume the next lines and return the offsets and lines of completed records that began in this split."""
        # Each line toggles, preserves or resets the quote state. Toggles are counted from the most recent reset.
        toggles = np.cumsum(np.append(self._inside, end_states[0]))
        toggles_at_reset = np.maximum.accumulate(
            np.where(end_states[0] == end_states[1], toggles[:-1], 0)
        )
        in_quotes = (toggles[1:] - toggles_at_reset) % 2 == 1
        record_ends = np.flatnonzero(~in_quotes) + 1
        line_offset = self._n_lines
        completed = []
        if len(record_ends):
            self._open.extend(lines[: record_ends[0]])
            if self._open is not self._head:
                completed.append(
                    (
                        np.array([self._open.line]),
                        pa.array([self._open.lines], pa.list_(lines.type)),
                    )
                )
            completed.append(
                (
                    line_offset + record_ends[:-1],
                    pa.ListArray.from_arrays(record_ends, lines),
                )
            )
            self._open = _PartialRecord(
                line_offset + int(record_ends[-1]), self._max_bytes
            )
        self._open.extend(lines[record_ends.max(initial=0) :])
        self._n_lines, self._inside = line_offset + len(lines), bool(in_quotes[-1])
        return completed

    def edges(self) -> dict[str, object]:
        """Summarize the split. ``head`` continues an earlier split's record, and ``tail`` starts an incomplete one."""
        tail = (
            _PartialRecord(0, self._max_bytes)
            if self._open is self._head
            else self._open
        )
        return {
            "n_lines": self._n_lines,
            "ends_inside": self._inside,
            "head_bytes": self._head.n_bytes,
            "tail_bytes": tail.n_bytes,
            "tail_line": tail.line,
            "head": self._head.text(),
            "tail": tail.text(),
        }
