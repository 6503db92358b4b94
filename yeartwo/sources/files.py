"""File system helpers for any storage the session can access: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from yeartwo.errors import YearTwoError

_PENDING_SUFFIX = ".next"


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme. The catalog would resolve a relative path against its warehouse."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def create_output_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that adds a ``_SUCCESS`` marker. Rejects a non-empty path, so a typo cannot cause data loss."""
    fs, hadoop_path = _get_fs_and_path(rows.sparkSession, path)
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
        raise YearTwoError(f"Refusing to replace {path}: it already holds files.")
    return rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the job that wrote ``folder`` completed successfully."""
    return exists(spark, join(folder, "_SUCCESS"))


@contextmanager
def undone_on_error(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a new output folder, and delete it if the block raises."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise YearTwoError(f"{path} already exists.")
    fs.mkdirs(hadoop_path)
    try:
        yield
    except Exception:
        fs.delete(hadoop_path, True)
        raise


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file so that readers see either the old or the new contents, even after a crash.

    Replacing a file is not atomic on every file system, so the complete file is first staged at a pending path
    that ``read_marker`` falls back to.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    pending_path = hadoop_path.suffix(_PENDING_SUFFIX)
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    for source, target in ((temp_path, pending_path), (pending_path, hadoop_path)):
        getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").rename(
            fs, source, target, options
        )


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) and not fs.exists(
        hadoop_path := hadoop_path.suffix(_PENDING_SUFFIX)
    ):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
