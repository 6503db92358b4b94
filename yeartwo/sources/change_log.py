"""An append-only, single-writer log of row batches stored in a folder.

A manifest lists the active parts and is committed last, so readers never see a failed job's partial output and no
directory listing is needed. Whenever eight parts with the same batch count accumulate, they are compacted into
one. A million batches therefore produce at most 49 parts, and no row is rewritten more than six times.
Unreferenced parts are never read again; deleting them is left to the storage lifecycle policy.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from yeartwo.sources import buckets, files
from yeartwo.sources.literals import local_table
from yeartwo.sources.schemas import TableSpec

PARTS_PER_MERGE = 8

_MANIFEST = "_manifest.json"
_MAX_TRACKED_SOURCES = 100


class Part(NamedTuple):
    path: str
    n_batches: int


class Manifest(NamedTuple):
    """Committed log state. ``snapshot`` covers everything before ``parts``; ``sources`` identifies recent batches."""

    version: int = 0
    snapshot: str | None = None
    parts: Sequence[Part] = ()
    sources: Sequence[str] = ()


class ChangeLog:
    """A compacting batch log. ``merge`` may reduce the rows of adjacent parts, using ``version`` for write order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._merge = merge or (lambda df: df.hint("rebalance"))

    def manifest(self) -> Manifest:
        manifest = Manifest(
            **json.loads(
                files.read_marker(self.spark, files.join(self.folder, _MANIFEST))
                or "{}"
            )
        )
        return manifest._replace(parts=[Part(*part) for part in manifest.parts])

    def append(self, df: DataFrame, source: str) -> None:
        """Append a batch unless its ``source`` matches one of the last 100, which makes retries idempotent."""
        previous = self.manifest()
        if source in previous.sources:
            # A streaming query rebuilds its state only if the replayed batch is evaluated.
            df.write.format("noop").mode("append").save()
            return
        version = previous.version + 1
        parts = [*previous.parts, Part(self._write(df, version), 1)]
        while (
            len(parts) >= PARTS_PER_MERGE
            and parts[-PARTS_PER_MERGE].n_batches == parts[-1].n_batches
        ):
            merged = self._merge(
                self.scan([part.path for part in parts[-PARTS_PER_MERGE:]])
            )
            parts[-PARTS_PER_MERGE:] = [
                Part(
                    self._write(merged, version), PARTS_PER_MERGE * parts[-1].n_batches
                )
            ]
        self._commit(
            Manifest(
                version,
                previous.snapshot,
                parts,
                [*previous.sources, source][-_MAX_TRACKED_SOURCES:],
            )
        )

    def replace_by_snapshot(self, df: DataFrame) -> None:
        """Replace all batches so far with ``df`` as the snapshot, bucketed if the spec defines buckets."""
        previous = self.manifest()
        snapshot = self._write(
            df, previous.version, in_buckets=bool(self.spec.n_buckets)
        )
        self._commit(previous._replace(snapshot=snapshot, parts=[]))

    def read_snapshot(self, path: str) -> DataFrame:
        if buckets.is_bucketed(self.spark, files.join(self.folder, path)):
            return buckets.read_bucketed(
                self.spark, files.join(self.folder, path), self.spec
            )
        return self.scan([path]).drop("version")

    def read(self) -> DataFrame:
        """Read all active parts."""
        paths = [part.path for part in self.manifest().parts]
        return (
            self.scan(paths).drop("version")
            if paths
            else local_table(self.spark, [], self.spec.ddl)
        )

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given paths from the manifest, including the ``version`` column."""
        reader = self.spark.read.schema(
            f"{self.spec.ddl}, version bigint, attempt string"
        )
        full_paths = [files.join(self.folder, path) for path in paths]
        return (
            reader.option("basePath", self.folder).parquet(*full_paths).drop("attempt")
        )

    def _write(self, df: DataFrame, version: int, in_buckets: bool = False) -> str:
        path = f"version={version}/attempt={uuid.uuid4().hex}"
        if in_buckets:
            buckets.write_bucketed(
                self.spec.conform(df), files.join(self.folder, path), self.spec
            )
        else:
            self.spec.conform(df).write.parquet(files.join(self.folder, path))
        return path

    def _commit(self, manifest: Manifest) -> None:
        files.write_note(
            self.spark,
            files.join(self.folder, _MANIFEST),
            json.dumps(manifest._asdict()),
        )
