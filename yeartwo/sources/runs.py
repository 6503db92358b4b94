"""Commit log that tracks a stage's completed runs and which one is current.

Each run record lists the subfolder of every result and the run it replaced. A single marker file points to the
current run, so committing or rolling back all of a stage's results takes one small write on any file system.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from yeartwo.sources import files

CURRENT_RUN_MARKER = "_current"


def new_run_id() -> str:
    """Generate a unique run ID that sorts by creation time, to the second."""
    return f"run-{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Run:
    run_id: str
    load_id: str | None
    subfolders: dict[str, str]
    replaced: str | None


class RunLog:
    """Run history for one stage in a results folder. For concurrent runs, the last commit wins."""

    def __init__(self, spark: SparkSession, folder: str, stage: str):
        self.spark = spark
        self.folder = files.join(folder, f"_{stage}_runs")

    def begin(self) -> str:
        """Start a run and return its ID. The start marker distinguishes an incomplete run from no run at all."""
        run_id = new_run_id()
        files.write_note(self.spark, files.join(self.folder, f"{run_id}.begun"), "")
        return run_id

    def was_begun(self) -> bool:
        return files.exists(self.spark, self.folder)

    def finish(
        self, run_id: str, load_id: str | None, subfolders: dict[str, str]
    ) -> None:
        run = Run(run_id, load_id, subfolders, replaced=self._current_id())
        files.write_note(
            self.spark,
            self._record(run_id),
            json.dumps(asdict(run), indent=2, sort_keys=True),
        )
        self.put_in_force(run)

    def put_in_force(self, run: Run) -> None:
        files.write_note(
            self.spark, files.join(self.folder, CURRENT_RUN_MARKER), run.run_id
        )

    def current(self) -> Run | None:
        return next(self.history(), None)

    def history(self) -> Iterator[Run]:
        """Yield the current run followed by its predecessors, as far back as their records are retained."""
        run_id = self._current_id()
        while run_id and (
            record := files.read_marker(self.spark, self._record(run_id))
        ):
            run = Run(**json.loads(record))
            yield run
            run_id = run.replaced

    def _current_id(self) -> str | None:
        return files.read_marker(
            self.spark, files.join(self.folder, CURRENT_RUN_MARKER)
        )

    def _record(self, run_id: str) -> str:
        return files.join(self.folder, f"{run_id}.json")
