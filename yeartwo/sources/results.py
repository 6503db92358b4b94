"""Versioned storage for the results that pipeline stages pass to downstream stages and consumers."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from yeartwo.errors import MissingInputError
from yeartwo.sources import files
from yeartwo.sources.csv_files import read_csv, write_csv
from yeartwo.sources.runs import CURRENT_RUN_MARKER, Run, RunLog, new_run_id
from yeartwo.sources.schemas import PROTECTED_ATTRIBUTES, TableSpec


@dataclass(frozen=True)
class StageResult:
    """A result consumed by a downstream stage, and the stage that produces it."""

    spec: TableSpec
    stage: str

    @property
    def name(self) -> str:
        return self.spec.name


def _double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


MODEL = "model"
TOPIC_MODEL = "topic_model"

RISK_SCORES = StageResult(
    TableSpec(
        "risk_scores",
        {
            "student_id": "string",
            "cohort_year": "int",
            **dict.fromkeys(PROTECTED_ATTRIBUTES, "string"),
            "program_code": "string",
            **_double_columns("retention_probability", "risk_score"),
            "risk_band": "string",
            "actual_returned_year_2": "int",
            "split": "string",
        },
        optional=("split",),
    ),
    stage="train",
)

METRICS = StageResult(
    TableSpec(
        "metrics",
        {
            **_double_columns("roc_auc", "pr_auc", "brier", "accuracy"),
            **dict.fromkeys(
                ["true_positive", "false_positive", "true_negative", "false_negative"],
                "bigint",
            ),
            "n": "bigint",
            "positive_rate": "double",
        },
    ),
    stage="train",
)

FAIRNESS_AUDIT = StageResult(
    TableSpec(
        "fairness_audit",
        {
            "attribute": "string",
            "group_value": "string",
            "n": "bigint",
            **_double_columns(
                "actual_retention_rate",
                "predicted_positive_rate",
                "selection_rate_at_risk",
            ),
            **_double_columns("roc_auc", "false_negative_rate", "false_positive_rate"),
        },
    ),
    stage="train",
)

FEATURE_IMPORTANCE = StageResult(
    TableSpec(
        "feature_importance",
        {"feature": "string", "mean_abs_shap": "double", "row_rank": "int"},
    ),
    stage="train",
)

STUDENT_SENTIMENT = StageResult(
    TableSpec(
        "student_sentiment",
        {
            "student_id": "string",
            "n_evals": "bigint",
            **_double_columns(
                "mean_rating", "mean_sentiment", "min_sentiment", "share_negative"
            ),
        },
    ),
    stage="text",
)

TOPICS = StageResult(
    TableSpec(
        "topics",
        {
            "topic": "int",
            "label": "string",
            "top_terms": "string",
            "term_weights": "string",
        },
    ),
    stage="text",
)

SENTIMENT_VS_RETENTION = StageResult(
    TableSpec(
        "sentiment_vs_retention",
        {
            "sentiment_band": "string",
            "band_order": "int",
            "n": "bigint",
            "retention_rate": "double",
        },
    ),
    stage="text",
)

_DECLARED_RESULTS = (
    RISK_SCORES,
    METRICS,
    FAIRNESS_AUDIT,
    FEATURE_IMPORTANCE,
    STUDENT_SENTIMENT,
    TOPICS,
    SENTIMENT_VS_RETENTION,
)
_STAGE_BY_RESULT = {result.name: result.stage for result in _DECLARED_RESULTS}
RESULT_STAGES = tuple(dict.fromkeys(_STAGE_BY_RESULT.values()))

# These results have one row per student. Downstream stages read a Parquet copy, which supports splitting and pruning.
_RESULTS_WITH_PARQUET_COPY = (RISK_SCORES.name, STUDENT_SENTIMENT.name)
_AMEND_LOCK = Lock()


class Results:
    """A versioned result store that never overwrites or deletes data.

    Each write goes to a new ``<name>/run-...`` subfolder and is committed only on completion. A stage's results
    are committed atomically; any other result is committed via its ``<name>/_current`` marker. A failed rerun
    therefore leaves the previous results readable, and a successful one does not affect concurrent readers. Files
    written directly to ``<name>`` by external tools can also be read.

    A result is rejected if it has no completed write, or if its stage ran against a load other than ``load_id``.
    ``runs`` pins stages to specific runs; unpinned stages resolve to their current run on each call.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        load_id: str | None = None,
        runs: Mapping[str, Run] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.load_id = load_id
        self._runs = dict(runs or {})

    def log(self, stage: str) -> RunLog:
        return RunLog(self.spark, self.folder, stage)

    def run_of(self, stage: str) -> Run | None:
        return self._runs.get(stage) or self.log(stage).current()

    def snapshot(self) -> "Results":
        """Return a view pinned to each stage's current run, for consistent reads across results."""
        runs = {stage: run for stage in RESULT_STAGES if (run := self.run_of(stage))}
        return Results(self.spark, self.folder, self.load_id, runs)

    def previous(self, stage: str) -> "Results":
        """Return a view pinned to the stage's previous run, regardless of which load it used."""
        run, log = self.run_of(stage), self.log(stage)
        previous_run = next(
            (entry for entry in log.history() if run and entry.run_id == run.replaced),
            None,
        )
        if previous_run is None:
            raise MissingInputError(
                [f"an earlier run of the '{stage}' stage"], self.folder
            )
        return Results(self.spark, self.folder, runs={stage: previous_run})

    def roll_back(self, stage: str) -> Run:
        """Roll the stage back to its previous run. Raise if any of that run's results have expired."""
        previous = self.previous(stage)
        run = previous.run_of(stage)
        if expired := [
            name
            for name in run.subfolders
            if not files.exists(self.spark, previous.path(name))
        ]:
            raise MissingInputError(
                expired, self.folder, advice=f"{run.run_id} cannot be put back."
            )
        self.log(stage).put_in_force(run)
        return run

    def path(self, name: str) -> str:
        """Resolve the folder containing a result's files."""
        runs = filter(None, map(self.run_of, RESULT_STAGES))
        subfolder = next(
            (run.subfolders[name] for run in runs if name in run.subfolders), None
        )
        subfolder = subfolder or files.read_marker(
            self.spark, files.join(self.folder, name, CURRENT_RUN_MARKER)
        )
        return (
            files.join(self.folder, name, subfolder)
            if subfolder
            else files.join(self.folder, name)
        )

    @contextmanager
    def stage(self, stage: str) -> Iterator["Results"]:
        """Yield a staged run, invisible to readers, that atomically replaces the current run if the block succeeds."""
        log = self.log(stage)
        staged = _StagedRun(self, stage, Run(log.begin(), self.load_id, {}, None))
        yield staged
        log.finish(staged.run.run_id, self.load_id, staged.run.subfolders)

    def has(self, result: StageResult) -> bool:
        """Return whether a result exists. Raise if it is stale or incomplete rather than treating it as missing."""
        return self._trusted_path(result) is not None

    def require(self, result: StageResult) -> str:
        """Return a result's path, raising if the result is missing."""
        path = self._trusted_path(result)
        if path is None:
            raise MissingInputError([result.name], self.folder, run_first=result.stage)
        return path

    def save(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new version of a result with ``write_fn``, commit it and return its path.

        Replacing one of a stage's results creates a new run that inherits the other results from the previous run.
        """
        run_id = new_run_id()
        write_fn(path := files.join(self.folder, name, run_id))
        with _AMEND_LOCK:
            for stage in RESULT_STAGES:
                run = self.log(stage).current()
                if run and (
                    name in run.subfolders or _STAGE_BY_RESULT.get(name) == stage
                ):
                    self.log(stage).finish(
                        run_id, run.load_id, run.subfolders | {name: run_id}
                    )
                    return path
            files.write_note(
                self.spark, files.join(self.folder, name, CURRENT_RUN_MARKER), run_id
            )
        return path

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as CSV and return the output path."""

        def write_files(path: str) -> None:
            if name in _RESULTS_WITH_PARQUET_COPY:
                files.create_output_writer(df, _parquet_copy_path(path)).parquet(
                    _parquet_copy_path(path)
                )
                write_csv(
                    self.spark.read.schema(df.schema).parquet(_parquet_copy_path(path)),
                    path,
                )
            else:
                write_csv(df, path)

        return self.save(name, write_files)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back, so downstream actions do not recompute it."""
        return read_csv(
            self.spark, self.write(name, df), TableSpec(name, dict(df.dtypes))
        )

    def read(self, result: StageResult) -> DataFrame:
        path = self.require(result)
        if files.exists(self.spark, _parquet_copy_path(path)):
            return self.spark.read.parquet(_parquet_copy_path(path))
        return read_csv(self.spark, path, result.spec)

    def read_if_present(self, result: StageResult) -> DataFrame | None:
        return self.read(result) if self.has(result) else None

    def write_metrics(self, df: DataFrame) -> None:
        """Write the single-row metrics DataFrame as JSON."""
        df = METRICS.spec.conform(df)
        self.save(
            METRICS.name,
            lambda path: files.create_output_writer(df, path).json(
                path, ignoreNullFields=False
            ),
        )

    def read_metrics(self) -> DataFrame:
        """Read the metrics record from single-line or pretty-printed JSON."""
        return self.spark.read.schema(METRICS.spec.ddl).json(
            self.require(METRICS), multiLine=True, mode="FAILFAST"
        )

    def _trusted_path(self, result: StageResult) -> str | None:
        def missing_result_error(requirement: str) -> MissingInputError:
            return MissingInputError(
                [f"{result.name} {requirement}"], self.folder, run_first=result.stage
            )

        if run := self.run_of(result.stage):
            if self.load_id and run.load_id not in (self.load_id, None):
                raise missing_result_error("from the current load")
            if result.name not in run.subfolders:
                return None
            path = files.join(self.folder, result.name, run.subfolders[result.name])
        else:
            path = self.path(result.name)
            if (
                not files.is_finished(self.spark, path)
                and self.log(result.stage).was_begun()
            ):
                raise missing_result_error("from a run that finished")
            if not files.exists(self.spark, files.join(self.folder, result.name)):
                return None
        parquet_paths = (
            [_parquet_copy_path(path)]
            if files.exists(self.spark, _parquet_copy_path(path))
            else []
        )
        if not all(
            files.is_finished(self.spark, folder) for folder in [path, *parquet_paths]
        ):
            raise missing_result_error("whose writing finished")
        return path


class _StagedRun(Results):
    """An uncommitted run. It reads its own writes, which other readers see only once the whole run is committed."""

    def __init__(self, results: Results, stage: str, run: Run):
        super().__init__(results.spark, results.folder, results.load_id, {stage: run})
        self.run = run

    def save(self, name: str, write_fn: Callable[[str], None]) -> str:
        write_fn(path := files.join(self.folder, name, self.run.run_id))
        self.run.subfolders[name] = self.run.run_id
        return path


def _parquet_copy_path(path: str) -> str:
    return f"{path}.parquet"
