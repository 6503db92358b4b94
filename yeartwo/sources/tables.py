"""A common interface for reading tables from a warehouse or a folder of Parquet extracts."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from yeartwo.errors import MissingInputError
from yeartwo.sources import files, schemas
from yeartwo.sources.results import Results
from yeartwo.sources.schemas import PERSONAL_NAMES, WAREHOUSE_SPEC_BY_SOURCE, TableSpec
from yeartwo.sources.warehouse import Warehouse


class Tables:
    """Reads ``<name>.parquet`` if it exists, falling back to the corresponding warehouse table.

    Personal names are excluded from the read schema, so no query plan can leak them. Reads are pinned to a
    single load, even if another is committed concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.folder, Warehouse(self.spark, self.folder).load_id
        )

    def results(self, folder: str) -> Results:
        """Return the stage results in ``folder``, which must come from the same load as these tables."""
        return Results(self.spark, folder, self._warehouse.load_id)

    def _extract(self, spec: TableSpec) -> str:
        return files.join(self.folder, f"{spec.name}.parquet")

    def has(self, spec: TableSpec) -> bool:
        if files.exists(self.spark, self._extract(spec)):
            return True
        return spec.name in WAREHOUSE_SPEC_BY_SOURCE and self._warehouse.has(
            WAREHOUSE_SPEC_BY_SOURCE[spec.name].name
        )

    def is_bucketed(self, spec: TableSpec) -> bool:
        is_extract = files.exists(self.spark, self._extract(spec))
        return not is_extract and self._warehouse.is_bucketed(
            WAREHOUSE_SPEC_BY_SOURCE[spec.name].name
        )

    def require(self, *specs: TableSpec) -> None:
        """Check that the tables exist, raising a single error that lists all missing ones."""
        missing = [spec.name for spec in specs if not self.has(spec)]
        if missing:
            needs_load = any(name in WAREHOUSE_SPEC_BY_SOURCE for name in missing)
            raise MissingInputError(
                missing, self.folder, run_first="load" if needs_load else None
            )

    def read(self, spec: TableSpec) -> DataFrame:
        spec = spec.without(*PERSONAL_NAMES)
        if files.exists(self.spark, self._extract(spec)):
            return self.spark.read.schema(spec.ddl).parquet(self._extract(spec))
        self.require(spec)
        return self._warehouse.table(
            WAREHOUSE_SPEC_BY_SOURCE[spec.name].name
        ).selectExpr(*spec.columns)

    @cached_property
    def students(self) -> DataFrame:
        return self.read(schemas.STUDENTS)

    @cached_property
    def programs(self) -> DataFrame:
        return self.read(schemas.PROGRAMS)

    @cached_property
    def terms(self) -> DataFrame:
        return self.read(schemas.TERM_ENROLLMENT)

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.read(schemas.RETENTION_OUTCOMES)

    @cached_property
    def evaluations(self) -> DataFrame:
        return self.read(schemas.COURSE_EVALUATIONS)

    @cached_property
    def updates(self) -> DataFrame:
        return self.read(schemas.STUDENT_UPDATES)

    @cached_property
    def lines(self) -> DataFrame:
        return self.read(schemas.ENROLLMENT_LINES)

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.read(schemas.SENTIMENT_LEXICON)

    @cached_property
    def model_nodes(self) -> DataFrame:
        return self.read(schemas.MODEL_NODES)
