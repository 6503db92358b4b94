"""A file-based model store that tracks the current model.

Each model is saved as a standard ``PipelineModel`` in its own subfolder. A marker file points to the current model
and is written last, so an interrupted save leaves the previous model active.
"""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from yeartwo.errors import MissingInputError
from yeartwo.sources import files
from yeartwo.sources.results import MODEL, Results

_CURRENT = "current"


def publish_model(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Save a model, mark it as current, and return its path for ``PipelineModel.load``."""
    version = f"fit-{uuid.uuid4().hex}"
    model.save(files.join(folder, version))
    files.write_note(spark, files.join(folder, _CURRENT), version)
    return files.join(folder, version)


def load_current_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model published to ``folder``, falling back to the model from its current training run."""
    version = files.read_marker(spark, files.join(folder, _CURRENT))
    path = (
        files.join(folder, version) if version else Results(spark, folder).path(MODEL)
    )
    if not files.exists(spark, files.join(path, "metadata")):
        raise MissingInputError(["a saved model"], folder, run_first="train")
    return PipelineModel.load(path)
