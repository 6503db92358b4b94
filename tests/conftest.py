import os
from pathlib import Path

import pandas as pd
import pytest

from tests import odd_rows
from tests.support import LARGE_TABLE_CONF, write_tables
from yeartwo.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs hundreds of tiny queries, so compiling generated code dominates the runtime.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to the 500-student dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path to the 5,000-student dataset, which is large enough for statistical checks."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a dataset with no students; only the lexicon and tree model tables have rows."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        sentiment_lexicon=odd_rows.LEXICON,
        model_nodes=odd_rows.MODEL_NODES,
    )


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them on teardown."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_TABLE_CONF)
