"""Tests for diffing loads, rejecting loads with excessive data loss, and rolling back to the previous load."""

import random
import re
from dataclasses import replace

import pytest
from yeartwo.errors import MissingInputError
from yeartwo.sources.literals import local_table
from yeartwo.sources.schemas import DIM_PROGRAM
from yeartwo.sources.warehouse import Warehouse, read_table, write_table

SCHEMA = "id int, change string, n_rows double"


def random_rows(rng: random.Random, ids: list) -> list[tuple]:
    return [(key, rng.choice(["a", "A", None]), rng.choice([0.5, None])) for key in ids]


def test_rollback_rejects_load_with_missing_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        with warehouse.new_load() as staged:
            write_table(
                local_table(spark, [], DIM_PROGRAM.ddl), staged.load_folder, DIM_PROGRAM
            )
    with pytest.raises(MissingInputError, match="dim_student"):
        warehouse.roll_back()
    assert warehouse.load_id == staged.load_id
