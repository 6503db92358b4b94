import random

import numpy as np
import pytest

from tests.support import column, run_duckdb_query, sorted_rows
from yeartwo.plans import monitoring
from yeartwo.plans.monitoring_sql import SCORE_COUNTS
from yeartwo.plans.views_sql import MODELING_TABLE


def isotonic_by_minimax(counts: list[tuple[int, int]]) -> list[float]:
    """Compute a reference isotonic regression from (total, positive) counts using the minimax formula.

    The fit at index i is the max over start <= i of the min over end >= i of the interval's pooled positive rate.
    """
    n, positives = np.cumsum([(0, 0), *counts], axis=0).T
    return [
        (
            (positives[i + 1 :] - positives[: i + 1, None])
            / (n[i + 1 :] - n[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(counts))
    ]


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_isotonic_calibration_matches_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = sorted_rows(monitoring.isotonic_calibration(spark, folder))
    assert [row[:3] for row in rows] == sorted_rows(
        run_duckdb_query(folder, SCORE_COUNTS)
    )
    assert [row[3] for row in rows] == pytest.approx(
        isotonic_by_minimax([row[1:3] for row in rows])
    )
