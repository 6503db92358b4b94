"""Check confidence intervals against brute-force pairwise reference implementations."""

import numpy as np
import pytest
from yeartwo.operators.evaluation import roc_auc_gain
from yeartwo.sources.literals import local_table

pytestmark = pytest.mark.usefixtures("as_if_large")


def pairwise_win_matrix(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2


def delong_standard_error(wins: np.ndarray) -> float:
    return float(
        np.sqrt(
            sum(
                wins.mean(axis=axis).var(ddof=1) / wins.shape[1 - axis]
                for axis in (0, 1)
            )
        )
    )


def sample(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate labels and heavily tied scores, with about a third of the scores equal to 0.5."""
    rng = np.random.default_rng(n)
    scores = np.where(rng.random(n) < 1 / 3, 0.5, rng.random(n).round(2))
    return (rng.random(n) < scores).astype(int), scores


def test_roc_auc_gain_uses_paired_delong_standard_error(spark):
    labels, baseline = sample(1500)
    candidate = (
        baseline + 0.05 * labels + np.random.default_rng(1).normal(0, 0.05, 1500)
    ).round(2)
    data = [
        *zip(labels.tolist(), baseline.tolist(), candidate.tolist()),
        (1, None, 0.5),
    ]
    gain = roc_auc_gain(
        local_table(spark, data, "y int, a double, b double"), "y", "a", "b"
    ).first()
    win_diff = pairwise_win_matrix(labels, candidate) - pairwise_win_matrix(
        labels, baseline
    )
    assert gain[:3] == pytest.approx(
        (1500, win_diff.mean(), delong_standard_error(win_diff))
    )
    assert (
        0 < gain.ci_low
        and gain.std_error
        < delong_standard_error(pairwise_win_matrix(labels, baseline)) / 2
    )
