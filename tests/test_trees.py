import numpy as np

from yeartwo.ml.trees import Node, build_split_evaluator


def test_shared_split_is_evaluated_once_per_batch():
    goes_left = build_split_evaluator({"a": np.array([1.0, 2.0, np.nan])}, 3)
    left_mask = goes_left(Node("a", 2.0, True, 0.0, 10))
    assert (
        left_mask.tolist() == [1, 0, 1]
        and goes_left(Node("a", 2.0, True, 0.0, 7)) is left_mask
    )
    assert goes_left(Node("a", 2.0, False, 0.0, 10)).tolist() == [1, 0, 0]
