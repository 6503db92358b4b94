"""Test tree scoring and Shapley values against brute-force references on random trees and rows."""

import math
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from yeartwo.errors import ColumnError
from yeartwo.ml.features import FeatureSpec
from yeartwo.ml.trees import LEAF, Node, TreeEnsemble

SPEC = FeatureSpec(
    numeric=("a", "b", "c", "d"), categorical="kind", label="y", key="id"
)
FEATURES = ["a", "b", "c", "d", "kind_x"]
SCHEMA = "id int, a double, b double, c double, d double, kind string"


def random_tree(rng: random.Random) -> dict[int, Node]:
    tree = {}

    def build_subtree(node_index: int) -> int:
        if node_index >= 16 or rng.random() < 0.2:
            tree[node_index] = Node(
                LEAF, 0.0, False, rng.uniform(-1, 1), rng.randint(1, 1000)
            )
        else:
            cover = build_subtree(2 * node_index) + build_subtree(2 * node_index + 1)
            tree[node_index] = Node(
                rng.choice(FEATURES),
                rng.choice([0.5, 1.0, 2.0]),
                rng.random() < 0.5,
                0.0,
                cover,
            )
        return tree[node_index].cover

    build_subtree(1)
    return tree


def evaluate_coalition(
    tree: dict[int, Node], coalition: dict[str, float | None], node_index: int = 1
) -> float:
    node = tree[node_index]
    if node.feature == LEAF:
        return node.leaf_value
    if node.feature not in coalition:
        return (
            sum(
                evaluate_coalition(tree, coalition, child) * tree[child].cover
                for child in (2 * node_index, 2 * node_index + 1)
            )
            / node.cover
        )
    value = coalition[node.feature]
    go_left = node.missing_left if value is None else value < node.threshold
    return evaluate_coalition(
        tree, coalition, 2 * node_index if go_left else 2 * node_index + 1
    )


def brute_force_shapley(
    trees: list[dict], values: dict[str, float | None], feature: str
) -> float:
    def evaluate_ensemble(coalition) -> float:
        return sum(
            evaluate_coalition(tree, {name: values[name] for name in coalition})
            for tree in trees
        )

    other_features = [name for name in values if name != feature]
    return sum(
        (evaluate_ensemble([*subset, feature]) - evaluate_ensemble(subset))
        / (len(values) * math.comb(len(other_features), size))
        for size in range(len(values))
        for subset in combinations(other_features, size)
    )


def test_rejects_saved_trees_that_split_on_protected_attribute(spark):
    leaf = Node(LEAF, 0.0, False, 0.0, 1)
    with pytest.raises(ColumnError, match="gender"):
        TreeEnsemble([{1: Node("gender", 0.5, True, 0.0, 2), 2: leaf, 3: leaf}]).margin(
            FeatureSpec()
        )
