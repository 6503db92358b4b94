"""Tree ensemble scoring and conversion to and from a node table.

Scoring runs on Arrow batches. With nested ``CASE`` expressions, even forty trees generate a method
too large for the JVM to compile, and scoring is many times slower.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from yeartwo.ml.features import FeatureSpec
from yeartwo.operators.quality import check_columns
from yeartwo.operators.sizing import collect_bounded
from yeartwo.sources.literals import local_table
from yeartwo.sources.schemas import MODEL_NODES

# Pickle this module by value in task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = "leaf"
MAX_DEPTH = 8
MAX_NODES = 1_000_000

_SPLIT_CACHE_BYTES = 1 << 24


class Node(NamedTuple):
    feature: str
    threshold: float
    missing_left: bool
    leaf_value: float
    cover: int

    def sends_left(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the values routed left: those strictly below the threshold, and NaN if ``missing_left``."""
        return (
            ~(values >= self.threshold)
            if self.missing_left
            else values < self.threshold
        )


# Nodes keyed by slot (binary heap index): the root is 1, and the children of s are 2s (left) and 2s + 1 (right).
Tree = Mapping[int, Node]


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree ensemble whose leaf values sum to log-odds."""

    trees: Sequence[Tree]

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> "TreeEnsemble":
        trees = defaultdict(dict)
        rows = collect_bounded(
            nodes_df.select("tree_no", "slot", *Node._fields), MAX_NODES, "model nodes"
        )
        for tree_no, slot, *node_fields in rows:
            trees[tree_no][slot] = Node(*node_fields)
        return cls([trees[tree_no] for tree_no in sorted(trees)])

    def to_table(self, spark: SparkSession) -> DataFrame:
        nodes = (
            (tree_no, slot, *tree[slot])
            for tree_no, tree in enumerate(self.trees)
            for slot in sorted(tree)
        )
        return local_table(
            spark,
            [(node_id, *node) for node_id, node in enumerate(nodes, 1)],
            MODEL_NODES.ddl,
        )

    @property
    def features(self) -> list[str]:
        """The features used in any split, in alphabetical order."""
        return sorted(
            {node.feature for tree in self.trees for node in tree.values()} - {LEAF}
        )

    def margin(self, spec: FeatureSpec) -> Column:
        """Return each row's raw margin: the sum of its leaf values across all trees."""
        trees = self.trees
        encoder = build_batch_encoder(spec, self.features)

        @arrow_udf("double")
        def tree_margin(batch: pa.Array) -> pa.Array:
            evaluate_split = build_split_evaluator(encoder.encode(batch), len(batch))
            margins = np.zeros(len(batch))
            for tree in trees:
                margins += _leaf_values(tree, evaluate_split)
            return pa.array(margins)

        # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
        return tree_margin.asNondeterministic()(struct(*spec.inputs))


class BatchEncoder(NamedTuple):
    """Encodes a batch of input columns as one array per feature, with NaN for null."""

    numeric: list[str]
    categorical: str
    indicators: dict[str, str]

    def encode(self, batch: pa.StructArray) -> dict[str, np.ndarray]:
        numeric_arrays = {
            name: batch.field(name).cast(pa.float64(), safe=False)
            for name in self.numeric
        }
        category = batch.field(self.categorical).cast(pa.string())
        indicator_arrays = {
            name: pc.equal(category, value).fill_null(False)
            for name, value in self.indicators.items()
        }
        return {
            name: np.asarray(column, float)
            for name, column in (numeric_arrays | indicator_arrays).items()
        }


def build_batch_encoder(spec: FeatureSpec, features: Sequence[str]) -> BatchEncoder:
    """Build the encoder for a model's features, raising an error if any is not allowed by ``spec``."""
    prefix = spec.indicator_name("")
    indicators = {
        f: f.removeprefix(prefix)
        for f in features
        if f.startswith(prefix) and f not in spec.numeric
    }
    numeric = [feature for feature in features if feature not in indicators]
    check_columns(spec.numeric, required=numeric)
    return BatchEncoder(numeric, spec.categorical, indicators)


def build_split_evaluator(
    feature_values: Mapping[str, np.ndarray], n_rows: int
) -> Callable[[Node], np.ndarray]:
    """Build a function that evaluates a split on the batch, returning 1 for rows routed left and 0 otherwise.

    Results are cached because trees share most of their splits.
    """

    @lru_cache(_SPLIT_CACHE_BYTES // max(n_rows, 1))
    def compute_left_mask(
        feature: str, threshold: float, missing_left: bool
    ) -> np.ndarray:
        return (
            Node(feature, threshold, missing_left, 0.0, 0)
            .sends_left(feature_values[feature])
            .view(np.uint8)
        )

    return lambda node: compute_left_mask(
        node.feature, node.threshold, node.missing_left
    )


def _leaf_values(
    tree: Tree, evaluate_split: Callable[[Node], np.ndarray]
) -> np.ndarray:
    leaf_values = []
    index_type = np.min_scalar_type(len(tree)).type

    def find_leaf_indices(slot: int) -> np.ndarray:
        node = tree[slot]
        if node.feature == LEAF:
            leaf_values.append(node.leaf_value)
            return index_type(len(leaf_values) - 1)
        # Leaves are indexed right to left, so the difference is positive. A conditional select would be far slower.
        right = find_leaf_indices(2 * slot + 1)
        left = find_leaf_indices(2 * slot)
        return right + (left - right) * evaluate_split(node)

    leaf_indices = find_leaf_indices(1)
    return np.take(leaf_values, leaf_indices, mode="wrap")
