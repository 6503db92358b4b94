"""Tests for fairness gaps between groups: confidence intervals and feature attribution."""

import random

import numpy as np
import pytest
from tests.test_attribution import SPEC, random_tree
from tests.test_intervals import sample
from yeartwo.ml.disparities import explain_gaps
from yeartwo.ml.trees import LEAF, Node, TreeEnsemble
from yeartwo.plans.monitoring import fairness_gaps
from yeartwo.plans.risk import risk_scores
from yeartwo.sources.results import RISK_SCORES

SCORED_SCHEMA = "kind string, y int, p double"


def test_explain_gaps_is_empty_for_empty_input_single_group_or_leaf_only_model(spark):
    df = spark.range(80).selectExpr(
        "id", *[f"id AS {name}" for name in "abcd"], "'x' AS kind", "id % 2 AS half"
    )
    model = TreeEnsemble([random_tree(random.Random(0))])
    leaf_model = TreeEnsemble([{1: Node(LEAF, 0.0, False, 0.7, 10)}])
    assert explain_gaps(df.limit(0), model, SPEC, ["half"]).isEmpty()
    assert explain_gaps(df, model, SPEC, ["kind"]).isEmpty()
    assert explain_gaps(df, leaf_model, SPEC, ["half"]).isEmpty()
