import numpy as np
import pytest
from yeartwo.errors import ColumnError
from yeartwo.jobs.experiments import (
    retrain_with_feedback,
    try_feedback,
    tune,
    tune_retention_model,
)
from yeartwo.plans.sentiment_sql import FIRST_YEAR_FEEDBACK
from yeartwo.plans.views_sql import MODELING_TABLE


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("experiments")


def test_rejects_protected_attribute_as_feature(spark, odd, tmp_path):
    with pytest.raises(ColumnError, match="first_generation"):
        try_feedback(
            spark, odd, str(tmp_path), added=["mean_rating", "first_generation"]
        )
