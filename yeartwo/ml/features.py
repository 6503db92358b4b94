"""Allowed input columns and feature encoding for the risk model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from yeartwo.functions.arrays import explode_records
from yeartwo.operators.joins import join_dimension
from yeartwo.operators.ordering import with_rank
from yeartwo.operators.quality import check_columns
from yeartwo.session import checkpoint
from yeartwo.sources.schemas import (
    GIVEN_SCORE,
    OUTCOME,
    PERSONAL_NAMES,
    PROTECTED_ATTRIBUTES,
)

# Protected attributes are for the audit only, and the outcome columns would cause target leakage.
FORBIDDEN_FEATURES = (*PROTECTED_ATTRIBUTES, *PERSONAL_NAMES, GIVEN_SCORE, OUTCOME)

# The model's numeric inputs: six from the registrar's file and the five first-year measures.
NUMERIC_FEATURES = (
    "hs_gpa",
    "sat_total",
    "institutional_aid",
    "federal_aid",
    "unmet_need",
    "distance_from_home_mi",
    "mean_term_gpa",
    "total_credits_earned",
    "mean_lms",
    "total_advising",
    "ever_on_campus",
)


@dataclass(frozen=True)
class FeatureSpec:
    """The model's columns. Numeric features are used unscaled; the categorical feature is one-hot encoded."""

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: str = "program_code"
    label: str = OUTCOME
    key: str = "student_id"

    def __post_init__(self):
        check_columns(self.inputs, forbidden={*FORBIDDEN_FEATURES, self.label})

    @property
    def inputs(self) -> list[str]:
        return [*self.numeric, self.categorical]

    def indicator_name(self, category: str) -> str:
        return f"{self.categorical}_{category}"


def encode(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the feature matrix in sparse long format: ``feature_index``, ``feature`` and ``feature_value``.

    One-hot indicators are learned from the labelled rows and indexed alphabetically after the
    numeric features. A null or unseen category produces no indicator row.
    """
    check_columns(df.columns, required=[spec.key, spec.label, *spec.inputs])
    df = checkpoint(df.select(spec.key, spec.label, *spec.inputs))
    categories_df = (
        df.dropna(subset=[spec.label, spec.categorical])
        .select(spec.categorical)
        .distinct()
    )
    indexed_df = join_dimension(
        df, with_rank(categories_df, [spec.categorical]), spec.categorical, "left"
    )
    numeric_entries = [
        {
            "feature_index": index,
            "feature": name,
            "feature_value": col(name).cast("double"),
        }
        for index, name in enumerate(spec.numeric)
    ]
    indicator = {
        "feature_index": (col("row_rank") + len(spec.numeric) - 1).cast("int"),
        "feature": concat(lit(spec.indicator_name("")), spec.categorical),
        "feature_value": 1.0,
    }
    return indexed_df.select(
        spec.key, explode_records([*numeric_entries, indicator])
    ).filter("feature_index IS NOT NULL")
