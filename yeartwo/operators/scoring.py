"""Risk bands and rule-based scores."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from yeartwo.functions.arrays import explode_records
from yeartwo.functions.bands import band_right_closed
from yeartwo.functions.numeric import logistic, round_half_even

# The four triage bands and their risk score bin edges.
RISK_BANDS = ("Low", "Moderate", "Elevated", "High")
RISK_EDGES = (-0.01, 0.2, 0.4, 0.6, 1.01)
RISK_DIGITS = 4
RISK_COLUMNS = ("retention_probability", "risk_score", "risk_band")


def with_risk(df: DataFrame, probability: Column) -> DataFrame:
    """Add the rounded retention probability, the rounded attrition risk score, and the risk band.

    The band is derived from the rounded score, so it always matches the value that an advisor sees.
    """
    return df.withColumns(
        {
            "retention_probability": round_half_even(probability, RISK_DIGITS),
            "risk_score": round_half_even(1 - probability, RISK_DIGITS),
        }
    ).withColumn(
        "risk_band", band_right_closed(col("risk_score"), RISK_EDGES, RISK_BANDS)
    )


class ScorecardTerm(NamedTuple):
    column: str
    coefficient: float
    centre: float = 0.0


def scorecard(intercept: float, terms: Iterable[ScorecardTerm]) -> Column:
    """Return a logistic score with fixed coefficients, or null if any feature is null."""
    log_odds = sum(
        (term.coefficient * (col(term.column) - term.centre) for term in terms),
        lit(intercept),
    )
    return logistic(log_odds)


def rule_weights(
    df: DataFrame,
    key: str,
    categories: Sequence[str],
    rules: Mapping[str, Mapping[str, float]],
) -> DataFrame:
    """Return one ``weight`` per input row and ``category``, normalized to sum to 1 per input row.

    ``rules`` maps each SQL condition to per-category multipliers. All categories start with equal
    weight. A condition that evaluates to null is treated as false.
    """
    raw_weights = {category: lit(1.0) for category in categories}
    for condition, factors in rules.items():
        for category, factor in factors.items():
            raw_weights[category] *= when(expr(condition), float(factor)).otherwise(1.0)
    weights_df = df.select(
        key, *[weight.alias(category) for category, weight in raw_weights.items()]
    )
    return weights_df.withColumn("_sum", sum(map(col, categories))).select(
        key,
        explode_records(
            {"category": name, "weight": col(name) / col("_sum")} for name in categories
        ),
    )
