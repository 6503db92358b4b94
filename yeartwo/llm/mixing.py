"""Corpus resampling to match target domain weights under soft domain assignments.

A document with t tokens, posterior p and sampling rate r contributes an expected r * t * p[d] tokens to domain d.
Rates are fitted by least squares on those totals, using spectral projected gradient descent (Birgin, Martínez
and Raydan, 2000) to keep them nonnegative. Each step runs one Spark aggregation and collects only one value per
domain. Documents with the same posterior have the same gradient, so their token counts are pre-aggregated.

This module uses only built-in Spark functions and never shuffles document text.
"""

import math
import warnings
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
)

from yeartwo.functions.hashing import seeded_uniform
from yeartwo.llm.domains import DomainClassifier, with_posteriors
from yeartwo.llm.expressions import collection_literal
from yeartwo.session import checkpoint

# Stop fitting once the step size exceeds this limit. Beyond it, rates would change sharply for negligible gain,
# dropping some documents and upsampling others because their posteriors differ in the third decimal place.
_MAX_STEP_SIZE = 100.0
_LOSS_HISTORY_SIZE = 5
_MAX_HALVINGS = 60


class MissedWeightsWarning(UserWarning):
    """Issued when the best fitted rates leave a domain's share of the mixture too far from its target."""


@dataclass(frozen=True)
class MixtureTargets:
    """Target share of tokens per domain. Omitted domains have a target of zero.

    For domains in ``ceilings``, the weight is only an upper bound: they are not upsampled, and any shortfall is
    redistributed to the other domains. ``tokens`` is the total mixture size. It defaults to the corpus size, reduced
    if an uncapped domain would need more than ``max_rate`` copies per document. Domains absent from the corpus are
    ignored.

    Fitting stops when every total is within ``tolerance`` of its target, as a fraction of the mixture, or when
    progress stalls. A remaining error above ``max_miss`` triggers a ``MissedWeightsWarning``.
    """

    weights: Mapping[str, float]
    tokens: float | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 100
    ceilings: Collection[str] = ()
    max_miss: float = 0.005

    def __post_init__(self) -> None:
        if min(self.weights.values(), default=0) < 0 or not any(self.weights.values()):
            raise ValueError(
                "Weights must not be negative, and at least one must be positive."
            )
        if self.max_rate <= 0 or (self.tokens is not None and self.tokens <= 0):
            raise ValueError(
                "The highest rate and the size of the mix must be positive."
            )


@dataclass(frozen=True)
class SamplingRates:
    """Fitted sampling rates, stored as an initial rate plus gradient steps, with target and expected token counts."""

    start: float
    max_rate: float
    steps: tuple[list[float], ...] = ()
    goals: tuple[float, ...] = ()
    expected: tuple[float, ...] = ()

    @property
    def miss(self) -> float:
        """Maximum absolute error between a domain's expected and target token counts, as a fraction of the mixture."""
        abs_errors = [
            abs(total - target)
            for total, target in zip(self.expected, self.goals, strict=True)
        ]
        return max(abs_errors) / sum(self.goals) if abs_errors else 0.0

    def of(self, posterior: Column) -> Column:
        """Compute a document's sampling rate by replaying the gradient steps, clipping to [0, max_rate] after each."""

        def apply_gradient_step(rate: Column, step: Column) -> Column:
            gradient = sum(
                (posterior[n] * step[n] for n in range(len(self.goals))), lit(0.0)
            )
            return least(greatest(rate - gradient, lit(0.0)), lit(float(self.max_rate)))

        return aggregate(
            collection_literal(list(self.steps), "array<array<double>>"),
            lit(float(self.start)),
            apply_gradient_step,
        )


def fit_sampling_rates(
    scored_df: DataFrame,
    domains: Sequence[str],
    targets: MixtureTargets,
    tokens: str = "n_words",
) -> SamplingRates:
    """Fit sampling rates from each row's ``posterior`` over ``domains`` and its ``tokens`` count (null counts as 0).

    Infeasible targets are approximated until progress stalls; ``miss`` reports the remaining error. If no target
    domain has any tokens, there is nothing to fit and every rate is ``min(1, max_rate)``.
    """
    tokens_by_posterior = checkpoint(
        scored_df.groupBy("posterior").agg(F.sum(tokens).cast("double").alias("tokens"))
    )
    available_tokens, _ = _evaluate_rates(
        tokens_by_posterior, len(domains), lit(1.0), lit(1.0)
    )
    target_tokens = _target_token_counts(
        dict(zip(domains, available_tokens, strict=True)), targets
    )
    if not target_tokens:
        return SamplingRates(min(1.0, targets.max_rate), targets.max_rate)
    rates = _optimize_rates(
        tokens_by_posterior, available_tokens, target_tokens, targets
    )
    if rates.miss > targets.max_miss:
        summary = ", ".join(
            map("{} {:,.0f} of {:,.0f}".format, domains, rates.expected, target_tokens)
        )
        warnings.warn(
            f"The mix misses its weights. Expected tokens: {summary}.",
            MissedWeightsWarning,
            stacklevel=2,
        )
    return rates


def _optimize_rates(
    tokens_by_posterior: DataFrame,
    available_tokens: Sequence[float],
    target_tokens: tuple[float, ...],
    targets: MixtureTargets,
) -> SamplingRates:
    # With errors normalised by these scales and rates weighted by tokens, a step size of 1 never increases the loss.
    scales = [
        max(available, target, 1.0)
        for available, target in zip(available_tokens, target_tokens, strict=True)
    ]

    def squared_distance(left: Sequence[float], right: Sequence[float]) -> float:
        return sum(
            (a - b) ** 2 / scale
            for a, b, scale in zip(left, right, scales, strict=True)
        )

    initial_rate = min(sum(target_tokens) / sum(available_tokens), targets.max_rate)
    best_rates = rates = SamplingRates(
        initial_rate,
        targets.max_rate,
        (),
        target_tokens,
        tuple(initial_rate * available for available in available_tokens),
    )
    losses, step_size, token_tolerance = (
        [squared_distance(rates.expected, target_tokens)],
        1.0,
        targets.tolerance * sum(target_tokens),
    )
    for _ in range(targets.max_steps):
        errors = [
            total - target
            for total, target in zip(rates.expected, target_tokens, strict=True)
        ]
        if max(map(abs, errors)) <= token_tolerance:
            return rates
        candidate = replace(
            rates,
            steps=(
                *rates.steps,
                [step_size * e / s for e, s in zip(errors, scales, strict=True)],
            ),
        )
        expected_tokens, squared_change = _evaluate_rates(
            tokens_by_posterior,
            len(target_tokens),
            candidate.of(col("posterior")),
            rates.of(col("posterior")),
        )
        loss = squared_distance(expected_tokens, target_tokens)
        if step_size > 1 and loss >= max(losses[-_LOSS_HISTORY_SIZE:]):
            step_size = max(step_size / 4, 1.0)
            continue
        has_converged = (
            math.sqrt(squared_change * sum(available_tokens)) <= token_tolerance / 10
        )
        step_size = max(
            squared_change
            / max(squared_distance(expected_tokens, rates.expected), 1e-12),
            1.0,
        )
        rates = replace(candidate, expected=expected_tokens)
        best_rates = rates if loss < min(losses) else best_rates
        losses.append(loss)
        if has_converged or step_size > _MAX_STEP_SIZE:
            break
    return best_rates


def with_copy_counts(
    scored_df: DataFrame, rates: SamplingRates, key: str = "doc_id", seed: int = 42
) -> DataFrame:
    """Add the sampling ``rate`` and ``copies``, an unbiased stochastic rounding of the rate based on a hash of the ID.

    Rows with the same ID, including null, get the same random value. Existing columns with the same names are
    overwritten.
    """
    rates_df = scored_df.withColumn("rate", rates.of(col("posterior")))
    return rates_df.withColumn(
        "copies", floor(col("rate") + seeded_uniform(seed, "mix", key))
    )


def mix_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixtureTargets,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 42,
) -> DataFrame:
    """Resample to the target mixture by emitting each row ``copies`` times. Columns of any name are left unchanged.

    Word counts are used as token counts; to use a tokenizer's counts, call ``fit_sampling_rates`` and
    ``with_copy_counts``. Texts are scored in full. Null or empty texts contribute no tokens and get the rate implied
    by the priors. Duplicate rows are counted separately, and empty input produces an empty DataFrame. Infeasible
    weights trigger a ``MissedWeightsWarning``.
    """
    packed_df = docs.select(
        struct("*").alias("row"), col(key).alias("id"), col(text).alias("text")
    )
    scored_df = with_posteriors(packed_df, classifier)
    copy_counts_df = with_copy_counts(
        scored_df,
        fit_sampling_rates(scored_df, classifier.domains, targets),
        "id",
        seed,
    )
    return copy_counts_df.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _target_token_counts(
    available_tokens: Mapping[str, float], targets: MixtureTargets
) -> tuple[float, ...]:
    """Return the target token count per domain, or an empty tuple if no uncapped target domain has any tokens."""
    weights = {
        domain: weight
        for domain, weight in targets.weights.items()
        if weight and available_tokens.get(domain)
    }
    uncapped_weights = {
        domain: weight
        for domain, weight in weights.items()
        if domain not in targets.ceilings
    }
    if not uncapped_weights:
        return ()

    def allocate_tokens(token_budget: float) -> dict[str, float]:
        tokens_per_weight = token_budget / sum(weights.values())
        rate_cap = min(targets.max_rate, 1)
        capped_tokens = {
            name: min(
                weights[name] * tokens_per_weight, available_tokens[name] * rate_cap
            )
            for name in weights
            if name not in uncapped_weights
        }
        remaining_per_weight = (token_budget - sum(capped_tokens.values())) / sum(
            uncapped_weights.values()
        )
        return capped_tokens | {
            domain: weight * remaining_per_weight
            for domain, weight in uncapped_weights.items()
        }

    def is_feasible(token_budget: float) -> bool:
        return all(
            allocate_tokens(token_budget)[domain]
            <= targets.max_rate * available_tokens[domain]
            for domain in uncapped_weights
        )

    low, high = 0.0, sum(available_tokens.values())
    for _ in range(_MAX_HALVINGS):
        mid = (low + high) / 2
        low, high = (mid, high) if is_feasible(mid) else (low, mid)
    target_tokens = allocate_tokens(targets.tokens or low)
    return tuple(target_tokens.get(domain, 0.0) for domain in available_tokens)


def _evaluate_rates(
    tokens_by_posterior: DataFrame, n_domains: int, rate: Column, previous_rate: Column
) -> tuple[tuple[float, ...], float]:
    """Return the expected tokens per domain at ``rate`` and the token-weighted squared change from ``previous_rate``.

    Results are rounded to nine significant digits so that task completion order does not affect the fit.
    """
    rates_df = tokens_by_posterior.select(
        "posterior", "tokens", rate.alias("rate"), previous_rate.alias("before")
    )
    sampled_tokens = col("rate") * col("tokens")
    squared_change = col("tokens") * (col("rate") - col("before")) ** 2
    sums = rates_df.agg(
        *[F.sum(sampled_tokens * col("posterior")[n]) for n in range(n_domains)],
        F.sum(squared_change),
    ).first()
    *expected_tokens, total_squared_change = (
        float(f"{value or 0:.9g}") for value in sums
    )
    return tuple(expected_tokens), total_squared_change
