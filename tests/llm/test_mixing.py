import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    untouched,
    with_conflicting_columns,
)
from tests.support import column, executed_plan
from yeartwo.errors import YearTwoError
from yeartwo.llm.domains import DomainClassifier, fit_domain_classifier, with_posteriors
from yeartwo.llm.mixing import (
    MissedWeightsWarning,
    MixtureTargets,
    fit_sampling_rates,
    mix_documents,
    with_copy_counts,
)
from yeartwo.sources.literals import local_table

DOMAINS = ["plain", "recipe", "spam"]
LABELS_SCHEMA = "doc_id long, domain string"
SCORED_SCHEMA = "doc_id long, n_words long, posterior array<double>"


def text_of(number: int) -> str:
    """Generate synthetic text by ``number % 3``: plain prose, prose with recipe keywords, or repetitive spam."""
    words = prose(number, 30 + number % 50).split()
    recipe_words = random.Random(number).sample(["whisk", "simmer", "oven", "flour"], 2)
    return " ".join([words, words + recipe_words, words[:4] * 12][number % 3])


@pytest.fixture(scope="module")
def classifier(spark) -> DomainClassifier:
    labels = [(n, DOMAINS[n % 3]) for n in range(240)] + [
        (0, "plain"),
        (None, "spam"),
        (1, None),
        (9999, "absent"),
    ]
    return fit_domain_classifier(
        make_documents(spark, map(text_of, range(300))),
        local_table(spark, labels, LABELS_SCHEMA),
    )


def make_soft_label_corpus(spark):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([2.0, 0.7, 0.3], 3000)
    token_counts = rng.integers(10, 200, 3000)
    scored_df = local_table(
        spark,
        zip(range(3000), token_counts.tolist(), posteriors.tolist()),
        SCORED_SCHEMA,
    )
    return scored_df, posteriors * token_counts[:, None]


def test_predicts_domain_of_unseen_documents(spark, classifier):
    texts = [*map(text_of, range(300, 390)), *EDGE_CASE_TEXTS, prose(1, 100_000)]
    scored_df = with_posteriors(make_documents(spark, texts), classifier)
    posteriors = np.array(column(scored_df, "posterior"))
    assert classifier.domains == DOMAINS and np.allclose(posteriors.sum(axis=1), 1)
    assert posteriors[:90].argmax(axis=1).tolist() == [0, 1, 2] * 30
    assert np.allclose(posteriors[90:93], 1 / 3)


def test_detects_unseen_toxic_texts_including_low_resource_language(spark):
    # The synthetic insults contain only letters, so only the cue-word features can detect them.
    insults = {
        language: [f"{language}gr{'r' * n}" for n in range(40)]
        for language in LANGUAGES
    }
    languages = np.array((["en"] * 5 + ["de"] * 4 + ["fr"]) * 150)
    is_toxic = np.arange(1500) // 10 % 5 == 0
    texts = [
        " ".join(
            [
                prose(n, 60, language),
                *(insults[language][n // 50 % 2 :: 2] if is_toxic[n] else []),
            ]
        )
        for n, language in enumerate(languages)
    ]
    labels = [(n, "toxic" if is_toxic[n] else "plain") for n in range(1000)]
    docs = make_documents(spark, texts)
    classifier = fit_domain_classifier(docs, local_table(spark, labels, LABELS_SCHEMA))

    predictions = np.array(
        column(with_posteriors(docs, classifier).orderBy("doc_id"), "posterior")
    ).argmax(axis=1)
    predicted_toxic = predictions == classifier.domains.index("toxic")
    held_out = np.arange(1500) >= 1000
    recall = {
        language: predicted_toxic[held_out & is_toxic & (languages == language)].mean()
        for language in LANGUAGES
    }
    assert (
        recall == dict.fromkeys(LANGUAGES, 1.0)
        and not predicted_toxic[held_out & ~is_toxic].any()
    )
    assert set(classifier.cues[1]) == {
        word for words in insults.values() for word in words
    }


def test_raises_when_cue_words_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr("yeartwo.llm.domains.MAX_CUES", 3)
    labels_df = local_table(
        spark, [(n, DOMAINS[n % 3]) for n in range(240)], LABELS_SCHEMA
    )
    with pytest.raises(YearTwoError, match="cue words"):
        fit_domain_classifier(
            make_documents(spark, map(text_of, range(240))), labels_df
        )


def test_expected_token_totals_match_targets(spark):
    scored_df, domain_tokens = make_soft_label_corpus(spark)
    rates = fit_sampling_rates(
        scored_df,
        DOMAINS,
        MixtureTargets({"plain": 4, "recipe": 3, "spam": 3}, tokens=100_000),
    )
    sampled = with_copy_counts(scored_df, rates).orderBy("doc_id").toArrow()
    doc_rates = sampled["rate"].to_numpy()
    copy_counts = sampled["copies"].to_numpy()
    assert doc_rates @ domain_tokens == pytest.approx([40_000, 30_000, 30_000], abs=10)
    assert doc_rates @ domain_tokens == pytest.approx(rates.expected)
    assert (
        0 <= doc_rates.min() < 1e-4
        and doc_rates.max() <= 4
        and abs(copy_counts - doc_rates).max() < 1
    )
    assert copy_counts @ domain_tokens == pytest.approx(
        doc_rates @ domain_tokens, rel=0.08
    )


def make_hard_label_corpus(spark, *token_counts: int | None):
    return local_table(
        spark, zip([1, 2, 3], token_counts, np.eye(3).tolist()), SCORED_SCHEMA
    )


@pytest.mark.filterwarnings("error::yeartwo.llm.mixing.MissedWeightsWarning")
def test_scarcest_domain_limits_mixture_size_and_missing_domain_is_ignored(spark):
    targets = MixtureTargets({"plain": 6, "recipe": 4, "spam": 9}, max_rate=1)
    rates = fit_sampling_rates(
        make_hard_label_corpus(spark, 900, 100, None), DOMAINS, targets
    )
    assert rates.goals == pytest.approx(
        (150, 100, 0)
    ) and rates.expected == pytest.approx((150, 100, 0), abs=0.1)


def test_ceiling_downsamples_domain_without_upsampling_or_shrinking_mixture(spark):
    targets = MixtureTargets(
        {"plain": 8, "recipe": 1, "spam": 1}, max_rate=1, ceilings=["recipe", "spam"]
    )
    rates = fit_sampling_rates(
        make_hard_label_corpus(spark, 880, 20, 500), DOMAINS, targets
    )
    assert rates.expected == pytest.approx((880, 20, 100), abs=0.2)


def test_infeasible_token_budget_samples_domain_at_max_rate_and_warns(spark):
    with pytest.warns(MissedWeightsWarning, match="recipe 200 of 400"):
        targets = MixtureTargets({"plain": 6, "recipe": 4}, tokens=1000, max_rate=2)
        rates = fit_sampling_rates(
            make_hard_label_corpus(spark, 900, 100, 0), DOMAINS, targets
        )
    assert rates.expected == pytest.approx(
        (600, 200, 0), abs=0.1
    ) and rates.miss == pytest.approx(0.2)


def test_error_on_infeasible_targets_matches_frank_wolfe_minimum(spark):
    scored_df, domain_tokens = make_soft_label_corpus(spark)
    target_tokens = np.array([40_000, 40_000, 120_000])
    with pytest.warns(MissedWeightsWarning):
        rates = fit_sampling_rates(
            scored_df,
            DOMAINS,
            MixtureTargets(
                dict(zip(DOMAINS, target_tokens.tolist())), tokens=200_000, max_rate=2
            ),
        )
    totals, scales = np.zeros(3), np.maximum(domain_tokens.sum(axis=0), target_tokens)
    for step in range(2000):
        best_vertex = (
            2
            * (domain_tokens @ ((totals - target_tokens) / scales) < 0)
            @ domain_tokens
        )
        totals += (best_vertex - totals) * 2 / (step + 2)
    actual_error, min_error = (
        ((solution - target_tokens) ** 2 / scales).sum()
        for solution in (rates.expected, totals)
    )
    assert actual_error == pytest.approx(min_error, rel=0.01)


def test_posteriors_match_reference_naive_bayes(spark, classifier):
    def extract_features(text: str) -> list[int]:
        words = text.split()
        cue_counts = [len(set(words) & set(cues)) for cues in classifier.cues]
        n_symbols = sum(
            not (character.isalpha() or character.isspace()) for character in text
        )
        return np.minimum(
            [
                10 * len(set(words)) // len(words),
                10 * n_symbols // len(words),
                *cue_counts,
            ],
            10,
        )

    texts = [
        *map(text_of, range(300, 330)),
        "whisk whisk whisk oven",
        f"{prose(1, 30)} 1 2 3 4 5 flour",
    ]
    train_features = np.array([extract_features(text_of(n)) for n in range(240)])
    joint = np.array(
        [
            [
                (
                    (train_features[d::3] == extract_features(t)).mean(axis=0) + 1 / 240
                ).prod()
                for d in range(3)
            ]
            for t in texts
        ]
    )
    posteriors = column(
        with_posteriors(make_documents(spark, texts), classifier), "posterior"
    )
    assert np.array(posteriors) == pytest.approx(
        joint / joint.sum(axis=1, keepdims=True), abs=2e-3
    )


def test_mixing_resamples_whole_rows_without_python_udf_or_shuffle(spark, classifier):
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [*map(text_of, range(300)), text_of(0), text_of(3)],
            [*range(300), 0, None],
        )
    )
    mixed_df = mix_documents(
        docs, classifier, MixtureTargets({"plain": 2, "recipe": 1})
    )
    rows = mixed_df.collect()
    copy_counts = Counter(row.doc_id for row in rows)
    mean_copies = [
        np.mean([copy_counts[n] for n in range(3 + domain_index, 300, 3)])
        for domain_index in range(3)
    ]
    assert mean_copies == pytest.approx([1.9, 0.95, 0], abs=0.15)
    assert (
        copy_counts[0] in (2, 4)
        and copy_counts[None] in (1, 2)
        and all(map(untouched, rows))
    )
    assert not re.search("Python|Exchange", executed_plan(mixed_df))


def test_mixing_without_labels_keeps_all_rows(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    classifier = fit_domain_classifier(docs, local_table(spark, [], LABELS_SCHEMA))
    assert (
        column(mix_documents(docs, classifier, MixtureTargets({"plain": 1})), "text")
        == EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("weights", [{}, {"plain": 0}, {"plain": 2, "spam": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="Weights"):
        MixtureTargets(weights)
