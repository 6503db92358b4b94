import random
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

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
from yeartwo.errors import YearTwoError
from yeartwo.llm.language import (
    LanguageModel,
    fit_languages,
    fit_proportions,
    identify_languages,
    filter_by_language_score,
)
from yeartwo.sources.literals import local_table

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (prose(n, 100, language), language) for n in range(20) for language in LANGUAGES
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    edge_cases = [*EXAMPLES[:5], ("unlabelled", None), (None, "xx"), ("123", "yy")]
    return fit_languages(local_table(spark, [*EXAMPLES, *edge_cases], LABELLED_SCHEMA))


def count_ngrams(text: str) -> Counter:
    word_size_pairs = (
        (f" {word} ", size) for word in text.split() for size in (1, 3, 4)
    )
    ngrams = (
        word[start : start + size]
        for word, size in word_size_pairs
        for start in range(len(word) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def counts_by_language() -> list[Counter]:
    return [
        count_ngrams(" ".join(text for text, label in EXAMPLES if label == language))
        for language in sorted(LANGUAGES)
    ]


def test_ngram_counts_match_deduplicated_examples(model):
    for lang_index, counts in enumerate(counts_by_language()):
        assert sorted(model.counts[model.numbers == lang_index]) == sorted(
            counts.values()
        )


def test_selected_languages_match_exhaustive_subset_search(spark, model):
    mixtures = [
        (60, 0, 0),
        (0, 1, 200),
        (30, 0, 50),
        (0, 90, 12),
        (40, 30, 20),
        (300, 1, 25),
        (2, 2, 2),
    ]
    texts = [
        " ".join(
            prose(70, n, language) for n, language in zip(word_counts, model.languages)
        )
        for word_counts in mixtures
    ]
    training_counts = counts_by_language()
    for text, row in zip(
        texts, identify_languages(make_documents(spark, texts), model).collect()
    ):
        doc_counts, n = count_ngrams(text), count_ngrams(text).total()
        frequencies = (
            np.array(
                [
                    [counts[ngram] / counts.total() for ngram in doc_counts]
                    for counts in training_counts
                ]
            )
            + 1e-300
        )
        likelihoods, weights = (
            0.99 * frequencies + 0.01 * frequencies.mean(axis=0),
            np.array(list(doc_counts.values())) / n,
        )
        subsets = [
            list(subset)
            for size in (1, 2, 3)
            for subset in combinations(range(3), size)
        ]
        penalty = 0.02 + 1.5 * np.log(n + 1) / n
        scores = [
            fit_proportions(likelihoods[subset], weights)[1] - len(subset) * penalty
            for subset in subsets
        ]
        assert sorted(dict(row.languages)) == [
            model.languages[lang_index] for lang_index in subsets[np.argmax(scores)]
        ]


def test_large_character_set_respects_model_size_limit_and_keeps_unsampled_texts(spark):
    # These synthetic texts use random characters, so they share almost no n-grams.
    rng = random.Random(1)
    texts = [
        "".join(map(chr, rng.choices(range(0x4E00, 0x4E00 + 3500), k=500)))
        for _ in range(300)
    ]
    labelled_df = local_table(
        spark, [*((text, "zh") for text in texts), *EXAMPLES], LABELLED_SCHEMA
    )
    with pytest.raises(YearTwoError, match="max_model_bytes"):
        fit_languages(labelled_df, max_model_bytes=1 << 20)
    model = fit_languages(labelled_df, max_labelled=30, max_model_bytes=1 << 20)
    assert model.counts[model.numbers == model.languages.index("zh")].sum() == 30 * 1499
    assert filter_by_language_score(labelled_df, model).count() == labelled_df.count()


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ["de", "en", "fr"]


def test_identifies_unseen_monolingual_texts(spark, model):
    expected = [language for language in LANGUAGES for _ in range(20)]
    texts = [prose(100 + n, 4 + 3 * n, language) for n, language in enumerate(expected)]
    rows = identify_languages(make_documents(spark, texts), model).collect()
    assert [[tuple(entry) for entry in row.languages] for row in rows] == [
        [(language, 1.0)] for language in expected
    ]
    assert min(row.score for row in rows) > 0.9


def test_estimates_language_proportions_across_long_multilingual_text(spark, model):
    parts = {
        "de": prose(51, 20_000, "de"),
        "fr": prose(52, 40_000, "fr"),
        "en": prose(53, 90_000, "en"),
    }
    texts = [" ".join(parts.values()), f"{prose(54, 600)} {prose(55, 1, 'de')}"]
    mixed_row, loanword_row = identify_languages(
        make_documents(spark, texts), model
    ).collect()
    assert dict(mixed_row.languages) == pytest.approx(
        {lang: len(t) / len(texts[0]) for lang, t in parts.items()}, abs=0.03
    )
    assert mixed_row.lang_pred == "en" and mixed_row.score == pytest.approx(
        dict(mixed_row.languages)["en"], abs=0.01
    )
    assert len(loanword_row.languages) == 1


def test_fitted_proportions_match_grid_search():
    rng = np.random.default_rng(1)
    likelihoods = rng.dirichlet([0.3] * 50, size=2) + 1e-6
    weights = rng.dirichlet([1] * 50)
    grid = np.linspace(0, 1, 1001)
    grid_scores = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods) @ weights
    proportions, log_likelihood = fit_proportions(likelihoods, weights)
    assert (proportions[0], log_likelihood) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=2e-3
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    for row in identify_languages(
        make_documents(spark, [*EDGE_CASE_TEXTS, "́", "²"]), model
    ).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (model.languages if has_letter else ["und"])
            and 0 <= row.score <= has_letter
        )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = make_documents(spark, ["same words"])
    for examples, expected in (
        ([("same words", "b"), ("same words", "a")], "a"),
        ([], "und"),
    ):
        model = fit_languages(local_table(spark, examples, LABELLED_SCHEMA))
        assert identify_languages(docs, model).first().lang_pred == expected


@pytest.mark.parametrize("n_words", [100, 100_000])
@pytest.mark.parametrize("languages", [["a"], ["a", "b"]])
def test_unknown_script_scores_zero_regardless_of_training_size(
    spark, languages, n_words
):
    # Simulate a large vocabulary with synthetic words made of random letters.
    rng = random.Random(1)
    texts = [
        " ".join("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(n_words))
        for _ in languages
    ]
    model = fit_languages(local_table(spark, zip(texts, languages), LABELLED_SCHEMA))
    docs = make_documents(spark, [texts[0], "Это совсем другой алфавит"])
    assert [row.score for row in identify_languages(docs, model).collect()] == [1, 0]
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        0
    ]


def test_filter_drops_unknown_scripts_and_preserves_duplicates_and_columns(
    spark, model
):
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [*[prose(60, 30)] * 3, "Это другой алфавит", None],
            [1, 1, None, 2, 3],
        )
    )
    filtered_rows = filter_by_language_score(docs, model).collect()
    assert [row.doc_id for row in filtered_rows] == [1, 1, None] and all(
        map(untouched, filtered_rows)
    )
    assert untouched(identify_languages(docs, model).first(), "lang_pred", "score")
