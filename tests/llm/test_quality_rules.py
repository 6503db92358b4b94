import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    untouched,
    with_conflicting_columns,
)
from tests.support import column, executed_plan, sorted_rows
from yeartwo.llm.quality_rules import Threshold, apply_quality_rules


def reference_quality_counts(text: str) -> tuple[int, ...]:
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_in_single_projection(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "ab ", "a\n", "# ", "\t", "😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=n % 150)) for n in range(400)],
        *["a " * n for n in range(8)],
    ]
    texts.append(f"{prose(1, 100_000)} {prose(1, 500)}")
    result_df = apply_quality_rules(make_documents(spark, texts).repartition(2))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert sorted_rows(result_df.select(columns)) == [
        (n, *reference_quality_counts(text or "")) for n, text in enumerate(texts)
    ]
    assert not re.search(
        "Python|Generate|Join|Aggregate", executed_plan(result_df.filter("doc_id < 9"))
    )


def test_each_rule_flags_only_its_own_violation(spark):
    # The low-quality texts are synthetic test data.
    lines = [prose(n, 8) for n in range(10)]
    cases = {
        "n_words": "too short to tell",
        "mean_word_length": " ".join(f"{n}{'x' * 40} the" for n in range(20)),
        "symbols_per_word": prose(1, 40).replace(" ", " | ", 9),
        "stop_word_share": prose(1, 40).upper(),
        "repeat_word_share": f"{prose(1, 30)} {prose(1, 10)}",
        "dup_line_share": "\nRead more\n".join(lines),
        "bullet_line_share": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_share": "...\n".join(lines),
    }
    clean_texts = [prose(7, 80, language) for language in ("en", "de", "fr")]
    rows = apply_quality_rules(
        make_documents(spark, [*cases.values(), *clean_texts])
    ).collect()
    assert [(row.failed_rules, row.kept) for row in rows] == [
        ([rule], False) for rule in cases
    ] + [([], True)] * 3


def test_custom_thresholds_have_inclusive_bounds(spark):
    docs = make_documents(spark, ["a", "a b", "a b c", "a b c d", "# b"])
    thresholds = [
        Threshold("n_words", 2, 3),
        Threshold("symbols_per_word", high=0, from_words=3),
    ]
    assert column(apply_quality_rules(docs, thresholds), "kept") == [
        False,
        True,
        True,
        False,
        True,
    ]
    assert all(column(apply_quality_rules(docs, [], stop_words=[]), "kept"))
    with pytest.raises(ValueError, match="charm"):
        apply_quality_rules(docs, [Threshold("charm", low=1)])


def test_handles_duplicate_rows_and_conflicting_columns(spark):
    rows = apply_quality_rules(
        with_conflicting_columns(
            make_documents(spark, [prose(1, 30)] * 3, [1, 1, None])
        )
    ).collect()
    assert [(row.n_words, row.kept) for row in rows] == [(30, True)] * 3
    assert all(untouched(row, "n_words", "n_lines", "kept") for row in rows)
