"""Tests for license scanning. All notices and their misspellings are synthetic."""

import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    untouched,
    with_conflicting_columns,
)
from yeartwo.llm.licenses import Notice, scan_licenses


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def test_match_offsets_refer_to_original_text(spark):
    text = "É😀 code: UNDER the\nMIT-Licence. See CC BY-NC, cc/by/nc; "
    text += "not thunder the xmit license, cc by ncx or cc by ncé."
    [row] = scan_licenses(make_documents(spark, [text])).collect()
    assert [(n.label, n.edits, n.start_word, n.matched) for n in row.notices] == [
        ("mit", 1, 2, "UNDER the\nMIT-Licence"),
        ("cc-by-nc", 0, 7, "CC BY-NC"),
        ("cc-by-nc", 0, 10, "cc/by/nc"),
    ]
    assert all(text[n.start_char : n.end_char] == n.matched for n in row.notices)
    assert [n.score for n in row.notices] == pytest.approx([20 / 21, 1, 1])


def test_seed_based_search_matches_brute_force(spark):
    phrase = "free to share and adapt"
    rng = random.Random(1)
    texts = []
    for _ in range(500):
        chars = list(phrase)
        for _ in range(rng.randint(0, 5)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", "e", "t", "x", " "]
            )
        texts.append(
            f"{rng.choice(['', 'be '])}{''.join(chars)}{rng.choice(['', ' it'])}"
        )
    for row in scan_licenses(
        make_documents(spark, texts), [Notice("open", phrase, 3)]
    ).collect():
        words = row.text.split()
        spans = [
            " ".join(words[start:stop])
            for start in range(len(words))
            for stop in range(start + 1, len(words) + 1)
        ]
        min_edits = min(
            (edit_distance(phrase, s) for s in spans if abs(len(s) - len(phrase)) <= 3),
            default=4,
        )
        assert [notice.edits for notice in row.notices] == (
            [min_edits] if min_edits <= 3 else []
        ), row.text


def test_fuzzy_matching_does_not_confuse_similar_licenses(spark):
    texts = [
        "under the MPL license",
        "Apache License, Version 1.1",
        "CC BY-ND",
        "GNU Lesser General Public Licence",
    ]
    rows = scan_licenses(make_documents(spark, texts)).collect()
    assert [[notice.label for notice in row.notices] for row in rows] == [
        [],
        [],
        ["cc-by-nd"],
        ["lgpl"],
    ]


def test_scans_edge_case_and_long_texts_without_truncation(spark):
    texts = [*EDGE_CASE_TEXTS, f"{prose(1, 150_000)} {'cc by nc ' * 3000}"]
    *edge_case_rows, long_row = scan_licenses(make_documents(spark, texts)).collect()
    word_pattern = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"
    assert [(row.n_words, row.notices) for row in edge_case_rows] == [
        (len(re.findall(word_pattern, t or "")), []) for t in EDGE_CASE_TEXTS
    ]
    assert [notice.start_word for notice in long_row.notices] == list(
        range(150_000, 159_000, 3)
    )


def test_handles_duplicate_rows_and_conflicting_columns(spark):
    rows = scan_licenses(
        with_conflicting_columns(make_documents(spark, ["cc by nc"] * 3, [1, 1, None]))
    ).collect()
    assert [len(row.notices) for row in rows] == [1, 1, 1] and all(
        untouched(r, "n_words", "notices") for r in rows
    )


def test_rejects_notice_too_short_for_allowed_edit_distance(spark):
    with pytest.raises(ValueError, match="too short"):
        scan_licenses(make_documents(spark, ["a"]), [Notice("mit", "mit", 2)])
