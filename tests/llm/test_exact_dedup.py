import hashlib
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
from tests.support import sorted_rows
from yeartwo.llm.bloom import MAX_FILTER_BYTES
from yeartwo.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

LONG_TEXT = prose(0, 100_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "ab",
    "a\tb",
    "A b",
    "😀 😀",
    "😀😀  ",
    LONG_TEXT,
    f"{LONG_TEXT}\n",
    f"{LONG_TEXT}.",
]
TEXTS += [prose(n % 70, 12) for n in range(100)] + ["the same"] * 60


@pytest.mark.parametrize(
    "filter_bytes", [MAX_FILTER_BYTES, 8], ids=["roomy filter", "saturated filter"]
)
def test_duplicate_groups_match_brute_force(spark, as_if_large, filter_bytes):
    normalized_texts = [re.sub("[ \t-\r]", "", text or "") for text in TEXTS]
    expected = []
    for doc_id, content in enumerate(normalized_texts):
        group = [
            other_id
            for other_id in range(len(normalized_texts))
            if normalized_texts[other_id] == content
        ]
        canonical_id = min(
            group, key=lambda other_id: (-len(TEXTS[other_id] or ""), other_id)
        )
        expected.append(
            (
                doc_id,
                canonical_id,
                len(group),
                doc_id == canonical_id,
                hashlib.sha256(content.encode()).hexdigest(),
            )
        )
    docs = make_documents(spark, TEXTS)
    assert (
        sorted_rows(find_exact_duplicates(docs, max_filter_bytes=filter_bytes))
        == expected
    )
    expected_deduplicated = [
        (doc_id, TEXTS[doc_id])
        for doc_id, _, _, is_canonical, _ in expected
        if is_canonical
    ]
    assert (
        sorted_rows(drop_exact_duplicates(docs, max_filter_bytes=filter_bytes))
        == expected_deduplicated
    )


def test_deduplicates_identical_rows_and_ranks_null_ids_last(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["a", "a", "a", "b", "c"], [7, 7, None, None, 7])
    )
    assert Counter(row[:4] for row in find_exact_duplicates(docs).collect()) == Counter(
        [
            (7, 7, 3, True),
            (7, 7, 3, False),
            (None, 7, 3, False),
            (None, None, 1, True),
            (7, 7, 1, True),
        ]
    )
    deduplicated_rows = drop_exact_duplicates(docs).orderBy("text").collect()
    assert [row[:2] for row in deduplicated_rows] == [
        (7, "a"),
        (None, "b"),
        (7, "c"),
    ] and all(map(untouched, deduplicated_rows))
