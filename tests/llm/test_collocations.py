import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import sorted_rows
from yeartwo.llm.batches import splitmix64
from yeartwo.llm.collocations import (
    Phrases,
    frequent_ngrams,
    mine_collocations,
    score_phrases,
)
from yeartwo.llm.frames import top_k_per_group
from yeartwo.llm.frequent_items import (
    FrequencySummary,
    build_frequent_item_filter,
    merge,
)
from yeartwo.sources.literals import local_table

PHRASES = Phrases(min_count=4)
COLUMNS = [
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "lang_words",
    "score",
]


def count_all_ngrams(docs: list[tuple]) -> Counter:
    counts = Counter()
    for lang, text in docs:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + 4, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:stop])
                    ] += 1
    return counts


def reference_collocations(docs: list[tuple], top_k: int) -> list[tuple]:
    counts = count_all_ngrams(docs)
    candidates = {
        key: n
        for key, n in counts.items()
        if len(key[1]) > 1 and n >= PHRASES.min_count
    }
    absorbed = {
        (lang, words[start:stop])
        for (lang, words), n in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + 1)
        if stop - start < len(words) and 100 * n >= 80 * counts[lang, words[start:stop]]
    }
    scored = []
    for (lang, words), n in candidates.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left_count, right_count = min(
            split_counts, key=lambda pair: 2_000_000 * n // sum(pair)
        )
        if (lang, words) not in absorbed:
            scored.append(
                (
                    lang,
                    -(2_000_000 * n // (left_count + right_count)),
                    -n,
                    b" ".join(words),
                    left_count,
                    right_count,
                )
            )
    ranks, rows = Counter(), []
    for lang, score, n, phrase, left_count, right_count in sorted(scored):
        ranks[lang] += 1
        rows.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -n,
                left_count,
                right_count,
                counts[lang, ()],
                -score,
            )
        )
    return [row for row in rows if row[1] <= top_k]


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Build a corpus of edge cases (x5), fixed phrases in noise, a hot bigram, and a text exceeding the chunk size."""
    rng = random.Random(1)
    fragments = [
        "New York",
        "new\tyork  CITY",
        "ÉTÉ chaud",
        "été chaud",
        "z y",
        "😀 x",
        "￥ x",
        "a b c d e",
    ]
    fragments += "abc.,;:!?\n\v"
    texts = [" ".join(rng.choices(fragments, k=60)) for _ in range(40)]
    rows = [(rng.choice(["en", "", "und", None]), text) for text in texts]
    return [
        *rows,
        *[("en", text) for text in EDGE_CASE_TEXTS * 5],
        ("de", "so so " * 9000),
        ("de", prose(1, 90_000, "de")),
    ]


def table(spark, docs: list[tuple]):
    return local_table(spark, docs, "lang string, text string")


def test_collocations_match_reference_with_conflicting_columns(spark, docs):
    result_df = mine_collocations(
        with_conflicting_columns(table(spark, docs)), PHRASES, top=10**6
    )
    assert sorted_rows(result_df.select(*COLUMNS)) == reference_collocations(
        docs, 10**6
    )


def test_top_collocations_match_reference_with_broadcast_disabled(
    spark, docs, as_if_large
):
    result_df = mine_collocations(table(spark, docs), PHRASES, top=25)
    assert sorted_rows(result_df.select(*COLUMNS)) == reference_collocations(docs, 25)


def test_counts_are_exact_when_candidate_filter_is_saturated(spark, docs):
    expected = [
        (lang, b" ".join(words).decode(), n)
        for (lang, words), n in count_all_ngrams(docs).items()
        if n >= 4
    ]
    assert sorted_rows(
        frequent_ngrams(table(spark, docs), PHRASES, max_filter_bytes=16)
    ) == sorted(expected)


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", ". , ;")]])
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert mine_collocations(table(spark, rows)).collect() == []


@pytest.mark.parametrize("own", [None, "1m"])
def test_preserves_session_arrow_batch_size(spark, own):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if own:
        session.conf.set(conf_key, own)
    assert mine_collocations(table(session, [("en", "so so " * 40)])).count() == 1
    assert session.conf.get(conf_key, None) == own


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    n = 3 * 10**18
    counts = {
        "a": 3 * n - 1,
        "b": 3 * n,
        "c": 3 * n,
        "a b": n * 5 // 4 + 1,
        "b c": n * 5 // 4,
        "a b c": n,
    }
    counts_df = local_table(
        spark,
        [("en", *entry) for entry in counts.items()],
        "lang string, phrase string, count long",
    )
    rows_by_phrase = {row.phrase: row for row in score_phrases(counts_df).collect()}
    assert rows_by_phrase["a b c"][3:6] == (3 * n - 1, n * 5 // 4, 470_588)
    assert [rows_by_phrase[phrase].absorbed for phrase in ("a b", "b c", "a b c")] == [
        False,
        True,
        False,
    ]


@given(
    st.lists(st.lists(st.integers(0, 40), min_size=1), min_size=1), st.integers(1, 30)
)
def test_merged_summaries_retain_frequent_keys_within_error_bound(
    partitions, min_count
):
    exact_counts = Counter(key for partition in partitions for key in partition)
    capacity, summary = exact_counts.total() // min_count + 1, FrequencySummary(
        np.zeros(0, int), np.zeros(0, int)
    )
    for partition in partitions:
        summary = merge(
            [
                summary,
                merge(
                    [FrequencySummary(*np.unique(partition, return_counts=True))],
                    capacity,
                ),
            ],
            capacity,
        )
    approx_counts = Counter(
        dict(zip(summary.keys.tolist(), summary.counts.tolist(), strict=True))
    )
    assert len(approx_counts) <= capacity and summary.error < min_count
    assert all(
        0 <= n - approx_counts[key] <= summary.error for key, n in exact_counts.items()
    )


def test_frequent_item_filter_keeps_items_seen_once_per_partition_and_rejects_rare_items(
    spark,
):
    items_df = spark.range(600_000, numPartitions=12).selectExpr(
        "if(id % 50000 < 100, id % 50000, id) AS item"
    )
    item_filter = build_frequent_item_filter(
        items_df,
        lambda batch: [splitmix64(batch["item"].to_numpy().view(np.uint64))],
        12,
        5,
    )
    is_candidate = item_filter.holds(splitmix64(np.arange(600_000, dtype=np.uint64)))
    assert is_candidate[:100].all() and is_candidate.mean() < 0.005


def test_top_k_per_group_ranks_skewed_group_in_multiple_stages(spark, configure):
    configure({"spark.sql.shuffle.partitions": "40"})
    skewed_df = spark.range(20_000).selectExpr("if(id < 3, NULL, 'hot') AS kind", "id")
    result_df = top_k_per_group(skewed_df, "kind", [desc("id")], 1500, "id")
    expected = [("hot", n, 20_000 - n) for n in range(18_500, 20_000)] + [
        (None, n, 3 - n) for n in range(3)
    ]
    assert sorted_rows(result_df) == expected
