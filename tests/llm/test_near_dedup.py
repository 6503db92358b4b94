import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    prose,
    untouched,
    with_conflicting_columns,
)
from tests.support import sorted_rows
from yeartwo.llm import near_dedup
from yeartwo.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from yeartwo.llm.sketches import SimilarityConfig, shingle_sets, union_sketch_overlap


def brute_force_dedup(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_size = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    shingles = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles.append(
            {
                tuple(words[n : n + shingle_size])
                for n in range(max(len(words) - shingle_size + 1, 1))
            }
            - {()}
        )
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(n, len(shingles[n]), root, n == root) for n, root in enumerate(roots)]


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def make_edge_case_corpus() -> list[str | None]:
    """Build edge cases, a long pair, a transitive chain, near-threshold clusters and boilerplate-heavy texts."""
    long_text = prose(1, 30_000)
    base = prose(2, 200)
    absent_base = prose(3, 300)
    boilerplate = prose(4, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two",
        "ÉCOLE",
        "école",
        long_text,
        replace_random_words(long_text, 0, 300),
        base,
        base.upper(),
    ]
    texts += [numbered_words(6 * step, 6 * step + 100) for step in range(12)]
    texts += [replace_random_words(base, seed, seed % 9) for seed in range(45)]
    texts += [
        replace_random_words(absent_base, seed, 3 + seed % 3) for seed in range(30)
    ]
    texts += [f"{boilerplate} {prose(100 + seed, 4 + 2 * seed)}" for seed in range(30)]
    texts += [prose(200 + seed, 60) for seed in range(20)]
    return random.Random(5).sample(texts, len(texts))


def test_connected_components_match_brute_force(spark):
    texts = make_edge_case_corpus()
    assert sorted_rows(
        find_near_duplicates(make_documents(spark, texts))
    ) == brute_force_dedup(texts, SimilarityConfig())


def test_clusters_larger_than_block_size_match_brute_force(spark, as_if_large):
    texts = make_edge_case_corpus()
    similarity = SimilarityConfig(3, 0.85)
    result_df = find_near_duplicates(
        make_documents(spark, texts), similarity, block_docs=4
    )
    assert sorted_rows(result_df) == brute_force_dedup(texts, similarity)


def test_similarity_threshold_is_inclusive(spark):
    spans = [(0, 102), (0, 87), (1000, 1102), (1000, 1086), (2000, 2022), (2000, 2019)]
    result_df = find_near_duplicates(
        make_documents(spark, [numbered_words(*span) for span in spans]),
        SimilarityConfig(3, 0.85),
    )
    assert [row[1:3] for row in sorted_rows(result_df)] == [
        (100, 0),
        (85, 0),
        (100, 2),
        (84, 3),
        (20, 4),
        (17, 4),
    ]


@pytest.fixture
def moved(monkeypatch) -> Counter:
    """Count the sketches sent to candidate filtering and the texts sent to exact verification."""
    counts = Counter()

    def count_and_call(key, step, df, *args):
        counts[key] += df.count()
        return step(df, *args)

    monkeypatch.setattr(
        near_dedup, "_sift", partial(count_and_call, "sketches", near_dedup._sift)
    )
    monkeypatch.setattr(
        near_dedup, "_confirm", partial(count_and_call, "texts", near_dedup._confirm)
    )
    return counts


def test_large_cluster_and_shared_boilerplate_scale_linearly(spark, moved):
    base, boilerplate = prose(1, 200), prose(2, 100)
    texts = [replace_random_words(base, seed, 1) for seed in range(600)] + [
        f"{boilerplate} {prose(10 + n, 40)}" for n in range(600)
    ]
    rows = sorted_rows(
        find_near_duplicates(make_documents(spark, texts), block_docs=16)
    )
    assert [row[2] for row in rows] == [0] * 600 + list(range(600, 1200))
    assert moved["sketches"] < 6 * len(texts) and moved["texts"] <= 2 * 600


def test_templated_texts_just_below_threshold_rarely_need_verification(spark, moved):
    template = numbered_words(0, 200).split()
    rng = random.Random(1)
    texts = [
        " ".join(
            f"{w}-{rng.randrange(4)}" if n % 16 == 8 else w
            for n, w in enumerate(template)
        )
        for _ in range(200)
    ]
    result_df = find_near_duplicates(make_documents(spark, texts), block_docs=32)
    assert (
        sorted_rows(result_df) == brute_force_dedup(texts, SimilarityConfig())
        and moved["texts"] < moved["sketches"] / 4
    )


def test_id_with_two_texts_merges_both_clusters(spark):
    text_a, text_b = prose(1, 100), prose(2, 90)
    docs = make_documents(
        spark,
        [text_a, text_a, text_b, text_b, None, replace_random_words(text_b, 1, 1), ""],
        [3, 5, 5, 9, 5, 11, 11],
    )
    assert {row[2:] for row in sorted_rows(find_near_duplicates(docs))} == {
        (3, True),
        (3, False),
    }


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [text, text, replace_random_words(text, 1, 1), text, other_text, None],
            [4, 4, 9, None, 5, 6],
        )
    )
    assignments = [
        (row[0], *row[2:]) for row in sorted_rows(find_near_duplicates(docs))
    ]
    assert assignments == [
        (4, 4, True),
        (4, 4, True),
        (5, 5, True),
        (6, 6, True),
        (9, 4, False),
        (None, None, True),
    ]
    deduped_rows = drop_near_duplicates(docs).orderBy("doc_id").collect()
    assert [row.doc_id for row in deduped_rows] == [None, 4, 5, 6] and all(
        map(untouched, deduped_rows)
    )


def test_union_sketch_uses_bottom_k_hashes_of_union():
    left, right = shingle_sets(
        pa.array([numbered_words(0, 900), numbered_words(300, 1200)]), 1
    )
    shared, sampled = union_sketch_overlap(left[:256], right[None, :256])
    assert (shared[0], sampled[0]) == (
        np.isin(np.union1d(left, right)[:256], np.intersect1d(left, right)).sum(),
        256,
    )
    assert shared[0] / 256 == pytest.approx(0.5, abs=0.1)


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.2, sketch_size=16)
