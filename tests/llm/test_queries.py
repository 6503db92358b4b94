"""Tests for the named queries and the pipeline on typical, edge-case and empty corpora."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    prose,
    untouched,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, column, sorted_rows
from yeartwo.llm import corpus, queries, queries_sql
from yeartwo.llm.vocabularies import tokenizer_path

DOCUMENT_QUERIES = [
    queries.mixture_rates,
    queries.packed_pieces,
    queries.exact_copies,
    queries.quality_verdicts,
    queries.near_copies,
    queries.document_tokens,
    queries.document_licenses,
    queries.document_languages,
]
PAGE_QUERIES = [queries.pages_without_boilerplate, queries.page_texts]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    docs = [(n, text, [None, "en"][n % 2], None, None) for n, text in enumerate(texts)]
    pages = [
        (n, [None, "http://a.test/", "junk"][n % 3], text)
        for n, text in enumerate(texts)
    ]
    labels = [(0, 1, 0), (1, None, None), (2, 0, None), (3, None, 1), (999, 1, 0)]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), docs, pages, labels)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


def read(folder, name: str):
    return pq.read_table(f"{folder}/{name}").to_pandas()


@pytest.mark.parametrize("tables", ["small", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.exact_copies, queries_sql.EXACT_DUPLICATES, id="exact_copies"
        ),
        pytest.param(
            queries.quality_verdicts,
            queries_sql.QUALITY_RULE_RESULTS,
            id="quality_verdicts",
        ),
        pytest.param(
            queries.near_copies, queries_sql.NEAR_DUPLICATES, id="near_copies"
        ),
        pytest.param(
            queries.top_collocations,
            queries_sql.TOP_COLLOCATIONS,
            id="top_collocations",
        ),
    ],
)
def test_query_matches_reference_sql(spark, request, query, statement, tables):
    folder = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        assert_same_rows(
            query(spark, folder), connection.sql(statement).to_arrow_table()
        )


@pytest.mark.parametrize(
    ("tables", "n_rows"),
    [("odd_corpus", 2 * len(EDGE_CASE_TEXTS)), ("empty_corpus", 0)],
)
def test_every_query_returns_all_input_ids(spark, request, tables, n_rows):
    folder = request.getfixturevalue(tables)
    with ThreadPoolExecutor(4) as pool:
        for result in pool.map(
            lambda query: query(spark, folder).toArrow(),
            DOCUMENT_QUERIES + PAGE_QUERIES,
        ):
            assert set(result[0].to_pylist()) == set(range(n_rows))


def test_language_id_is_accurate_on_holdout_set(spark, medium):
    predictions = (
        queries.document_languages(spark, medium)
        .toArrow()
        .to_pandas()
        .merge(read(medium, "documents.parquet"))
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.99


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        "secret" if zlib.crc32(str(n).encode()) % 3 == 1 else "en" for n in range(30)
    ]
    docs = [
        (n, prose(n, 30, "de" if label == "secret" else "en"), label, None, None)
        for n, label in enumerate(labels)
    ]
    assert set(
        column(
            queries.document_languages(spark, write_corpus(tmp_path, docs)), "lang_pred"
        )
    ) == {"en"}


def test_mixture_meets_domain_weights_by_downsampling_low_quality_and_toxic_docs(
    spark, medium
):
    mixture = queries.mixture_rates(spark, medium).toArrow().to_pandas()
    shares = {
        name: (mixture.rate * mixture.n_tokens)
        @ mixture[f"p_{name}"]
        / mixture.n_tokens.sum()
        for name in corpus.DOMAIN_WEIGHTS
    }
    assert shares == pytest.approx(corpus.DOMAIN_WEIGHTS, abs=2e-4)
    rates = (
        mixture.merge(read(medium, "labels.parquet"))
        .groupby(["quality", "toxic"])
        .rate.mean()
    )
    assert rates[1, 0] > 1 > 0.8 > rates[0, 0] and rates[1, 1] < 0.6


def test_license_report_counts_only_exact_base_phrases(spark, tmp_path):
    # The license notices are synthetic test data.
    texts = [
        "a CC-BY-NC b Under the MIT License; cc by nc",
        "under the MIT licence, all rights reserved",
        None,
    ]
    folder = write_corpus(
        tmp_path, [(n, text, None, None, None) for n, text in enumerate(texts)]
    )
    assert sorted_rows(queries.document_licenses(spark, folder)) == [
        (0, 12, 3, 1, 9, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (1, 7, 0, None, None, "", "all-rights-reserved,mit", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_token_report_counts_bytes_and_flags_only_docs_over_context_length(
    spark, tmp_path
):
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    texts = [" ".join(["the"] * 4096), " ".join(["the"] * 4097), "é😀", None]
    folder = write_corpus(
        tmp_path, [(n, text, None, None, None) for n, text in enumerate(texts)]
    )
    assert sorted_rows(queries.document_tokens(spark, folder)) == [
        (0, 16_383, 4096, False),
        (1, 16_387, 4097, True),
        (2, 6, len(tokenizer.encode("é😀")), False),
        (3, 0, 0, False),
    ]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    languages = [list(LANGUAGES)[n % 3] for n in range(90)]
    clean_docs = [
        (n, prose(n, 150, language), language) for n, language in enumerate(languages)
    ]
    # The insult is synthetic test data.
    toxic_docs = [
        (100 + n, f"{prose(100 + n, 150)} nincompoop", "en") for n in range(40)
    ]
    docs_to_drop = [
        (200, None, "en"),
        (201, "1 2 3", None),
        (202, clean_docs[0][1], "en"),
    ]
    docs_to_drop.append((203, replace_random_words(clean_docs[3][1], 1, 1), "en"))
    docs = [
        (*doc, None, None)
        for doc in [
            *clean_docs,
            (90, prose(90, 5000), None),
            *toxic_docs,
            *docs_to_drop,
        ]
    ]
    labels = [(doc[0], 1, 0) for doc in clean_docs[:80]] + [
        (doc[0], 1, 1) for doc in toxic_docs[:30]
    ]
    chunks = corpus_pipeline.run(
        spark, write_corpus(tmp_path, docs, labels=labels), str(tmp_path / "run")
    ).collect()

    remaining_ids = {doc[0] for doc in docs}
    for stage, removed_ids in (
        ("language_id", {200, 201}),
        ("exact_dedup", {202}),
        ("near_dedup", {203}),
    ):
        remaining_ids -= removed_ids
        stage_output = read(tmp_path / "run", stage)
        assert sorted(stage_output.doc_id) == sorted(remaining_ids)
        assert list(stage_output) == ["doc_id", "text", "lang", "source", "n_chars"]
    mixed_texts = read(tmp_path / "run", "mixing").set_index("doc_id").text
    word_counts = mixed_texts.str.split().str.len()
    assert mixed_texts.index.is_unique and sum(mixed_texts.index <= 90) >= 89
    assert word_counts[
        mixed_texts.index >= 100
    ].sum() / word_counts.sum() == pytest.approx(
        corpus.DOMAIN_WEIGHTS["toxic"], abs=0.03
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(corpus.TRAINING_TOKENIZER))
    token_ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for n, text in mixed_texts.items()
    }
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    assert all(
        c.ids_crc32
        == zlib.crc32(token_ids[c.doc_id][c.start : c.start + c.length].tobytes())
        for c in chunks
    )


def test_stages_handle_edge_cases_duplicate_rows_and_conflicting_columns(
    spark, odd_corpus
):
    texts = [*EDGE_CASE_TEXTS, *[prose(1, 50)] * 3, prose(2, 120_000)]
    ids = [*range(len(EDGE_CASE_TEXTS)), 77, 77, None, 78]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids).selectExpr("*", "'en' AS lang")
    )
    with ThreadPoolExecutor(4) as pool:
        *filtered, chunks = pool.map(
            lambda stage: stage[1](spark, docs, odd_corpus).collect(),
            corpus_pipeline.STAGES,
        )
    assert all(rows and all(map(untouched, rows)) for rows in filtered)
    assert all(texts[-1] in {row.text for row in rows} for rows in filtered[:3])
    assert {chunk.doc_id for chunk in chunks} == set(column(docs, "doc_id"))


def test_language_id_without_labels_keeps_texts_containing_letters(spark, odd_corpus):
    texts = [prose(1, 50), "课程", None, "", "12 -- !!"]
    docs = with_conflicting_columns(
        make_documents(spark, texts).selectExpr("*", "CAST(NULL AS string) AS lang")
    )
    rows = corpus_pipeline.identify_language(spark, docs, odd_corpus).collect()
    assert [row.text for row in rows] == texts[:2] and all(map(untouched, rows))


def test_empty_corpus_returns_no_sequences_and_restores_session_config(
    spark, empty_corpus
):
    spark.conf.unset(corpus_pipeline.BATCH_SETTING)
    sequences = corpus_pipeline.run(spark, empty_corpus, padded=True)
    assert sequences.isEmpty() and "n_padding" in sequences.columns
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING, None) is None


def test_padding_preserves_packed_chunks(spark, odd_corpus):
    docs = make_documents(spark, [prose(n, 200 * n) for n in range(6)])
    sequences = {
        row.sequence_id: row
        for row in corpus_pipeline.pack_and_pad(spark, docs, odd_corpus).collect()
    }
    assert all(
        len(row.token_ids) == 4 * 2048 or row.n_tokens.bit_count() == 1
        for row in sequences.values()
    )
    for chunk in corpus_pipeline.pack_sequences(spark, docs, odd_corpus).collect():
        assert (
            sequences[chunk.sequence_id]
            .token_ids[4 * chunk.offset :]
            .startswith(chunk.token_ids)
        )
