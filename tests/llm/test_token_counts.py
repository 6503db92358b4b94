import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    untouched,
    with_conflicting_columns,
)
from tests.support import column, executed_plan
from yeartwo.errors import MissingInputError
from yeartwo.llm.token_counts import count_tokens, frequent_pre_tokens
from yeartwo.llm.vocabularies import tokenizer_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def reference_token_counts(name: str, texts: list[str | None]) -> list[int]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    fragments = [*"    \n\r\t  ▁　é课😀.'1", "the", "ing", "'s", "<s>", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        prose(0, 120_000),
        *[prose(n, 50, "fr") for n in range(30)],
    ]


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_full_text_tokenization(spark, name):
    texts = make_edge_case_texts()
    counts_df = count_tokens(
        make_documents(spark, texts).coalesce(2), tokenizer_path(name)
    )
    assert column(counts_df, "n_tokens") == reference_token_counts(name, texts)


def test_small_cache_and_lookup_table_from_another_corpus_do_not_affect_counts(spark):
    lookup_table = frequent_pre_tokens(
        make_documents(spark, ["x the the the of of once"]),
        tokenizer_path(SENTENCEPIECE_MODEL),
        size=1,
    )
    assert lookup_table[["count", "n_tokens"]].tolist() == [(3, 1)]
    texts = make_edge_case_texts()
    counts_df = count_tokens(
        make_documents(spark, texts),
        tokenizer_path(SENTENCEPIECE_MODEL),
        frequent=lookup_table,
        cache_entries=5,
    )
    assert column(counts_df, "n_tokens") == reference_token_counts(
        SENTENCEPIECE_MODEL, texts
    ) and "Exchange" not in executed_plan(counts_df)


def test_handles_duplicate_rows_and_conflicting_columns(spark):
    rows = count_tokens(
        with_conflicting_columns(make_documents(spark, ["a b"] * 3, [1, 1, None])),
        tokenizer_path(SENTENCEPIECE_MODEL),
    ).collect()
    assert [row.n_tokens for row in rows] == [2, 2, 2] and all(
        untouched(row, "n_tokens") for row in rows
    )


def test_missing_tokenizer_error_includes_filename(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.model"):
        count_tokens(
            make_documents(spark, ["a"]), tokenizer_path("absent.model", str(tmp_path))
        )
