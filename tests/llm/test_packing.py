import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import column, executed_plan
from yeartwo.llm.packing import (
    best_fit_decreasing,
    pack_documents,
    pad_sequences,
    unpack_sequences,
)
from yeartwo.llm.pre_tokens import CachingEncoder
from yeartwo.llm.vocabularies import read_tokenizer, tokenizer_path


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("byte_bpe_50k.json")


@given(st.data(), st.integers(1, 40))
def test_best_fit_decreasing_matches_linear_scan(data, window):
    lengths = data.draw(st.lists(st.integers(1, window), max_size=60))
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= window), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    bins = best_fit_decreasing(lengths, window)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert sorted(sum(lengths[item] for item in items) for items in bins) == sorted(
        bin_loads
    )


@pytest.mark.parametrize("pool_tokens", [1_000_000, 2000])
def test_pack_and_unpack_round_trips_every_document(spark, path, pool_tokens):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 40_000),
        "a" + " a" * 126,
        *[prose(n, n) for n in range(60)],
    ]
    sequences = pack_documents(
        make_documents(spark, texts),
        path,
        end_id=1,
        window=128,
        pool_tokens=pool_tokens,
    )
    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    chunks = unpack_sequences(sequences).collect()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(tokens_by_doc[chunk.doc_id]) and chunk.length == min(
            chunk.doc_tokens - chunk.start, 128
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert tokens_by_doc == {n: [*ids, 1] for n, ids in enumerate(encoded)}
    assert max(sequence_lengths.values()) == 128 and "Exchange" not in executed_plan(
        sequences
    )


def test_padding_overhead_is_below_one_percent(spark, path):
    rng = random.Random(1)
    docs = make_documents(
        spark, [prose(n, int(rng.lognormvariate(5, 1))) for n in range(600)]
    ).coalesce(1)
    assert (
        np.mean(column(pack_documents(docs, path, end_id=1), "n_tokens")) > 0.99 * 2048
    )


@pytest.mark.parametrize(
    ("n_tokens", "n_padding"), [(1, 0), (3, 13), (8, 0), (15, 1), (16, 0)]
)
def test_pads_to_window_unless_length_is_power_of_two(spark, path, n_tokens, n_padding):
    text = " a" * (n_tokens - 1)
    [sequence] = pad_sequences(
        pack_documents(make_documents(spark, [text]), path, end_id=1, window=16),
        50256,
        window=16,
    ).collect()
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == [
        *ids,
        1,
        *[50256] * n_padding,
    ]
    assert (sequence.n_tokens, sequence.n_padding) == (n_tokens, n_padding)


def test_duplicate_rows_null_ids_and_ties_are_packed_in_input_order(spark, path):
    docs = with_conflicting_columns(
        make_documents(spark, ["a", "a", "b"], [7, 7, None])
    ).coalesce(1)
    [sequence] = pack_documents(docs, path, end_id=1).collect()
    assert [(chunk.doc_id, chunk.offset) for chunk in sequence.pieces] == [
        (7, 0),
        (7, 2),
        (None, 4),
    ]


def test_caching_encoder_matches_tokenizer_across_unicode_when_cache_overflows(path):
    encoder = CachingEncoder(read_tokenizer(path), max_entries=500)
    tokenizer = Tokenizer.from_file(path)
    for start in [*range(0, 0xD800, 64), *range(0xE000, 0x34000, 64)]:
        text = "".join(
            f"{chr(code_point)}'s {chr(code_point)}  the "
            for code_point in range(start, start + 64)
        )
        assert (
            encoder.encode([text.encode()])[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
