"""Tests for token counting against reference counts from the tokenizers library."""

import random

import pytest
from tokenizers import Tokenizer

from tallyfit.llm import queries
from tallyfit.llm.token_counts import count_merges, token_count
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_long_text,
    generate_random_texts,
)


def reference_token_counts(path, texts):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch_fast(
        texts, add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def test_query_matches_reference_tokenizer(
    spark, sample_dir, sample_documents, byte_tokenizer
):
    counts = reference_token_counts(
        byte_tokenizer, [doc["text"] for doc in sample_documents]
    )
    expected = [
        (doc["doc_id"], len((doc["text"] or "").encode()), count, count > 1024)
        for doc, count in zip(sample_documents, counts)
    ]
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == sorted(expected)


def test_edge_case_counts_match_reference_tokenizer(spark, byte_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_random_texts(5000),
        generate_long_text(),
        "ab" * 100_000,
    ]
    docs = create_documents_df(spark, [(None, text) for text in texts])
    actual = docs.select(
        token_count(spark, "text", f"file://{byte_tokenizer}")
    ).collect()
    assert [count for (count,) in actual] == reference_token_counts(
        byte_tokenizer, texts
    )


def test_heap_based_merge_count_matches_naive_bpe():
    pairs = [
        ("a", "a"),
        ("b", "a"),
        ("aa", "b"),
        ("a", "b"),
        ("ba", "aa"),
        ("aa", "aa"),
    ]
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    rng = random.Random(0)
    for _ in range(2000):
        symbols = rng.choices("ab", k=rng.randint(0, 14))
        word = "".join(symbols)
        while candidates := [
            (ranks[pair], index)
            for index, pair in enumerate(zip(symbols, symbols[1:]))
            if pair in ranks
        ]:
            index = min(candidates)[1]
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        assert len(word) - count_merges(word, ranks) == len(symbols)


def test_rejects_non_byte_level_tokenizer(spark, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        token_count(spark, "text", word_tokenizer)


def test_empty_input_returns_no_rows(spark, byte_tokenizer):
    assert (
        create_documents_df(spark, [])
        .select(token_count(spark, "text", byte_tokenizer))
        .collect()
        == []
    )
