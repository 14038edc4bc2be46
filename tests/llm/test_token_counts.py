"""Test that token counts match the reference tokenizer and only distinct cache misses are encoded."""

import os
from dataclasses import replace

import pytest
import sentencepiece
import tokenizers

from crowdlens.llm import queries
from crowdlens.llm.token_counts import TokenCountCache, Tokenizer
from tests.llm.support import collect_by_id, random_text
from tests.support import get_shuffle_write_bytes

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
SAMPLE_TEXTS = [
    None,
    "",
    " ",
    "a  b\n",
    "a b",
    "a b",
    "<s> <|endoftext|>",
    "ñ",
    "n\N{COMBINING TILDE}",
    random_text(9_000, 0),
]


def make_reference_token_counter(filename):
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    if filename == PIECES:
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_two_tokenizers_share_cache_directory(spark, corpus, tmp_path):
    for filename in (PIECES, BYTES):
        cache, count_tokens = TokenCountCache(
            spark, str(tmp_path), Tokenizer.load(filename)
        ), make_reference_token_counter(filename)
        expected = [
            (len((text or "").encode()), count_tokens(text or ""))
            for text in SAMPLE_TEXTS
        ]
        assert collect_by_id(
            cache.count(corpus(SAMPLE_TEXTS)), "n_bytes", "n_tokens"
        ) == dict(enumerate(expected))
        assert cache.entries().count() == len(SAMPLE_TEXTS) - 2


def test_encodes_only_cache_misses_and_tolerates_duplicate_entries(
    spark, corpus, tmp_path, as_if_large
):
    tokenizer = Tokenizer.load(PIECES)
    cache = TokenCountCache(spark, str(tmp_path), tokenizer)
    cached_count = collect_by_id(cache.count(corpus(["old text"])), "n_tokens")[0]
    cache.entries().write.parquet(cache.path, mode="append")
    stub_tokenizer = replace(
        tokenizer, count=lambda texts, encoder: {"n_tokens": [-1] * len(texts)}
    )
    reopened_cache = TokenCountCache(spark, str(tmp_path), stub_tokenizer)
    assert collect_by_id(
        reopened_cache.count(corpus(["old text", "new", "new"])), "n_tokens"
    ) == {0: cached_count, 1: -1, 2: -1}
    assert reopened_cache.entries().count() == 3


def test_single_cache_miss_does_not_shuffle_cached_texts(
    spark, corpus, tmp_path, as_if_large
):
    cache = TokenCountCache(spark, str(tmp_path), Tokenizer.load(PIECES))
    texts = [random_text(1_000, seed) for seed in range(100)]
    cache.count(corpus(texts[:-1]))
    bytes_before = get_shuffle_write_bytes(spark)
    assert collect_by_id(cache.count(corpus(texts)), "n_tokens") == dict(
        enumerate(map(make_reference_token_counter(PIECES), texts))
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < sum(map(len, texts)) / 5


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="tiktoken"):
        Tokenizer.load("byte_bpe_50k.tiktoken")


def test_token_counts_query_on_generated_data(spark, data_dir, stored):
    count_tokens = make_reference_token_counter(PIECES)
    expected = {
        doc_id: (len(text.encode()), n := count_tokens(text), n > 4096)
        for doc_id, text in stored().items()
    }
    assert (
        collect_by_id(
            queries.token_counts(spark, data_dir), "n_bytes", "n_tokens", "over_limit"
        )
        == expected
    )
