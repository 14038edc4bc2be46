"""Tests that decontamination flags exactly the words covered by a benchmark n-gram."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from crowdlens.llm import queries
from crowdlens.llm.decontamination import Benchmark
from crowdlens.llm.kernels import windows
from tests.llm.support import collect_by_id, random_text, sha256
from tests.support import get_executed_plan

ITEM_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower())
    )


def brute_force_contamination(texts, items, window_size=13):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window_size + 1, min(len(words), 1))):
            item_ids_by_ngram[words[start : start + window_size]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]] - {
                        None
                    }
        yield len(words), sorted(hit_positions), sorted(map(str, matched_ids)), 0 < len(
            hit_positions
        ) >= len(words) / 20


@pytest.mark.parametrize("shard_bytes", [10**6, 250])
def test_scan_matches_brute_force_with_one_or_many_shards(corpus, table, shard_bytes):
    rng = random.Random(1)

    def make_text(max_words):
        words = rng.choices("aAbcdéÉ7", k=rng.randint(3, max_words))
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [
        *((item_id, make_text(9)) for item_id in range(30)),
        (3, make_text(9)),
        (None, "a a"),
        (40, None),
        (41, "?"),
    ]
    items += items[:5]
    texts = [None, "", "a", "a", *(make_text(120) for _ in range(150))]
    result_df = Benchmark(
        table(items, ITEM_SCHEMA), window_words=4, shard_bytes=shard_bytes
    ).find_in(corpus(texts))
    expected = dict(enumerate(brute_force_contamination(texts, items, 4)))
    assert (
        collect_by_id(result_df, "n_words", "hit_words", "items", "contaminated")
        == expected
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(windows, "_MULTIPLIER", np.uint64(0))
    index = windows.build_benchmark_index(
        pa.array(["1", "2"]), pa.array([b"a b z", b"b a z"]), 3
    )
    assert windows.scan(pa.array([b"a a z", b"b a z", b"a b z"]), index)[
        "items"
    ].to_pylist() == [[], ["2"], ["1"]]


def test_removes_contaminated_documents_or_passages(corpus, table):
    item = random_text(13, 0)
    texts = [
        f"{random_text(247, 1)} {item}",
        f"{random_text(248, 1)} {item}",
        f"é: {item.upper()}, {item}. Fin",
    ]
    texts += [None, random_text(90_000, 2)]
    benchmark = Benchmark(table([(1, item)], ITEM_SCHEMA))
    clean_df = benchmark.remove_documents(corpus(texts))
    assert collect_by_id(clean_df, "text") == {
        doc_id: texts[doc_id] for doc_id in (1, 3, 4)
    }
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    )
    expected_texts = [
        f"{random_text(247, 1)} ",
        f"{random_text(248, 1)} ",
        "é: . Fin",
        *texts[3:],
    ]
    assert collect_by_id(benchmark.remove_passages(corpus(texts)), "text") == dict(
        enumerate(expected_texts)
    )


def test_empty_benchmark_has_no_matches(corpus, table):
    assert collect_by_id(
        Benchmark(table([], ITEM_SCHEMA)).find_in(corpus(["a b"])), "n_words", "n_hit"
    ) == {0: (2, 0)}


def test_query_matches_brute_force_on_generated_documents(spark, data_dir, stored):
    texts = stored()
    result_df = queries.benchmark_overlap(spark, data_dir)
    expected = [
        (n_words, len(hits), len(items), sha256(",".join(items)), contaminated)
        for n_words, hits, items, contaminated in brute_force_contamination(
            texts.values(), stored("benchmark", "item_id").items()
        )
    ]
    assert collect_by_id(result_df, *result_df.columns[1:]) == dict(
        zip(texts, expected)
    )
