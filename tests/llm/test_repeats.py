"""Test prefix-doubling substring deduplication against a brute-force reference."""

import random
from itertools import groupby

import pytest

from crowdlens.llm import queries
from crowdlens.llm.repeats import remove_repeats
from tests.llm.support import collect_by_id, random_text, sha256


def brute_force_remove_repeats(texts, min_bytes):
    """Return the byte length, removed spans and retained bytes of each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removed_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removed_mask.__getitem__
            )
            if is_removed
        ]
        retained = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append((len(data), [(run[0], run[-1] + 1) for run in runs], retained))
    return results


def assert_matches_brute_force(corpus, texts, min_bytes, **options):
    actual = collect_by_id(
        remove_repeats(corpus(texts), min_bytes=min_bytes, **options),
        "n_bytes",
        "removed",
        "kept",
        "n_removed",
    )
    for doc_id, (n_bytes, spans, retained) in enumerate(
        brute_force_remove_repeats(texts, min_bytes)
    ):
        assert actual[doc_id] == (n_bytes, spans, retained, n_bytes - len(retained))


def make_overlapping_texts(count, seed):
    """Generate texts from substrings of one another to produce overlapping and chained duplicates."""
    rng = random.Random(seed)
    texts = [random_text(80, seed)]
    for i in range(count):
        fragments = []
        for source in rng.choices(
            [*texts, random_text(30, seed + i + 1), "é€😀" * 20], k=rng.randint(1, 5)
        ):
            start = rng.randrange(len(source))
            fragments.append(source[start : start + rng.randint(1, 260)])
        texts.append("".join(fragments))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block_runs", [7, 40_000])
def test_overlapping_duplicates(corpus, as_if_large, block_runs):
    assert_matches_brute_force(
        corpus, make_overlapping_texts(300, block_runs), 100, block_runs=block_runs
    )


@pytest.mark.parametrize(("size", "seed_bytes"), [(13, 3), (1, 32)])
def test_small_alphabet_with_heavy_duplication(corpus, size, seed_bytes):
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(80)]
    assert_matches_brute_force(
        corpus, texts, size, seed_bytes=seed_bytes, block_runs=500
    )


def test_boundary_length_periodic_duplicate_and_long_texts(corpus):
    passage = random_text(60, 1)
    long_text = random_text(40_000, 2)
    texts = [
        *(None, "", "short", "short", passage),
        *(f"<{passage[:99]}>", f"({passage[7:107]})", passage[:60], passage[60:120]),
        *("a" * 100, "a" * 101, "b" * 101, "xyz" * 3_000),
        *(
            long_text + passage + long_text[65_000:66_000],
            long_text[::-1],
            long_text[65_400:65_700],
        ),
        *[passage] * 40,
    ]
    assert_matches_brute_force(corpus, texts, 100)


def test_duplicate_and_null_keys(table):
    passage = random_text(40, 3)
    docs = table(
        [(None, passage), (5, passage), (5, passage), (9, passage)],
        "doc_id bigint, text string",
    )
    removed_counts = sorted(
        (row.doc_id or 99, row.n_removed) for row in remove_repeats(docs).collect()
    )
    assert removed_counts == [(5, 0), (5, 0), (9, len(passage)), (99, len(passage))]


def test_repeat_removal_query_on_generated_data(spark, data_dir, stored):
    texts, original_conf = stored(), spark.conf.getAll
    reference = brute_force_remove_repeats(texts.values(), 100)
    expected = [
        (n_bytes, n_bytes - len(retained), len(spans), sha256(retained))
        for n_bytes, spans, retained in reference
    ]
    actual = collect_by_id(
        queries.repeat_removal(spark, data_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == dict(zip(texts, expected))
    assert spark.conf.getAll == original_conf
