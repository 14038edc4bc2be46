"""Tests that SimHash fingerprints match a reference implementation and that BK-tree search misses no edges."""

import random

import numpy as np
import pytest
import xxhash

from crowdlens.llm import queries
from crowdlens.llm.kernels import hamming
from crowdlens.llm.near_duplicates import (
    build_bucket_masks,
    drop_near_duplicates,
    group_near_duplicates,
    find_hamming_edges,
)
from tests.llm.support import collect_by_id, random_text

ALL_BITS = 2**64 - 1


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle, seed=42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def reference_connected_components(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {vertex: min(component) for vertex, component in components.items()}


def close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= radius
    ]


def make_chained_fingerprints(count, seed):
    """Generate signed fingerprints by repeatedly flipping a few bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, ALL_BITS]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted(set(np.uint64(fingerprints).view(np.int64).tolist()))


def test_bk_tree_finds_exactly_the_pairs_within_radius():
    fingerprints = np.array(make_chained_fingerprints(500, 0))
    buckets = fingerprints % 3
    forest = hamming.build_forest(buckets, fingerprints)
    parents, edge_distances = np.divmod(forest.slots[forest.slots >= 0], 65)
    bit_diffs = forest.fingerprints[parents] ^ forest.fingerprints[forest.slots >= 0]
    assert [
        (bit_diff & ALL_BITS).bit_count() for bit_diff in bit_diffs.tolist()
    ] == edge_distances.tolist()
    actual = np.hstack(
        list(hamming.search(forest, buckets, fingerprints, 4))
    ).T.tolist()
    expected = [
        [a, b]
        for a, b in close_pairs({fp: fp for fp in fingerprints.tolist()}, 4)
        if a != b and a % 3 == b % 3
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("count", [10, 10**8, 10**12])
def test_similar_fingerprints_share_bucket_at_any_corpus_size(count):
    rng = random.Random(0)
    masks = build_bucket_masks(count, 3)
    for _ in range(2_000):
        bit_diff = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(bit_diff & mask == 0 for mask in masks)


@pytest.mark.parametrize(("block_nodes", "broadcast_nodes"), [(4096, 10**6), (40, 0)])
def test_edges_yield_same_components_as_brute_force(
    table, as_if_large, block_nodes, broadcast_nodes
):
    fingerprints = make_chained_fingerprints(700, block_nodes)
    df = table([(fp,) for fp in fingerprints], "fingerprint bigint")
    edges = find_hamming_edges(
        df, len(fingerprints), 3, block_nodes, broadcast_nodes
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, close_pairs({fp: fp for fp in fingerprints}, 3)
    )


def test_handles_short_and_null_texts(corpus):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one  TWO",
        "one two",
        "É x y z",
        "é x y z",
        "a b a b a b",
        random_text(50_000, 0),
    ]
    actual = collect_by_id(
        group_near_duplicates(corpus(texts)), "fingerprint", "component_id"
    )
    assert [actual[doc_id][0] & ALL_BITS for doc_id in range(len(texts))] == [
        simhash(text) for text in texts
    ]
    assert [actual[doc_id][1] for doc_id in range(len(texts))] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
    ]


def test_deduplication_keeps_exactly_one_row_per_group(table):
    text = random_text(3_000, 1)
    other_text = random_text(30, 2)
    rows = [
        (None, text),
        (7, text + " end"),
        (4, text),
        (4, text),
        (None, other_text),
        (None, other_text),
        (4, "apart"),
    ]
    deduplicated_rows = drop_near_duplicates(
        table(rows, "doc_id bigint, text string")
    ).collect()
    assert len(deduplicated_rows) == 3
    assert set(deduplicated_rows) == {(4, text), (None, other_text), (4, "apart")}


def test_query_matches_brute_force_on_generated_documents(spark, data_dir, stored):
    fingerprints = {doc_id: simhash(text) for doc_id, text in stored().items()}
    components = reference_connected_components(
        fingerprints, close_pairs(fingerprints, 3)
    )
    actual = collect_by_id(
        queries.near_duplicate_groups(spark, data_dir), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{fp:016x}", components[doc_id])
        for doc_id, fp in fingerprints.items()
    }
