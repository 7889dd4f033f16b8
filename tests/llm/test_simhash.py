from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tastewatch.llm.simhash import (
    SimHashRule,
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
    generate_text,
    rank_of,
)
from tests.shop import create_df

RANDOM = Random(2)
LONG_TEXT = generate_text(RANDOM, 400)
TEXTS = [
    *(f"{LONG_TEXT} {generate_text(RANDOM, n)}" for n in range(25)),
    *(generate_text(RANDOM, 50) for _ in range(20)),
    *(
        "Two WORDS",
        "two\t\r\nwords",
        "É é",
        "é é",
        "a\xa0b c",
        "a b c",
        "x y z x y z x y z q",
    ),
]
ROWS = [*enumerate(TEXTS, -5), *make_edge_case_documents(n_long_words=5_000)]


def compute_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[n : n + 3]), 42)
        for n in range(max(len(words) - 2, bool(words)))
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return int(np.uint64(bits).astype(np.int64))


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.fixture(scope="module")
def expected():
    doc_fingerprints = [(doc_id, compute_fingerprint(text)) for doc_id, text in ROWS]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints, 3)
    )
    assert max(map(len, components.values())) > 5
    return [
        (
            *row,
            min(
                (
                    other_id
                    for other_id, fingerprint in doc_fingerprints
                    if fingerprint in components[row[1]]
                ),
                key=rank_of,
            ),
        )
        for row in doc_fingerprints
    ]


def test_groups_match_all_pairs_comparison(spark, expected):
    assert_same_rows(near_duplicate_groups(documents(spark, ROWS)), expected)


def test_keeps_one_row_per_group_with_all_columns(spark, expected):
    deduped_rows = rows_of(drop_near_duplicates(documents(spark, ROWS)))
    representatives = {row for row in expected if row[0] == row[2]}
    assert_same_rows(
        [
            (doc_id, compute_fingerprint(text), doc_id)
            for doc_id, text, *_ in deduped_rows
        ],
        representatives,
    )
    assert {row[2:] for row in deduped_rows} == {CONFLICTING_COLUMN_NAMES}


@pytest.mark.parametrize(
    "rule",
    [SimHashRule(bucket_limit=40), SimHashRule(max_distance=6)],
    ids=["split", "wide"],
)
def test_dense_cluster_preserves_connectivity_with_few_edges(spark, rule):
    rng = Random(3)
    centre = np.uint64(rng.getrandbits(64))
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        for _ in range(400)
    )
    fingerprints = {
        int((centre ^ np.uint64(mask)).astype(np.int64)) for mask in flip_masks
    }
    edges = rows_of(
        find_hamming_edges(
            create_df(spark, zip(fingerprints), "fingerprint long"), rule
        )
    )
    pairs = find_near_duplicate_pairs(fingerprints, rule.max_distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert len(set(edges)) < len(pairs) / 2


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
