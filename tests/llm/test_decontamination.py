import re
from collections import Counter
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tastewatch.llm.decontamination import (
    MatchRule,
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    build_expected_rows,
    with_conflicting_columns,
)
from tests.shop import create_df

RANDOM = Random(1)
TEXTS = [
    *(generate_text(RANDOM, n) for n in (14, 30, 30, 60, 120)),
    "quix quax quox",
    "la di " * 12,
]
BENCHMARK_ITEMS = [
    *enumerate(TEXTS),
    (0, TEXTS[0]),
    (7, TEXTS[1]),
    (8, None),
    (9, " ?! "),
    (None, "no id for this very item"),
]


def replace_words(text, *positions):
    return " ".join(
        "changed" if n in positions else word for n, word in enumerate(text.split())
    )


def within(passage):
    return f"{generate_text(RANDOM, 40)} {passage} {generate_text(RANDOM, 25)}"


CONTAMINATED_TEXTS = [
    *map(within, TEXTS),
    TEXTS[0],
    within(TEXTS[1].upper().replace(" ", ",\n ")),
    within(replace_words(TEXTS[3], 0)),
    within(replace_words(TEXTS[4], 60)),
    TEXTS[4].rsplit(" ", 4)[0],
    within(TEXTS[0]) + " " + within(TEXTS[2]) + " " + TEXTS[0],
    f"{generate_text(RANDOM, 20_000)} {TEXTS[2]}",
    within("no id for this very item"),
]
CLEAN_TEXTS = [
    within(replace_words(TEXTS[1], 5, 15, 25)),
    within(TEXTS[3][:150]),
    within("quix quax"),
    within("la di " * 4),
]
CLEAN_ROWS = [
    *enumerate(CLEAN_TEXTS, 100),
    *make_edge_case_documents(n_long_words=2_000),
]
ROWS = [
    *enumerate(CONTAMINATED_TEXTS),
    (0, CONTAMINATED_TEXTS[0]),
    (None, CONTAMINATED_TEXTS[1]),
    *CLEAN_ROWS,
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_df(spark, items, "item_id long, text string")
    )


def get_shingles(text, shingle_size):
    words = re.findall(r"\w+", (text or "").lower())
    return [
        " ".join(words[n : n + shingle_size])
        for n in range(len(words) - shingle_size + 1)
    ]


def compute_simhash(shingles):
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_contamination_brute_force(rule):
    for item_id, item_text in set(BENCHMARK_ITEMS):
        shingle_size = min(rule.shingle_words, len(get_shingles(item_text, 1)))
        item_shingles = get_shingles(item_text, shingle_size)
        for doc_id, doc_text in set(ROWS) if shingle_size else ():
            doc_shingles, candidates = get_shingles(doc_text, shingle_size), []
            for start in (
                range(max(1, len(doc_shingles) - len(item_shingles) + 1))
                if set(item_shingles) & set(doc_shingles)
                else ()
            ):
                window = doc_shingles[start : start + len(item_shingles)]
                similarity = (Counter(window) & Counter(item_shingles)).total() / (
                    Counter(window) | Counter(item_shingles)
                ).total()
                if similarity >= rule.similarity:
                    candidates.append(
                        (
                            start,
                            similarity,
                            (
                                compute_simhash(window) ^ compute_simhash(item_shingles)
                            ).bit_count(),
                        )
                    )
            if matches := [
                match
                for match in candidates
                if rule.radius is None or match[2] <= rule.radius
            ]:
                yield doc_id, item_id, *max(matches, key=lambda match: match[1])


@pytest.mark.parametrize(
    "rule",
    [
        MatchRule(),
        MatchRule(radius=15),
        MatchRule(3, 0.5),
        MatchRule(3, 0.5, radius=9, broadcast_bytes=1_200),
    ],
    ids=["usual", "within a radius", "loose", "loose and in parts"],
)
def test_matches_agree_with_brute_force_search(spark, rule):
    assert_same_rows(
        find_benchmark_matches(
            documents(spark, ROWS), create_benchmark_df(spark), rule
        ),
        find_contamination_brute_force(rule),
    )


def test_finds_near_duplicates_regardless_of_simhash_distance(spark):
    # Replacing one word preserves at least 40 of an item's 45 shingles, for a Jaccard similarity of at least 0.8.
    items = [(n, generate_text(Random(n), 49)) for n in range(8)]
    rows = [
        (100 * n + position, replace_words(text, position))
        for n, text in items
        for position in range(49)
    ]
    matches = find_benchmark_matches(
        documents(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    assert_same_rows(
        [row[:2] for row in matches], [(doc_id, doc_id // 100) for doc_id, _ in rows]
    )
    assert max(row.distance for row in matches) > 15


def test_report_includes_every_row_and_its_matched_items(spark, assert_native):
    report = contamination_report(
        documents(spark, ROWS), create_benchmark_df(spark)
    ).collect()
    assert_same_rows(
        [row[:2] for row in report], [(row[0], row not in CLEAN_ROWS) for row in ROWS]
    )
    matches_by_doc_id = {row.doc_id: (row.item_ids, row.similarity) for row in report}
    assert [matches_by_doc_id[doc_id] for doc_id in (1, 12, 14, 100)] == [
        ([1, 7], 1),
        ([0, 2], 1),
        ([], 1),
        ([], 0),
    ]
    assert_native()


def test_drop_contaminated_keeps_clean_rows_unchanged(spark):
    rows = [(100, CONTAMINATED_TEXTS[0]), *CLEAN_ROWS]
    assert_same_rows(
        drop_contaminated(
            documents(spark, rows), create_benchmark_df(spark, BENCHMARK_ITEMS[:2])
        ),
        build_expected_rows(CLEAN_ROWS),
    )


def test_report_handles_empty_inputs(spark):
    assert contamination_report(
        documents(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS[:1])
    ).isEmpty()
    assert_same_rows(
        contamination_report(
            documents(spark, ROWS[:1]), create_benchmark_df(spark, [])
        ),
        [(0, False, [], 0.0)],
    )
