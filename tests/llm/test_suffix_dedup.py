import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastewatch.llm.kernels.tiles import find_tiles
from tastewatch.llm.suffix_dedup import (
    _repeated_ranges,
    drop_repeated_substrings,
    rank_windows,
)
from tests.compare import assert_same_rows
from tests.explain import count_shuffles
from tests.llm.corpus import documents, make_edge_case_documents, generate_text, rank_of
from tests.shop import create_df

RANDOM = Random(5)
PASSAGE = generate_text(RANDOM, 80)
ASCII = "".join(RANDOM.choices("abcdefgh", k=200))
TEXTS = [
    *(
        f"{generate_text(RANDOM, n)} {PASSAGE[n : 200 + 9 * n]} {generate_text(RANDOM, 9)}"
        for n in range(40)
    ),
    *(
        ASCII,
        f"<{ASCII[:49]}>",
        f"<{ASCII[60:110]}>",
        ASCII[150:] + ASCII[:50],
        ASCII[:25],
        ASCII[25:50],
    ),
    *(
        "z" * 300,
        "z" * 70,
        "xy" * 90,
        "yx" * 30,
        "é" * 25 + "è",
        "é" * 26,
        generate_text(RANDOM, 20) * 3,
    ),
    *("".join(RANDOM.choices("ab", weights=(30, 1), k=400)) for _ in range(9)),
]
EDGE_CASE_DOCS = make_edge_case_documents(n_long_words=12_000)
ROWS = [
    *enumerate(TEXTS, -3),
    *EDGE_CASE_DOCS,
    (2_000, EDGE_CASE_DOCS[5][1].replace("zozo", "?")),
    (910, EDGE_CASE_DOCS[6][1] + "!"),
]


def deduplicate_brute_force(rows, window):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(encoded, key=lambda row: rank_of(row[0])):
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_doc_by_window[data[start : start + window]] != doc_id:
                removal_mask[start : start + window] = b"x" * window
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@pytest.mark.parametrize(
    ("window", "bucket_tiles"), [(50, 2_000), (50, 4), (67, 20), (7, 100)]
)
def test_removed_bytes_match_brute_force(spark, window, bucket_tiles):
    result = drop_repeated_substrings(
        documents(spark, ROWS), window, bucket_tiles
    ).collect()
    assert_same_rows(result, deduplicate_brute_force(ROWS, window))


def test_duplicate_rows_are_searched_once_and_share_the_result(spark):
    rows = [(1, ASCII[:120]), *[(2, ASCII[40:])] * 200]
    assert_same_rows(
        drop_repeated_substrings(documents(spark, rows)).collect(),
        deduplicate_brute_force(rows, 50),
    )
    ranges = _repeated_ranges(documents(spark, rows), 50, 2_000).first().ranges
    assert len(ranges) == len(set(ranges))


def test_ranks_windows_in_bucket_by_byte_order_with_one_shuffle(spark):
    contents = [bytes(RANDOM.choices(b"ab", weights=(25, 1), k=70)) for _ in range(12)]
    rows = [
        (doc_id, 0, 1, True, 0, 70, content) for doc_id, content in enumerate(contents)
    ]
    tiles_df = create_df(
        spark,
        rows,
        "id long, digest long, bucket long, salted boolean, start int, size int, bytes binary",
    )
    ranked_df = rank_windows(tiles_df.repartition(2, "bucket"), 50)
    assert count_shuffles(ranked_df) == 1
    windows = {
        (doc_id, offset): content[offset : offset + 50]
        for doc_id, content in enumerate(contents)
        for offset in range(21)
    }
    sorted_windows = sorted(windows.values())
    expected = [
        (*position, sorted_windows.index(window) + 1)
        for position, window in windows.items()
    ]
    assert_same_rows(ranked_df.select("id", "offset", "rank"), expected)


@settings(deadline=None)
@given(
    st.lists(st.text("abé", max_size=120), min_size=1, max_size=6), st.integers(1, 60)
)
def test_every_window_is_in_one_tile_and_equal_windows_have_equal_anchors(
    texts, window
):
    docs = pa.record_batch(
        {"id": range(len(texts)), "digest": range(len(texts)), "text": texts}
    )
    encoded = [text.encode() for text in texts]
    anchors = {}
    positions = []
    for tile in (
        tile for batch in find_tiles(window, [docs]) for tile in batch.to_pylist()
    ):
        for start in range(tile["start"], tile["start"] + tile["size"] - window + 1):
            positions.append((tile["id"], start))
            assert (
                anchors.setdefault(
                    encoded[tile["id"]][start : start + window], tile["anchor"]
                )
                == tile["anchor"]
            )
    assert positions == [
        (doc_id, start)
        for doc_id, data in enumerate(encoded)
        for start in range(len(data) - window + 1)
    ]


def test_empty_input_returns_empty_result(spark):
    assert drop_repeated_substrings(documents(spark, [])).isEmpty()
