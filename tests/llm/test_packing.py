import math
from collections import Counter
from itertools import chain, combinations_with_replacement
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastewatch.llm.kernels.cutting_stock import (
    best_configurations,
    pack_best_fit_decreasing,
    plan_bins,
)
from tastewatch.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tastewatch.llm.queries import PACKING_TOKENIZER
from tastewatch.llm.tokenizer import TokenizerFile
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    unpack_token_ids,
    make_edge_case_documents,
    generate_text,
    tokenize_texts,
    with_conflicting_columns,
)
from tests.shop import create_df


def build_histogram(counts, capacity):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


@settings(deadline=None, max_examples=30)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_allocates_one_slot_per_piece(counts):
    slot_counts = Counter()
    for configuration, n_bins in plan_bins(build_histogram(counts, 40)).items():
        assert 0 < sum(configuration) <= 40 and n_bins > 0
        for length in configuration:
            slot_counts[length] += n_bins
    assert slot_counts == counts


def test_plan_is_near_optimal_on_best_fit_worst_case():
    counts = build_histogram({51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100)
    assert pack_best_fit_decreasing(counts, Counter()).total() == 11_000
    assert 9_000 <= plan_bins(counts).total() <= 9_010


def test_typical_lengths_need_minimal_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 0.9, 100_000).astype(int) % 1024 + 1
    )
    assert (
        plan_bins(np.bincount(lengths, minlength=1025)).total()
        <= 1.0002 * lengths.sum() / 1024
    )


def test_pricing_finds_highest_value_configuration_for_each_length():
    prices = np.array([0, 0, 0.15, 0.31, 0, 0.42, 0, 0.7, 0, 0, 0, 0.8])
    lengths = np.flatnonzero(prices)
    feasible = [
        configuration
        for n in range(1, 6)
        for configuration in combinations_with_replacement(lengths, n)
        if sum(configuration) <= 11
    ]
    for length, best in zip(lengths, best_configurations(prices), strict=True):
        assert best[::-1] in feasible and length in best
        assert prices[list(best)].sum() == pytest.approx(
            max(prices[list(c)].sum() for c in feasible if length in c)
        )


def test_packs_every_token_once_and_splits_only_long_documents(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(7)
    tokenizer_file = TokenizerFile.named(PACKING_TOKENIZER, 2)
    capacity = 64
    boundary_rows = [(-n, " a" * n) for n in (63, 64, 127)]
    rows = [
        *make_edge_case_documents(),
        *boundary_rows,
        *((n, generate_text(rng, rng.randint(1, 40))) for n in range(300)),
    ]
    pieces_df = with_conflicting_columns(
        split_into_pieces(documents(spark, rows), tokenizer_file, capacity)
    )
    packed_df = pack_pieces(pieces_df, capacity)

    expected = []
    for (doc_id, _), ids in zip(
        rows, tokenize_texts(tokenizer_file, [text for _, text in rows])
    ):
        for piece, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, stop - capacity)
            expected.append(
                (doc_id, piece, start, stop - start, ids[start:stop], "number")
            )
    packed_rows = packed_df.orderBy("offset").collect()
    assert_same_rows(
        [(*row[:4], unpack_token_ids(row.ids), row.number) for row in packed_rows],
        expected,
    )

    sequences = {}
    for row in packed_rows:
        assert row.offset == len(sequences.setdefault(row.sequence_id, ()))
        sequences[row.sequence_id] += unpack_token_ids(row.ids)
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == capacity
    )
    assert len(sequences) <= 1.005 * math.ceil(
        len(list(chain(*sequences.values()))) / capacity
    )
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == sequences


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        pack_pieces(
            create_df(spark, [(1, 0, length)], "doc_id long, piece int, length long"),
            64,
        )


def test_empty_input_returns_empty_result(spark):
    pieces_df = split_into_pieces(
        documents(spark, []), TokenizerFile.named(PACKING_TOKENIZER, 2), 64
    )
    assert pack_pieces(pieces_df, 64).isEmpty()


def test_heavily_duplicated_pieces_are_numbered_by_multiple_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    packed_df = pack_pieces(
        spark.range(400).selectExpr("7L AS doc_id", "0 AS piece", "5L AS length"),
        capacity=10,
    )
    assert len(packed_df.inputFiles()) > 4
    slots = sorted((row.sequence_id, row.offset) for row in packed_df.collect())
    assert slots == [
        (sequence_id, offset) for sequence_id in range(200) for offset in (0, 5)
    ]
