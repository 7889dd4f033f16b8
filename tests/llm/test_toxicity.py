"""Tests for the toxicity filter. Toxic texts are synthetic: nonsense words with a few real or placeholder insults."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tastewatch.llm.kernels.chain import fit_chain_classifiers, build_sparse_features
from tastewatch.llm.kernels.terms import count_passage_terms, count_terms
from tastewatch.llm.toxicity import (
    ChainSettings,
    drop_toxic,
    toxicity_report,
    train_chain,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    WORDS,
    documents,
    make_edge_case_documents,
    generate_text,
    build_expected_rows,
    with_conflicting_columns,
)
from tests.shop import create_df

RANDOM = Random(8)
TOXIC_TEXT_GENERATORS = {
    "insult": lambda: RANDOM.choice(["idiot", "Moron!", "STUPID,"]),
    "threat": lambda: RANDOM.choice(["gronk", "skrag"]),
    "inflected": lambda: "blyx" + RANDOM.choice(WORDS),
}
CATEGORIES = {"insult": ("idiot", "moron", "stupid"), "threat": ()}


def text_of(kind):
    words = generate_text(RANDOM, RANDOM.randint(5, 200)).split() + [
        TOXIC_TEXT_GENERATORS[kind]() for _ in range(3 if kind else 0)
    ]
    return " ".join(RANDOM.sample(words, len(words)))


TOXICITY_TYPES = RANDOM.choices(
    [None, *TOXIC_TEXT_GENERATORS], weights=(12, 1, 1, 1), k=800
)
ROWS = list(enumerate(map(text_of, TOXICITY_TYPES)))
LABELS = [
    (doc_id, int(kind is not None), int(kind == "threat"))
    for doc_id, kind in enumerate(TOXICITY_TYPES[:500])
]
EDGE_CASE_LABELS = [(None, 1, 1), (600, None, None), (900, 0, None), (12_345, 1, 0)]
EDGE_CASE_LABELS += [*LABELS[:9], (TOXICITY_TYPES.index("insult"), 0, 0)]


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id long, toxic int, threat int")
    )


@pytest.fixture(scope="module")
def chain(spark):
    return train_chain(
        documents(spark, ROWS + make_edge_case_documents()),
        create_labels_df(spark, LABELS + EDGE_CASE_LABELS),
        CATEGORIES,
    )


def test_predicts_label_and_category_for_held_out_documents(spark, chain):
    report = toxicity_report(documents(spark, ROWS[500:]), chain).collect()
    predicted = [
        (row.doc_id, row.toxic, row.p_insult > 0.5, row.p_threat > 0.5)
        for row in report
    ]
    expected = [
        (doc_id, kind is not None, kind == "insult", kind == "threat")
        for doc_id, kind in enumerate(TOXICITY_TYPES)
    ]
    assert_same_rows(predicted, expected[500:])


def test_later_classifiers_use_earlier_probabilities_as_features(chain):
    assert chain.categories == ("insult", "threat", "toxic")
    assert [len(weights) - len(chain.terms) for weights in chain.weights] == [1, 2, 3]
    assert (chain.weights[-1][-2:] > 1).all()


def test_overfit_classifier_gets_low_weight_in_next_classifier():
    row_indices = np.arange(120)
    random_labels = np.random.default_rng(0).integers(0, 2, 120).astype(float)
    one_hot_features = build_sparse_features(
        row_indices, row_indices, np.ones(120), 120
    )
    (first_weights, second_weights), out_of_fold_probs = fit_chain_classifiers(
        one_hot_features,
        np.column_stack([random_labels, random_labels]),
        row_indices % 3,
    )
    assert ((first_weights[1:] > 0) == random_labels).all()
    assert (
        abs(np.corrcoef(out_of_fold_probs[:, 0], random_labels)[0, 1]) < 0.3
        and second_weights[-1] < 0.5
    )


def test_filter_preserves_edge_case_rows_and_detects_toxicity_at_end_of_long_text(
    spark, chain
):
    toxic_suffix_row = (
        1,
        f"{generate_text(RANDOM, 20_000)} {'idiot moron stupid ' * 40}",
    )
    rows = [
        *make_edge_case_documents(),
        toxic_suffix_row,
        (None, text_of("threat")),
        (911, text_of("insult")),
    ]
    assert_same_rows(
        drop_toxic(documents(spark, rows), chain),
        build_expected_rows(make_edge_case_documents()),
    )


def test_detects_short_toxic_passage_anywhere_in_long_text(spark, chain):
    words = generate_text(Random(2), 20_030).split()
    positions = (0, 199, 10_049, len(words))
    toxic_rows = [
        (
            position,
            " ".join([*words[:position], "idiot moron stupid", *words[position:]]),
        )
        for position in positions
    ]
    clean_rows = [(-n, generate_text(Random(n), 20_000)) for n in range(1, 11)]
    report = toxicity_report(
        documents(spark, toxic_rows + clean_rows), chain
    ).selectExpr("doc_id", "toxic", "p_insult > 0.5")
    assert_same_rows(
        report,
        [(doc_id, doc_id >= 0, doc_id >= 0) for doc_id, _ in toxic_rows + clean_rows],
    )


def test_passages_include_whole_text_and_full_width_sliding_windows():
    texts = pa.array(["a b c d e f g", "", "a b c d", "b c d e f g"])
    counts, first_passage_indices = count_passage_terms(
        texts, pa.array([f"{word} " for word in "abcdefg"]), width=4, step=2
    )
    passages = [
        "".join("abcdefg"[term] for term in counts.term[counts.doc == n])
        for n in range(len(counts.n_words))
    ]
    assert passages == [
        "abcdefg",
        "abcd",
        "cdef",
        "defg",
        "",
        "abcd",
        "bcdefg",
        "bcde",
        "defg",
    ]
    assert first_passage_indices.tolist() == [0, 4, 5, 6]


def test_terms_are_lowercase_words_and_prefixes():
    counts = count_terms(pa.array(["Éclat, éclat-ab", "", "ab"]))
    actual = zip(
        counts.doc, counts.vocabulary.take(counts.term).to_pylist(), counts.count
    )
    repeated_terms = [(0, term, 2) for term in ("écl", "écla", "éclat", "éclat ")]
    assert sorted(actual) == [(0, "ab ", 1), *repeated_terms, (2, "ab ", 1)]


def test_training_respects_max_examples(spark):
    chain = train_chain(
        documents(spark, ROWS),
        create_labels_df(spark, LABELS),
        settings=ChainSettings(max_examples=5),
    )
    assert chain.terms == ()


def test_handles_empty_documents_and_labels_tables(spark, chain):
    assert toxicity_report(documents(spark, []), chain).isEmpty()
    untrained_chain = train_chain(documents(spark, ROWS), create_labels_df(spark, []))
    assert drop_toxic(documents(spark, ROWS), untrained_chain).count() == len(ROWS)
