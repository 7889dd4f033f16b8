"""A chain of sparse logistic regressions (Read, Pfahringer, Holmes and Frank, "Classifier chains").

Each classifier takes a text's terms and the probabilities from earlier classifiers as features. Weights other than the
intercept are non-negative, so a text is considered clean by default and features can only raise its score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastewatch.kernels.arrays import to_matrix, to_vector_column
from tastewatch.llm.kernels.strings import split_text_batches
from tastewatch.llm.kernels.terms import TermCounts, count_passage_terms, count_terms

MAX_BATCH_BYTES = 2 * 2**20
# Relative term frequency at which a feature saturates. Lower frequencies are square-root scaled.
TERM_FREQUENCY_CAP = 0.02
# Longer texts are also scored in overlapping windows, so that the text around an abusive passage cannot dilute it.
WINDOW_WORDS, WINDOW_STEP = 200, 50
# L1 and L2 regularization strengths. L1 drops terms that a few texts share by chance.
LASSO, RIDGE = 0.2, 0.005
MAX_SWEEPS, TOLERANCE = 30, 0.02


class SparseFeature(NamedTuple):
    """One column of a sparse feature matrix."""

    rows: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each category has ``weights`` for the intercept, the ``terms`` and the preceding categories."""

    categories: tuple[str, ...]
    terms: tuple[str, ...]
    weights: tuple[np.ndarray, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text with each category's maximum probability over the full text and its windows."""
        counts, text_offsets = count_passage_terms(
            texts, pa.array(self.terms, pa.string()), WINDOW_WORDS, WINDOW_STEP
        )
        passage, term, value = _scale_term_frequencies(counts)
        probabilities = np.empty((len(counts.n_words), 0))
        for weights in self.weights:
            term_scores = np.bincount(
                passage, value * weights[1 + term], len(probabilities)
            )
            margin = (
                weights[0]
                + term_scores
                + (probabilities * weights[1 + len(self.terms) :]).sum(axis=1)
            )
            probabilities = np.column_stack([probabilities, _sigmoid(margin)])
        return np.maximum.reduceat(probabilities, text_offsets)


def score_texts(
    chain: ClassifierChain, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score the ``text`` column and append the result as ``probabilities``."""
    for docs in split_text_batches(batches, MAX_BATCH_BYTES):
        yield docs.append_column(
            "probabilities", to_vector_column(chain.predict(docs["text"].fill_null("")))
        )


def term_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(term, n_texts, n_labelled)``: each term's document frequency in the batch, overall and per label."""
    for docs in split_text_batches(batches, MAX_BATCH_BYTES):
        counts = count_terms(docs["text"])
        label_counts = [
            np.bincount(counts.term, label[counts.doc])
            for label in to_matrix(docs["labels"]).T
        ]
        n_labelled = to_vector_column(np.column_stack(label_counts).astype(np.int32))
        yield pa.record_batch(
            {
                "term": counts.vocabulary,
                "n_texts": np.bincount(counts.term),
                "n_labelled": n_labelled,
            }
        )


def term_features(
    terms: tuple[str, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with sparse features: term indices in ``terms`` and scaled frequencies in ``values``."""
    for docs in split_text_batches(batches, MAX_BATCH_BYTES):
        doc, term, value = _scale_term_frequencies(
            count_terms(docs["text"], pa.array(terms, pa.string()))
        )
        offsets = np.searchsorted(doc, np.arange(docs.num_rows + 1)).astype(np.int32)
        batch = docs.drop_columns("text")
        batch = batch.append_column(
            "terms", pa.ListArray.from_arrays(offsets, term.astype(np.int32))
        )
        yield batch.append_column(
            "values", pa.ListArray.from_arrays(offsets, value.astype(np.float32))
        )


def _scale_term_frequencies(
    counts: TermCounts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        counts.doc,
        counts.term,
        np.sqrt(
            np.minimum(
                counts.count / counts.n_words[counts.doc] / TERM_FREQUENCY_CAP, 1
            )
        ),
    )


def build_sparse_features(
    row: np.ndarray, column: np.ndarray, value: np.ndarray, n_columns: int
) -> list[SparseFeature]:
    order = np.argsort(column, kind="stable")
    bounds = pairwise(np.searchsorted(column[order], np.arange(n_columns + 1)))
    return [
        SparseFeature(row[order[start:stop]], value[order[start:stop]].astype(float))
        for start, stop in bounds
    ]


def fit_chain_classifiers(
    features: list[SparseFeature], labels: np.ndarray, fold_ids: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Fit one classifier per column of ``labels`` and return the weights and out-of-fold probabilities.

    Later classifiers train on out-of-fold probabilities, because in-sample predictions would be overly optimistic.
    """
    all_rows = np.arange(len(labels))
    features = [SparseFeature(all_rows, np.ones(len(labels))), *features]
    chain_weights = []
    oof_probabilities = np.zeros(labels.shape)
    for label, predicted in zip(labels.T, oof_probabilities.T):
        chain_weights.append(
            _fit_logistic_regression(features, label, np.ones(len(labels)))[0]
        )
        for fold in np.unique(fold_ids):
            _, margin = _fit_logistic_regression(
                features, label, (fold_ids != fold).astype(float)
            )
            predicted[fold_ids == fold] = _sigmoid(margin[fold_ids == fold])
        features.append(SparseFeature(all_rows, predicted))
    return chain_weights, oof_probabilities


def _fit_logistic_regression(
    features: list[SparseFeature], label: np.ndarray, is_training: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by Newton coordinate descent and return the weights and all rows' margins. Feature 0 is the intercept."""
    weights = np.zeros(len(features))
    weights[0] = np.log((label @ is_training + 0.5) / ((1 - label) @ is_training + 1))
    margin = np.full(len(label), weights[0])
    train_values = [values * is_training[rows] for rows, values in features]
    # Update frequent features first: regularization favours one of them over several rarer, redundant ones.
    order = np.argsort([-len(rows) for rows, _ in features], kind="stable")
    for sweep in range(MAX_SWEEPS):
        prev_weights = weights.copy()
        # Most weights stay zero, so those are only revisited every fifth sweep.
        for idx in order if sweep % 5 == 0 else order[weights[order] != 0]:
            rows, values = features[idx]
            probability = _sigmoid(margin[rows])
            gradient = (probability - label[rows]) @ train_values[idx] + (idx > 0) * (
                LASSO + RIDGE * weights[idx]
            )
            step = -gradient / (
                (probability * (1 - probability) * values) @ train_values[idx] + RIDGE
            )
            step = max(min(step, 1.0), -1.0, -weights[idx] if idx else -np.inf)
            weights[idx] += step
            margin[rows] += step * values
        if sweep % 5 == 0 and np.abs(weights - prev_weights).max() < TOLERANCE:
            break
    return weights, margin


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
