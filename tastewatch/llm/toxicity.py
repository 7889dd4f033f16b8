"""Toxicity scoring with a classifier chain: one classifier per abuse category, followed by one for ``toxic``.

Spark draws a bounded sample of labelled texts, counts their terms and selects those associated with a label. The chain
is fitted on the sample's small sparse matrix. Scoring is one pass over whole texts, without a shuffle. A long text is
also scored in overlapping windows and gets the maximum score, so surrounding text cannot dilute an abusive passage.

Rows are scored independently, regardless of ids or duplicates. A null or empty text has no terms and gets the lowest
scores. Null labels are ignored, and a text with conflicting labels counts as positive. Without any labelled text,
nothing is classified as toxic. Other columns may have any name, and an empty input gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tastewatch.functions.hashing import assign_shard
from tastewatch.kernels.arrays import flatten_lists, list_lengths, values
from tastewatch.llm.documents import repartition_small_input
from tastewatch.llm.kernels.chain import (
    ClassifierChain,
    fit_chain_classifiers,
    score_texts,
    build_sparse_features,
    term_features,
    term_frequencies,
)
from tastewatch.llm.sampling import draw
from tastewatch.llm.steps import prompt_shuffle_cleanup
from tastewatch.workspace import get_default_parallelism, materialize, scratch_scope

TOXIC = "toxic"

# Seed words for each abuse category, used to weakly label toxic texts when a category has no label column.
CATEGORY_SEEDS = {
    "insult": ("idiot", "moron", "stupid", "fool", "clown", "imbecile", "dumb", "jerk"),
    "contempt": ("loser", "pathetic", "worthless", "useless", "disgrace", "failure"),
    "dehumanising": (
        "scum",
        "trash",
        "vermin",
        "filth",
        "parasite",
        "disgusting",
        "subhuman",
    ),
    "threat": ("kill", "murder", "stab", "shoot", "strangle", "destroy"),
}


@dataclass(frozen=True)
class ChainSettings:
    """Training settings: at most ``max_examples`` labelled documents, sampled by id hash, and ``max_terms`` terms.

    A term needs a likelihood-ratio statistic of at least ``min_evidence`` for some label; 11 is roughly p = 0.001.
    """

    max_examples: int = 10_000
    max_terms: int = 600
    min_evidence: float = 11.0
    n_folds: int = 3


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a classifier for each of ``categories``, in order, and a final one for ``toxic``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1), and may have a binary column for any category. If a category has
    no column, toxic texts containing one of its seed words are labelled positive.
    """
    with scratch_scope(), prompt_shuffle_cleanup(docs.sparkSession):
        examples = materialize(
            _sample_training_examples(docs, labels, categories, settings)
        )
        terms = _select_discriminative_terms(examples, len(categories) + 1, settings)
        schema = "fold int, labels array<int>, terms array<int>, values array<float>"
        table = examples.mapInArrow(partial(term_features, terms), schema).toArrow()
    row_indices = np.repeat(np.arange(table.num_rows), list_lengths(table["terms"]))
    features = build_sparse_features(
        row_indices,
        flatten_lists(table["terms"]),
        flatten_lists(table["values"]),
        len(terms),
    )
    targets = (
        flatten_lists(table["labels"]).reshape(-1, len(categories) + 1).astype(float)
    )
    classifiers, _ = fit_chain_classifiers(features, targets, values(table["fold"]))
    return ClassifierChain((*categories, TOXIC), terms, tuple(classifiers))


def toxicity_report(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``toxic`` flag, and a ``p_<category>`` probability for each classifier in the chain."""
    probabilities = F.col("probabilities")
    category_cols = (
        probabilities[index].alias(f"p_{name}")
        for index, name in reversed(list(enumerate(chain.categories)))
    )
    scored = _score_documents(docs.select("doc_id", "text"), chain)
    return scored.select(
        "row.doc_id",
        (F.element_at(probabilities, -1) >= threshold).alias(TOXIC),
        *category_cols,
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose toxicity probability is below ``threshold``."""
    non_toxic = _score_documents(docs, chain).filter(
        F.element_at("probabilities", -1) < threshold
    )
    return non_toxic.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _score_documents(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    rows = repartition_small_input(docs).select(
        F.struct("*").withField("text", F.lit("")).alias("row"), "text"
    )
    schema = StructType([*rows.schema]).add("probabilities", ArrayType(DoubleType()))
    return rows.mapInArrow(partial(score_texts, chain), schema)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Sequence[str]],
    settings: ChainSettings,
) -> DataFrame:
    """Return a sample of ``(text, fold, labels)``, deduplicated by text to prevent leakage between folds."""
    label_names = [name for name in (*categories, TOXIC) if name in labels.columns]
    label_aggs = [
        F.zeroifnull(F.max((F.col(name).cast("int") > 0).cast("int"))).alias(name)
        for name in label_names
    ]
    labels_by_id = (
        labels.dropna(subset=["doc_id", TOXIC]).groupBy("doc_id").agg(*label_aggs)
    )
    matched_labels = materialize(
        labels_by_id.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = draw(matched_labels, settings.max_examples, "doc_id")
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    deduplicated = (
        labelled.groupBy("text")
        .agg(*label_aggs)
        .repartition(get_default_parallelism(docs.sparkSession))
    )
    targets = [
        F.col(name) if name in label_names else _weak_label_from_seeds(seeds)
        for name, seeds in categories.items()
    ]
    fold = assign_shard(settings.n_folds, "text")
    return deduplicated.select(
        "text", fold.alias("fold"), F.array(*targets, TOXIC).alias("labels")
    )


def _weak_label_from_seeds(seeds: Sequence[str]) -> Column:
    has_seed = (
        F.col("text").rlike(rf"(?iU)\b({'|'.join(map(re.escape, seeds))})\b")
        if seeds
        else F.lit(False)
    )
    return F.when(F.col(TOXIC) == 1, has_seed.cast("int")).otherwise(0)


def _select_discriminative_terms(
    examples: DataFrame, n_labels: int, settings: ChainSettings
) -> tuple[str, ...]:
    """Select the terms with the most significant positive association with any label."""
    n_texts, *label_totals = examples.agg(
        F.count("*"), *(F.sum(F.col("labels")[i]) for i in range(n_labels))
    ).first()
    partial_counts = examples.mapInArrow(
        term_frequencies, "term string, n_texts long, n_labelled array<int>"
    )
    label_scores = (
        _likelihood_ratio(
            F.sum(F.col("n_labelled")[i]), F.sum("n_texts"), total or 0, n_texts
        )
        for i, total in enumerate(label_totals)
    )
    terms = partial_counts.groupBy("term").agg(
        F.array_max(F.array(*label_scores)).alias("evidence")
    )
    significant_terms = terms.filter(
        F.col("evidence") >= settings.min_evidence
    ).orderBy(F.desc("evidence"), "term")
    return tuple(
        row.term for row in significant_terms.limit(settings.max_terms).collect()
    )


def _likelihood_ratio(
    with_both: Column, with_term: Column, with_label: int, n_texts: int
) -> Column:
    """Return the G statistic of the 2x2 contingency table, or null unless term and label are positively associated."""
    without_term = n_texts - with_term
    without_label = n_texts - with_label
    cells = (
        (with_both, with_term * with_label),
        (with_term - with_both, with_term * without_label),
        (with_label - with_both, without_term * with_label),
        (without_term - with_label + with_both, without_term * without_label),
    )
    statistic = 2 * sum(
        F.zeroifnull(observed * F.log(F.try_divide(observed * n_texts, marginals)))
        for observed, marginals in cells
    )
    return F.when(with_both * n_texts > with_term * with_label, statistic)
