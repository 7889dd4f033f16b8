"""Detect license notices with a trained paragraph classifier. Inference uses only Spark SQL functions.

A paragraph's features are its unigrams and bigrams that occur in at least one notice and are rare in background text.
Multinomial logistic regression maps them to a license family or ``unknown``. A temperature and an ``unknown`` offset
are then calibrated on held-out examples. A prediction is confirmed only if the paragraph also contains most of one of
that family's notices. Background paragraphs have almost no features, so very little data is shuffled.

Paragraphs are split at blank lines and at line breaks that follow the end of a sentence, so wrapped lines stay
together. Each paragraph is assigned one family, with ties going to the first. See :mod:`tastewatch.llm.documents` for
how edge-case rows are handled.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewatch.functions.columns import evaluate_once
from tastewatch.functions.hashing import assign_shard
from tastewatch.llm.documents import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    doc_id,
    index_range,
    with_doc_key,
    select_keyed_text,
    split_words,
    words_at,
)
from tastewatch.llm.license_notices import (
    LICENSE_KEYWORD_PATTERN,
    HARD_NEGATIVES,
    NOTICES,
)
from tastewatch.llm.sampling import draw
from tastewatch.llm.steps import stored
from tastewatch.workspace import materialize, scratch_scope

UNKNOWN = "unknown"
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?][ \r]\n))"
# Number of augmented variants per notice, each with a word dropout rate of up to 30%.
N_VARIANTS = 32
HOLDOUT_MODULUS = 4
# N-grams that occur in more than this fraction of background paragraphs are excluded from the features.
MAX_BACKGROUND_FREQUENCY = 0.01
TEMPERATURES = (0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
UNKNOWN_OFFSETS = (-3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)


@dataclass(frozen=True)
class LicenseModel:
    """Trained classifier. ``families[0]`` is ``unknown``; ``templates`` holds (family index, features) per notice."""

    families: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Sequence[tuple[int, frozenset[str]]]
    temperature: float = 1.0
    unknown_offset: float = 0.0


def train_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_background: int = 2_000,
) -> LicenseModel:
    """Train on ``notices``, hard negatives and up to ``max_background`` hash-sampled paragraphs from ``docs``."""
    spark = docs.sparkSession
    families = (UNKNOWN, *notices)
    by_label = enumerate((HARD_NEGATIVES, *notices.values()))
    labeled = _create_literal_df(
        spark,
        [(label, text) for label, texts in by_label for text in texts],
        "label int, text string",
    )
    labeled = labeled.select("label", split_words("text").alias("words"))
    with scratch_scope():
        background = materialize(_sample_background_paragraphs(docs, max_background))
        templates = _build_templates(labeled.filter("label > 0"), background)
        vocabulary = sorted(frozenset().union(*(ngrams for _, ngrams in templates)))
        examples = (
            _augment_examples(labeled)
            .unionByName(background)
            .withColumn("grams", _distinct_ngrams("words"))
        )
        examples = materialize(examples.repartition(1).sortWithinPartitions("example"))
        is_held_out = assign_shard(HOLDOUT_MODULUS, "example") == 0

        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        regression = LogisticRegression(
            family="multinomial", regParam=2e-5, standardization=False, maxIter=40
        )
        fitted = regression.fit(vectorizer.transform(examples.filter(~is_held_out)))
        weights = dict(zip(vocabulary, fitted.coefficientMatrix.toArray().T.tolist()))
        model = LicenseModel(
            families, fitted.interceptVector.toArray().tolist(), weights, templates
        )
        return _calibrate_model(model, examples.filter(is_held_out))


def classify_license_paragraphs(
    docs: DataFrame, model: LicenseModel, min_containment: float = 0.6
) -> DataFrame:
    """Return ``(doc_id, paragraph, family, probability, containment, confirmed)`` for each paragraph.

    Paragraphs predicted as ``unknown`` are omitted. ``containment`` is the highest fraction of a notice's features
    found in the paragraph, over all notices of the predicted family.
    """
    return (
        _score_paragraphs(docs, model, min_containment)
        .select(doc_id(), "*")
        .drop(*DOC_KEY_COLUMNS)
    )


def license_report(
    docs: DataFrame, model: LicenseModel, min_containment: float = 0.6
) -> DataFrame:
    """Return ``(doc_id, license, probability, containment, paragraph, families)`` for every input row.

    Values come from the document's highest-probability confirmed paragraph, with ties going to the first. ``families``
    lists all confirmed families. If no paragraph is confirmed, ``license`` is ``unknown``, ``families`` is empty, and
    the scores and ``paragraph`` are null.
    """
    return join_on_doc_key(docs, _confirmed(docs, model, min_containment)).select(
        doc_id(),
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("license"),
        *(f"best.{name}" for name in ("probability", "containment", "paragraph")),
        F.coalesce("families", F.array()).alias("families"),
    )


@stored
def _confirmed(
    docs: DataFrame, model: LicenseModel, min_containment: float
) -> DataFrame:
    best = F.min(
        F.struct(
            (-F.col("probability")).alias("doubt"),
            "paragraph",
            "family",
            "probability",
            "containment",
        )
    )
    confirmed = (
        _score_paragraphs(docs, model, min_containment)
        .filter("confirmed")
        .groupBy(*DOC_KEY_COLUMNS)
    )
    return confirmed.agg(
        best.alias("best"), F.sort_array(F.collect_set("family")).alias("families")
    )


def _score_paragraphs(
    docs: DataFrame, model: LicenseModel, min_containment: float
) -> DataFrame:
    paragraphs = _explode_paragraphs(select_keyed_text(docs)).select(
        *DOC_KEY_COLUMNS, "paragraph", split_words("text").alias("words")
    )
    label = F.col("label")
    templates = F.col("templates")

    def compute_containment(template: Column, template_id: Column) -> Column:
        n_shared = F.size(templates) - F.size(F.array_remove(templates, template_id))
        return F.when(template[0] == label, n_shared / template[1])

    sizes = _nested_literal(
        [(family, len(ngrams)) for family, ngrams in model.templates],
        "array<array<int>>",
    )
    scored = _with_logits(paragraphs, [*DOC_KEY_COLUMNS, "paragraph"], model)
    return (
        _with_probabilities(
            scored, F.lit(model.temperature), F.lit(model.unknown_offset)
        )
        .withColumn("probability", F.array_max("probabilities"))
        .withColumn(
            "label",
            F.array_position("probabilities", F.col("probability")).cast("int") - 1,
        )
        .filter(label > 0)
        .withColumn("family", _nested_literal(model.families, "array<string>")[label])
        .withColumn(
            "containment",
            evaluate_once(
                F.zeroifnull(F.array_max(F.transform(sizes, compute_containment)))
            ),
        )
        .select(*DOC_KEY_COLUMNS, "paragraph", "family", "probability", "containment")
        .withColumn("confirmed", F.col("containment") >= min_containment)
    )


def _explode_paragraphs(df: DataFrame) -> DataFrame:
    return df.select(
        *DOC_KEY_COLUMNS,
        F.posexplode(F.split("text", PARAGRAPH_BREAK)).alias("paragraph", "text"),
    )


def _ngrams_at(words_col: str, position: Column) -> Column:
    word, next_word = words_at(words_col, position, 2)
    return F.array(word, F.concat(word, F.lit(" "), next_word))


def _distinct_ngrams(words_col: str) -> Column:
    ngrams = F.flatten(
        F.transform(
            index_range(F.size(words_col)),
            lambda position: _ngrams_at(words_col, position),
        )
    )
    return F.array_distinct(F.array_compact(ngrams))


def _with_logits(
    df: DataFrame, key_cols: Sequence[str], model: LicenseModel
) -> DataFrame:
    """Return ``key_cols``, ``logits`` and ``templates`` for rows with at least one feature.

    ``templates`` repeats a template's index once for each feature the row shares with it.
    """
    memberships = [
        [i for i, (_, ngrams) in enumerate(model.templates) if ngram in ngrams]
        for ngram in model.weights
    ]
    feature_lookup = _create_literal_df(
        df.sparkSession, list(enumerate(model.weights)), "feature int, gram string"
    )
    features_df = (
        df.withColumn("position", F.explode(index_range(F.size("words"))))
        .select(
            *key_cols, F.explode(_ngrams_at("words", F.col("position"))).alias("gram")
        )
        .join(F.broadcast(feature_lookup), "gram")
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_set("feature")).alias("features"))
    )
    weights = _nested_literal(list(model.weights.values()), "array<array<double>>")
    templates = _nested_literal(memberships, "array<array<int>>")
    logits = F.aggregate(
        "features",
        _nested_literal(model.intercepts, "array<double>"),
        lambda acc, feature: F.zip_with(
            acc, weights[feature], lambda total, weight: total + weight
        ),
    )
    template_ids = F.flatten(
        F.transform("features", lambda feature: templates[feature])
    )
    return features_df.select(
        *key_cols,
        evaluate_once(logits).alias("logits"),
        template_ids.alias("templates"),
    )


def _with_probabilities(
    df: DataFrame, temperature: Column, unknown_offset: Column
) -> DataFrame:
    def to_odds(logit: Column, label: Column) -> Column:
        return F.exp(
            (logit - F.array_max("logits")) / temperature
            + F.when(label == 0, unknown_offset).otherwise(0)
        )

    return (
        df.withColumn("odds", evaluate_once(F.transform("logits", to_odds)))
        .withColumn(
            "total",
            evaluate_once(
                F.aggregate("odds", F.lit(0.0), lambda total, value: total + value)
            ),
        )
        .withColumn(
            "probabilities",
            evaluate_once(F.transform("odds", lambda value: value / F.col("total"))),
        )
    )


def _sample_background_paragraphs(docs: DataFrame, limit: int) -> DataFrame:
    paragraphs = _explode_paragraphs(draw(with_doc_key(docs), limit, *DOC_KEY_COLUMNS))
    sampled = (
        paragraphs.select(
            F.xxhash64(*DOC_KEY_COLUMNS, "paragraph").alias("example"), "text"
        )
        .orderBy("example")
        .limit(limit)
    )
    background = sampled.filter(~F.col("text").rlike(LICENSE_KEYWORD_PATTERN))
    return background.select(
        "example", F.lit(0).alias("label"), split_words("text").alias("words")
    )


def _build_templates(
    notices: DataFrame, background: DataFrame
) -> list[tuple[int, frozenset[str]]]:
    """Return each notice's label and n-grams, excluding n-grams that are common in ``background``."""
    notice_rows = notices.select("label", _distinct_ngrams("words")).collect()
    candidates = _nested_literal(
        sorted({ngram for _, ngrams in notice_rows for ngram in ngrams}),
        "array<string>",
    )
    counts = (
        background.select(
            F.explode(F.array_intersect(candidates, _distinct_ngrams("words")))
        )
        .groupBy("col")
        .count()
    )
    common = {
        row.col
        for row in counts.filter(
            F.col("count") > max(2, MAX_BACKGROUND_FREQUENCY * background.count())
        ).collect()
    }
    return [
        (label, frozenset(ngrams) - common)
        for label, ngrams in notice_rows
        if not common.issuperset(ngrams)
    ]


def _augment_examples(labeled: DataFrame) -> DataFrame:
    def should_keep_word(_: Column, position: Column) -> Column:
        return assign_shard(10, "example", position) >= F.col("variant") % 4

    variants = labeled.withColumn("variant", F.explode(index_range(F.lit(N_VARIANTS))))
    examples = variants.withColumn("example", F.xxhash64("words", "variant"))
    return examples.select(
        "example", "label", F.filter("words", should_keep_word).alias("words")
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Return ``model`` with the temperature and offset that minimize held-out log loss in a grid search."""
    grid = (
        _with_logits(held_out, ["example", "label"], model)
        .withColumn(
            "temperature", F.explode(_nested_literal(TEMPERATURES, "array<double>"))
        )
        .withColumn(
            "unknown_offset",
            F.explode(_nested_literal(UNKNOWN_OFFSETS, "array<double>")),
        )
    )
    param_cols = ["temperature", "unknown_offset"]
    log_loss = F.sum(
        -F.log(F.greatest(F.col("probabilities")[F.col("label")], F.lit(1e-12)))
    )
    losses = (
        _with_probabilities(grid, *map(F.col, param_cols))
        .groupBy(*param_cols)
        .agg(log_loss.alias("loss"))
    )
    return replace(
        model,
        **losses.orderBy("loss", *param_cols).select(*param_cols).first().asDict(),
    )


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal column, passing ``value`` to the JVM in a single call regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    names = [field.split()[0] for field in schema.split(",")]
    structs = _nested_literal(
        [dict(zip(names, row)) for row in rows], f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(structs))
