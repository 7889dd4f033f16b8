"""Detect benchmark contamination in documents with sliding windows, using only built-in Spark SQL functions.

Texts are compared as lowercase words, ignoring case, whitespace and punctuation. A window has as many words as a
benchmark item, or covers the whole document if that is shorter, and may start at any word.

1. Windows with too few benchmark shingles to reach the similarity threshold are pruned. This causes no false
   negatives, and means that clean text is read once and never shuffled.
2. Each remaining window gets a SimHash fingerprint, used to compute its Hamming distance to an item.
3. A prefix filter pairs a window with an item of the same size if it contains one of the item's rarest shingles, again
   with no false negatives. If the rule sets a radius, a multi-index finds all items within it instead (Norouzi, Punjani
   and Fleet, "Fast search in Hamming space with multi-index hashing"): at least one of ``radius // 2 + 1`` blocks
   differs by at most one bit.
4. Candidates are verified by the exact Jaccard similarity of their shingles, weighted by frequency.

Items shorter than a shingle require an exact match. Items without words match nothing, duplicate items count once, and
items with a null id mark a document as contaminated but are not listed. See :mod:`tastewatch.llm.documents` for
document edge cases.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastewatch.functions.columns import evaluate_once, long_array
from tastewatch.functions.hashing import assign_shard
from tastewatch.llm.documents import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    doc_id,
    index_range,
    select_keyed_text,
    split_words,
    words_at,
)
from tastewatch.llm.steps import stored
from tastewatch.workspace import materialize


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a window to a benchmark item.

    Only the similarity threshold applies, unless ``radius`` also limits the Hamming distance between fingerprints. Any
    radius under 64 can miss similar windows: about 3% of those at exactly 0.8 differ in more than 15 bits. A benchmark
    with more than ``broadcast_bytes`` of text is broadcast in shards of that size, with one corpus scan per shard.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int | None = None
    broadcast_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or not 0 <= (self.radius or 0) <= 64
        ):
            raise ValueError(
                "need at least one word per shingle, a similarity in (0, 1] and a radius of 0 to 64"
            )

    @property
    def blocks(self) -> list[range]:
        """The bit range of each multi-index block. Requires ``radius`` to be set."""
        n_blocks = max(2, self.radius // 2 + 1)
        return [
            range(*bounds)
            for bounds in pairwise(
                64 * block // n_blocks for block in range(n_blocks + 1)
            )
        ]


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the best matching window per document and item as ``(doc_id, item_id, first_word, similarity, distance)``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Ties in similarity go to the earliest window.
    """
    return _find_best_matches(docs, benchmark, rule).select(
        doc_id(), "item_id", "first_word", "similarity", "distance"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, similarity)`` for every row. Clean documents have similarity 0."""
    return join_on_doc_key(docs, _contaminated(docs, benchmark, rule)).select(
        doc_id(),
        F.col("similarity").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item."""
    return join_on_doc_key(
        docs, _contaminated(docs, benchmark, rule), "left_anti"
    ).select("row.*")


@stored
def _contaminated(docs: DataFrame, benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    matches_by_doc = _find_best_matches(docs, benchmark, rule).groupBy(*DOC_KEY_COLUMNS)
    return matches_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    items = materialize(_prepare_benchmark_items(benchmark, rule.shingle_words))
    n_bytes, widths = items.agg(F.sum("n_bytes"), F.collect_set("width")).first()
    n_shards = math.ceil((n_bytes or 1) / rule.broadcast_bytes)
    corpus = select_keyed_text(docs).select(
        *DOC_KEY_COLUMNS, split_words("text").alias("words")
    )
    find_candidates = (
        _find_candidates_by_prefix_filter
        if rule.radius is None
        else _find_candidates_by_hamming_distance
    )
    matches = []
    for width in widths or [rule.shingle_words]:
        for shard_id in range(n_shards):
            shard = items.filter(
                (F.col("width") == width)
                & (assign_shard(n_shards, "item_id", "item_shingles") == shard_id)
            )
            candidates = find_candidates(
                _build_candidate_windows(corpus, shard, width, rule.similarity),
                shard,
                rule,
            )
            matches.append(_verify_candidates(candidates, shard, rule.similarity))
    best_match = F.min(
        F.struct(-F.col("similarity"), "first_word", "similarity", "distance")
    )
    pairs = (
        reduce(DataFrame.union, matches)
        .groupBy(*DOC_KEY_COLUMNS, "item_id")
        .agg(best_match.alias("best"))
    )
    return pairs.select(
        *DOC_KEY_COLUMNS,
        "item_id",
        "best.first_word",
        "best.similarity",
        "best.distance",
    )


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's shingles, shingle count ``size``, ``width`` in words, fingerprint and unique ``serial``."""
    items = (
        benchmark.select("item_id", split_words("text").alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
    )
    width = F.least(F.size("words"), F.lit(shingle_words))
    n_shingles = F.size("words") - width + 1
    shingled = items.select(
        "item_id",
        F.monotonically_increasing_id().alias("serial"),
        width.alias("width"),
        n_shingles.alias("size"),
        F.octet_length(F.array_join("words", " ")).alias("n_bytes"),
        F.transform(
            index_range(n_shingles), lambda position: _shingle(position, shingle_words)
        ).alias("item_shingles"),
    )
    return _with_fingerprint(shingled, "item_shingles", "item_fingerprint")


def _shingle(position: Column, width: int) -> Column:
    return F.concat_ws(" ", *words_at("words", position, width))


def _with_fingerprint(df: DataFrame, shingles_col: str, output_col: str) -> DataFrame:
    """Add the SimHash of an array column: each bit is set if it is set in more than half of the element hashes."""

    def append_bit(acc: Column, bit: Column) -> Column:
        votes = F.size(F.filter("hashes", lambda value: F.getbit(value, bit) == 1))
        return F.shiftleft(acc, 1).bitwiseOR(
            (2 * votes > F.size("hashes")).cast("long")
        )

    hashed = df.withColumn(
        "hashes", F.transform(shingles_col, lambda shingle: F.xxhash64(shingle))
    )
    fingerprint = F.aggregate(
        F.sequence(F.lit(63), F.lit(0)), F.lit(0).cast("long"), append_bit
    )
    return hashed.withColumn(output_col, evaluate_once(fingerprint)).drop("hashes")


def _min_shared_shingles(min_similarity: float) -> Column:
    """Return the minimum number of shingles a window must share with an item, based on the ``size`` column."""
    return F.greatest(F.floor(F.col("size") * min_similarity).cast("int"), F.lit(1))


def _build_candidate_windows(
    corpus: DataFrame, items: DataFrame, width: int, min_similarity: float
) -> DataFrame:
    """Return windows sharing enough shingles with items of the same size, with ``shingles`` and ``fingerprint``."""
    sizes_by_hash = (
        items.select("size", F.explode("item_shingles").alias("shingle"))
        .groupBy(
            F.xxhash64(*words_at(F.split("shingle", " "), F.lit(0), width)).alias(
                "hash"
            )
        )
        .agg(F.collect_set("size").alias("sizes"))
    )
    hit = F.col("hit")
    n_shingles = F.size("words") - (width - 1)
    hits = (
        corpus.withColumn("hit", F.explode(index_range(n_shingles)))
        .withColumn("hash", F.xxhash64(*words_at("words", hit, width)))
        .join(F.broadcast(sizes_by_hash), "hash")
        .withColumn("size", F.explode("sizes"))
    )
    # A window allows at most ``max_misses`` unmatched shingles, so all its positions are within that distance of a hit.
    min_shared = _min_shared_shingles(min_similarity)
    max_misses = F.col("size") - min_shared
    position = F.col("position")
    nearby_positions = F.sequence(
        F.greatest(hit - max_misses, F.lit(0)),
        F.least(hit + max_misses, n_shingles - 1),
    )
    segments = (
        hits.withColumn("position", F.explode(nearby_positions))
        .withColumns(
            {"shingle": _shingle(position, width), "span": F.least("size", n_shingles)}
        )
        .groupBy(*DOC_KEY_COLUMNS, "size", "span", "position", "shingle")
        .agg(F.max(position == hit).alias("is_hit"))
        .groupBy(*DOC_KEY_COLUMNS, "size", "span")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "shingle", "is_hit"))
            ).alias("stretch")
        )
    )
    window, span = F.col("window"), F.col("span")
    is_contiguous = (
        F.element_at(window, -1)["position"] - window[0]["position"] == span - 1
    )
    windows = (
        segments.withColumn(
            "first", F.explode(index_range(F.size("stretch") - span + 1))
        )
        .withColumn(
            "window", evaluate_once(F.slice("stretch", F.col("first") + 1, span))
        )
        .select(*DOC_KEY_COLUMNS, "size", "span", "window")
        .filter(
            is_contiguous
            & (F.size(F.array_remove(window["is_hit"], False)) >= min_shared)
        )
        .select(
            *DOC_KEY_COLUMNS,
            "size",
            "span",
            window[0]["position"].alias("first_word"),
            window["shingle"].alias("shingles"),
        )
    )
    return _with_fingerprint(windows, "shingles", "fingerprint")


def _find_candidates_by_prefix_filter(
    windows: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return one row per window and candidate ``item_fingerprint``, with their Hamming ``distance``.

    Each item is indexed by one more shingle than a matching window can be missing. Indexing the rarest shingles
    prevents a phrase shared by many items from joining a window to all of them.
    """
    shingled = items.select(
        "serial",
        "size",
        "item_fingerprint",
        F.explode("item_shingles").alias("shingle"),
    )
    index = (
        shingled.join(
            F.broadcast(shingled.groupBy("size", "shingle").count()),
            ["size", "shingle"],
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("serial").orderBy("count", "shingle")
            ),
        )
        .filter(
            F.col("rank") <= F.col("size") - _min_shared_shingles(rule.similarity) + 1
        )
        .select("size", "shingle", "item_fingerprint")
        .distinct()
    )
    return (
        windows.withColumn("shingle", F.explode(F.array_distinct("shingles")))
        .join(F.broadcast(index), ["size", "shingle"])
        .drop("shingle")
        .distinct()
        .withColumn(
            "distance",
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))),
        )
    )


def _block(fingerprint: Column | str, bits: range) -> Column:
    return F.shiftrightunsigned(fingerprint, bits.start).bitwiseAND(2 ** len(bits) - 1)


def _find_candidates_by_hamming_distance(
    windows: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return one row per window and same-size ``item_fingerprint`` within the radius, with their ``distance``."""

    def explode_blocks(fingerprint_col: str) -> Column:
        return F.posexplode(
            F.array(*(_block(fingerprint_col, bits) for bits in rule.blocks))
        ).alias("block", "value")

    flip_masks = F.array(
        *(
            long_array([0, *(2**bit for bit in range(len(bits)))])
            for bits in rule.blocks
        )
    )
    index = (
        items.select("size", "item_fingerprint")
        .distinct()
        .select("*", explode_blocks("item_fingerprint"))
        .withColumn("flip", F.explode(flip_masks[F.col("block")]))
        .select(
            "size",
            "block",
            F.col("value").bitwiseXOR(F.col("flip")).alias("value"),
            "item_fingerprint",
        )
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    block_matches = F.array(
        *(F.bit_count(_block(diff_bits, bits)) <= 1 for bits in rule.blocks)
    )
    return (
        windows.select("*", explode_blocks("fingerprint"))
        .join(F.broadcast(index), ["size", "block", "value"])
        .withColumn("distance", F.bit_count(diff_bits))
        .filter(
            (F.col("distance") <= rule.radius)
            & (F.array_position(block_matches, True) == F.col("block") + 1)
        )
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, min_similarity: float
) -> DataFrame:
    def count_occurrences(shingles_col: str, shingle: Column) -> Column:
        return F.size(shingles_col) - F.size(F.array_remove(shingles_col, shingle))

    n_shared = F.aggregate(
        F.array_intersect("shingles", "item_shingles"),
        F.lit(0),
        lambda acc, shingle: acc
        + F.least(
            count_occurrences("shingles", shingle),
            count_occurrences("item_shingles", shingle),
        ),
    )
    return (
        candidates.join(F.broadcast(items), ["size", "item_fingerprint"])
        .withColumn("shared", evaluate_once(n_shared))
        .withColumn(
            "similarity",
            F.col("shared") / (F.size("shingles") + F.col("size") - F.col("shared")),
        )
        .filter(F.col("similarity") >= min_similarity)
        .select(*DOC_KEY_COLUMNS, "item_id", "first_word", "similarity", "distance")
    )
