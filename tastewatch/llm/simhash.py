"""Near-duplicate document detection using SimHash with pigeonhole blocking.

Text is lowercased (A to Z only) and split into words on ASCII whitespace. The 64-bit fingerprint is the bitwise
majority of the XXH64 hashes of all shingles of ``shingle_words`` words. A shorter text forms a single shingle. A text
with no words has fingerprint zero, which is matched like any other. See :mod:`tastewatch.llm.documents` for
edge-case rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewatch.llm.documents import (
    DOC_KEY_COLUMNS,
    MAX_DOC_ID,
    join_on_doc_key,
    doc_id,
    index_range,
    select_keyed_text,
    words_at,
)
from tastewatch.llm.kernels.hamming import link_buckets
from tastewatch.llm.steps import stored
from tastewatch.operators.graph import connected_components
from tastewatch.operators.ordered import top_k
from tastewatch.operators.skew import skew_join
from tastewatch.workspace import materialize

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class SimHashRule:
    """Fingerprints match within ``max_distance`` bits. Buckets over ``bucket_limit`` are split, never truncated."""

    shingle_words: int = 3
    max_distance: int = 3
    bucket_limit: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 16:
            raise ValueError(
                "need at least one word per shingle and a distance of 0 to 15"
            )


def near_duplicate_groups(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row. A component's id is its smallest ``doc_id``."""
    rows = _grouped(docs, rule).withColumn(
        "copy", F.explode(index_range(F.col("n_rows")))
    )
    return rows.select(
        doc_id(),
        "fingerprint",
        F.nullif(F.col("first.id"), F.lit(MAX_DOC_ID)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest ``doc_id`` per connected component."""
    representatives = _grouped(docs, rule).filter(
        F.struct(*DOC_KEY_COLUMNS) == F.col("first")
    )
    unique_keys, duplicate_keys = (
        representatives.filter(condition).select(*DOC_KEY_COLUMNS)
        for condition in ("n_rows = 1", "n_rows > 1")
    )
    deduplicated = join_on_doc_key(docs, unique_keys, "left_semi").select("row")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            top_k(
                join_on_doc_key(docs, duplicate_keys, "left_semi"),
                DOC_KEY_COLUMNS,
                [F.to_json("row")],
                1,
            ).select("row")
        )
    return deduplicated.select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's key, 64-bit ``fingerprint`` and input row count ``n_rows``."""
    position = F.col("position")
    n_words = F.size("words")
    words = F.regexp_extract_all(
        F.translate("text", UPPER_CASE, UPPER_CASE.lower()), F.lit(WORD_PATTERN), 0
    )
    shingle = F.concat_ws(" ", *words_at("words", position, shingle_words))
    shingle_hashes = (
        select_keyed_text(docs)
        .select(*DOC_KEY_COLUMNS, words.alias("words"))
        .withColumn(
            "position",
            F.explode(index_range(F.greatest(n_words - (shingle_words - 1), F.lit(1)))),
        )
        .select(
            *DOC_KEY_COLUMNS,
            "position",
            F.when(n_words > 0, F.xxhash64(shingle)).otherwise(0).alias("hash"),
        )
    )
    majority_expr = " | ".join(
        f"if(2 * sum(hash >> {bit} & 1) > count(*), 1L << {bit}, 0L)"
        for bit in range(64)
    )
    return shingle_hashes.groupBy(*DOC_KEY_COLUMNS).agg(
        F.expr(majority_expr).alias("fingerprint"),
        F.count_if(position == 0).alias("n_rows"),
    )


def find_hamming_edges(
    fingerprints: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return ``fingerprint`` edges ``(a, b)`` that give the same connected components as all matching pairs.

    Fingerprints within Hamming distance ``max_distance`` agree on at least one of ``max_distance + 1`` blocks, so they
    share that block's bucket. Oversized buckets are split the same way on the remaining bits. Members are distinct, so
    a bucket becomes small before the bits are exhausted. Each task compares the members of a bucket and emits a
    spanning forest instead of all pairs.
    """
    n_blocks = max(2, rule.max_distance + 1)
    n_bits = 64
    pending = (
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("fingerprint", "0L AS bucket", "fingerprint AS rest")
    )
    final_assignments = []
    while n_bits >= n_blocks:
        block_width = n_bits // n_blocks
        n_bits -= block_width
        members = pending.select(
            "fingerprint",
            F.inline(
                F.array(*(_refine_bucket(i, block_width) for i in range(n_blocks)))
            ),
        )
        bucket_sizes = members.groupBy("bucket").count()
        oversized_buckets = materialize(
            bucket_sizes.filter(F.col("count") > rule.bucket_limit).select("bucket")
        )
        if n_bits < n_blocks or oversized_buckets.isEmpty():
            final_assignments.append(members)
            break
        final_assignments.append(
            skew_join(members, (oversized_buckets, "bucket"), how="left_anti")
        )
        pending = materialize(
            skew_join(members, (oversized_buckets, "bucket"), how="left_semi")
        )
    buckets = reduce(DataFrame.unionByName, final_assignments).groupBy("bucket")
    candidate_buckets = (
        buckets.agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )
    return candidate_buckets.mapInArrow(
        partial(link_buckets, rule.max_distance), "a long, b long"
    )


def _refine_bucket(block_index: int, block_width: int) -> Column:
    """Return a struct of the sub-``bucket`` keyed on the given block of ``rest``, and ``rest`` without that block."""
    bits = F.col("rest")
    start = block_index * block_width
    upper_bits = F.shiftrightunsigned(bits, start)
    remaining_bits = F.shiftleft(
        F.shiftrightunsigned(upper_bits, block_width), start
    ).bitwiseOR(bits.bitwiseAND(2**start - 1))
    bucket = F.xxhash64(
        "bucket", F.lit(block_index), upper_bits.bitwiseAND(2**block_width - 1)
    )
    return F.struct(bucket.alias("bucket"), remaining_bits.alias("rest"))


@stored
def _grouped(docs: DataFrame, rule: SimHashRule) -> DataFrame:
    """Return the :func:`compute_fingerprints` rows with ``first``, the smallest document key in their component."""
    fingerprints = materialize(compute_fingerprints(docs, rule.shingle_words))
    labels = connected_components(find_hamming_edges(fingerprints, rule)).toDF(
        "fingerprint", "label"
    )
    labelled = skew_join(fingerprints, (labels, "fingerprint"))
    members = materialize(
        labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    )
    representatives = materialize(
        members.groupBy("label").agg(F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"))
    )
    return skew_join(members, (representatives, "label")).drop("label")
