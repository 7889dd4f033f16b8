"""Exact deduplication of long substrings across documents, by ranking suffixes with prefix doubling.

A byte is removed if it lies in a *window* of ``min_bytes`` bytes that also occurs in a document with a smaller
``doc_id``. Windows are matched against the original input and never span documents. Duplicates within a single
document are ignored.

A global suffix sort would shuffle one row per byte in every pass, so suffixes are sorted within buckets instead:

1. Each window gets a content-defined anchor, so identical windows share a bucket. Consecutive windows with the same
   anchor are grouped into a *tile*. Buckets whose tiles all come from one document have no matches and are pruned.
2. Identical tiles would get the same ranks, so only the first document's tile is ranked. The others are removed in
   full.
3. :func:`rank_windows` sorts ``(rank, rank at a later offset)`` pairs at increasing offsets. All passes preserve the
   partitioning by bucket, so they share a single shuffle.
4. Buckets of skewed anchors are salted. Each sub-bucket is ranked independently, and first occurrences are then
   compared across sub-buckets.

Hashes are only used for partitioning; matches are determined by comparing bytes. See :mod:`tastewatch.llm.documents`
for edge-case rows.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastewatch.llm.documents import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    doc_id,
    with_doc_key,
    select_keyed_text,
)
from tastewatch.llm.kernels.tiles import cut_tiles, find_tiles, remove_ranges
from tastewatch.llm.steps import stored
from tastewatch.workspace import get_default_parallelism, materialize

# Maximum prefix length in the first pass, which uses the raw bytes of each half of the prefix as its rank.
FIRST_PREFIX_BYTES = 32
TILES_PER_TASK = 20_000
SAMPLES_PER_BUCKET = 16
# Limits the broadcast size. Any anchor past this limit accounts for fewer than one in 100,000 tiles.
MAX_SALTED_ANCHORS = 100_000
# Up to this many copies of a row are cheaper to reprocess than to deduplicate, which shuffles all the text.
MAX_ROW_DUPLICATES = 16

TILE_TYPE = "struct<bucket: long, salted: boolean, start: int, size: int>"


def drop_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, bucket_tiles: int = 2_000
) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_bytes, spans, kept)`` for every row.

    ``spans`` holds the maximal removed ranges as ``(start, size)`` in UTF-8 bytes. ``kept`` is the remaining content;
    it is binary because a range may end mid-character. ``bucket_tiles`` only controls which buckets are salted.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    docs_with_ranges = join_on_doc_key(
        docs, _repeated_ranges(docs, min_bytes, bucket_tiles)
    ).select("id", "text", "ranges")
    schema = "id long, n_bytes long, spans array<struct<start: long, size: long>>, kept binary"
    return docs_with_ranges.mapInArrow(remove_ranges, schema).select(
        doc_id(), "n_bytes", "spans", "kept"
    )


def rank_windows(tiles: DataFrame, window: int) -> DataFrame:
    """Return each window of ``tiles`` with its ``offset`` and ``rank``. Sorting by rank gives a bucket's suffix array.

    Identical windows have equal ranks, and ``first_id`` is the first document with that rank. A suffix is pruned as
    soon as its rank is unique, unless its bucket is salted and it may still match in another sub-bucket. Only salted
    rows retain ``bytes``.
    """
    prefix_lengths = _prefix_lengths(window)
    offset = F.col("offset")
    by_rank_pair = Window.partitionBy("bucket").orderBy("rank", "further")
    half_length = prefix_lengths[0] // 2
    rank_pairs = (
        tiles.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("size") - prefix_lengths[0]))
        )
        .filter(_is_needed(prefix_lengths))
        .withColumns(
            {
                "rank": _bytes_at(offset, half_length),
                "further": _bytes_at(
                    offset + half_length, prefix_lengths[0] - half_length
                ),
            }
        )
        .withColumn("bytes", F.when(F.col("salted"), F.col("bytes")))
    )
    for pass_index in range(1, len(prefix_lengths)):
        ranked = rank_pairs.withColumns(
            {
                "rank": F.rank().over(by_rank_pair),
                "last_place": F.count("*").over(by_rank_pair),
            }
        )
        step = prefix_lengths[pass_index] - prefix_lengths[pass_index - 1]
        left_rank, right_rank = (
            F.max(F.when(F.col("shift") == shift, F.col("rank"))) for shift in (0, step)
        )
        rank_pairs = (
            ranked.filter("last_place > rank OR salted")
            .withColumn("shift", F.explode(F.lit([0, step])))
            .withColumn("offset", offset - F.col("shift"))
            .filter(_is_needed(prefix_lengths[pass_index:]))
            .groupBy(*tiles.columns, "offset")
            .agg(left_rank.alias("rank"), right_rank.alias("further"))
            .dropna(subset=["rank", "further"])
        )
    first_id = F.min("id").over(Window.partitionBy("bucket", "rank", "further"))
    return rank_pairs.withColumns(
        {"rank": F.rank().over(by_rank_pair), "first_id": first_id}
    ).drop("further")


def _prefix_lengths(window: int) -> list[int]:
    """Return the prefix length in bytes ranked by each pass, e.g. 25, 50 and 100."""
    return (
        [window]
        if window <= FIRST_PREFIX_BYTES
        else [*_prefix_lengths(math.ceil(window / 2)), window]
    )


def _is_needed(prefix_lengths: list[int]) -> Column:
    """Check whether the ``prefix_lengths[0]``-byte prefix at ``offset`` is needed to rank any window of the tile."""
    shifts = {0}
    for length, next_length in pairwise(prefix_lengths):
        shifts |= {shift + next_length - length for shift in shifts}
    return F.expr(
        " OR ".join(
            f"offset BETWEEN {shift} AND {shift - prefix_lengths[-1]} + size"
            for shift in sorted(shifts)
        )
    )


def _bytes_at(offset: Column, n_bytes: int) -> Column:
    """Return a byte slice as a string, which Spark compares like binary but without copying. May be invalid UTF-8."""
    return F.substring("bytes", offset + 1, n_bytes).cast("string")


def _tiles(keyed_docs: DataFrame, window: int) -> DataFrame:
    return keyed_docs.mapInArrow(
        partial(find_tiles, window),
        "id long, digest long, anchor long, start int, size int",
    )


def _deduplicate_if_skewed(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` if any row is heavily duplicated, since the tiles of all its copies would go to one task."""
    if (
        with_doc_key(docs)
        .groupBy(*DOC_KEY_COLUMNS)
        .count()
        .filter(F.col("count") > MAX_ROW_DUPLICATES)
        .isEmpty()
    ):
        return docs
    return materialize(docs.select("doc_id", "text").distinct())


def _estimate_salt_counts(docs: DataFrame, window: int, bucket_tiles: int) -> DataFrame:
    """Return ``(anchor, n_salts)`` for anchors estimated from a sample to have more than ``bucket_tiles`` tiles."""
    fraction = min(1.0, SAMPLES_PER_BUCKET / bucket_tiles)
    anchor_counts = (
        _tiles(select_keyed_text(docs).sample(fraction, seed=0), window)
        .groupBy("anchor")
        .count()
    )
    salt_counts = anchor_counts.select(
        "anchor", F.ceil(F.col("count") / (fraction * bucket_tiles)).alias("n_salts")
    )
    return materialize(
        salt_counts.filter("n_salts > 1")
        .orderBy(F.desc("n_salts"))
        .limit(MAX_SALTED_ANCHORS)
    )


@stored
def _shared_tiles(docs: DataFrame, window: int, bucket_tiles: int) -> DataFrame:
    """Return, per document, the ``tiles`` whose anchor may also occur in another document. No text is shuffled."""
    is_salted = F.col("n_salts").isNotNull()
    by_bucket = Window.partitionBy("bucket")
    salted_bucket = F.xxhash64(
        "anchor", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS, "start"), "n_salts")
    )
    return (
        _tiles(select_keyed_text(docs), window)
        .join(
            F.broadcast(_estimate_salt_counts(docs, window, bucket_tiles)),
            "anchor",
            "left",
        )
        .withColumns(
            {
                "salted": is_salted,
                "bucket": F.when(is_salted, salted_bucket).otherwise(F.col("anchor")),
            }
        )
        .withColumn(
            "is_shared", F.min("id").over(by_bucket) < F.max("id").over(by_bucket)
        )
        .filter("is_shared OR salted")
        .repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.collect_set(F.struct("bucket", "salted", "start", "size")).alias("tiles")
        )
    )


@stored
def _tile_bytes(docs: DataFrame, window: int, bucket_tiles: int) -> DataFrame:
    docs_with_tiles = join_on_doc_key(
        docs, _shared_tiles(docs, window, bucket_tiles), "inner"
    ).drop("row")
    tiles = docs_with_tiles.mapInArrow(
        cut_tiles, f"id long, digest long, tile {TILE_TYPE}, bytes binary"
    )
    return tiles.select(*DOC_KEY_COLUMNS, "tile.*", "bytes")


@stored
def _tiles_to_rank(docs: DataFrame, window: int, bucket_tiles: int) -> DataFrame:
    """Return duplicate tiles, flagged ``is_copy``, and the originals that need ranking, with their ``bytes``.

    An original needs ranking if its bucket is salted or contains a tile with different content.
    """
    by_content = Window.partitionBy("bucket").orderBy("bytes")
    by_bucket = by_content.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = F.col("id") > F.min("id").over(
        by_content.rangeBetween(Window.currentRow, Window.currentRow)
    )
    has_distinct_tiles = F.first("bytes").over(by_bucket) != F.last("bytes").over(
        by_bucket
    )
    tiles = _tile_bytes(docs, window, bucket_tiles).withColumns(
        {"is_copy": is_duplicate, "has_rival": has_distinct_tiles}
    )
    selected_tiles = tiles.filter("is_copy OR has_rival OR salted").drop("has_rival")
    return selected_tiles.withColumn("bytes", F.when(~F.col("is_copy"), F.col("bytes")))


@stored
def _repeated_ranges(docs: DataFrame, window: int, bucket_tiles: int) -> DataFrame:
    """Return, per document, possibly overlapping byte ``ranges`` that together cover its duplicate windows."""
    tiles = _tiles_to_rank(_deduplicate_if_skewed(docs), window, bucket_tiles)
    originals = tiles.filter("NOT is_copy").drop("is_copy")
    n_partitions = max(
        get_default_parallelism(docs.sparkSession),
        math.ceil(originals.count() / TILES_PER_TASK),
    )
    is_duplicate = F.col("id") > F.col("first_id")
    offset = F.col("offset")
    # A tile's windows overlap, so its duplicate windows form a single range. Unresolved windows retain their bytes.
    ranges = materialize(
        rank_windows(originals.repartition(n_partitions, "bucket"), window)
        .filter(is_duplicate | F.col("salted"))
        .withColumn(
            "bytes", F.when(~is_duplicate, F.substring("bytes", offset + 1, window))
        )
        .groupBy("bucket", *DOC_KEY_COLUMNS, F.col("start").alias("tile"), "bytes")
        .agg(
            F.min(F.col("start") + offset).alias("start"),
            (F.max(offset) - F.min(offset) + window).alias("size"),
        )
        .drop("bucket", "tile")
    )
    unresolved = ranges.filter("bytes IS NOT NULL").withColumn(
        "first_id", F.min("id").over(Window.partitionBy("bytes"))
    )
    duplicate_dfs = (
        ranges.filter("bytes IS NULL"),
        unresolved.filter(is_duplicate),
        tiles.filter("is_copy"),
    )
    duplicate_ranges = reduce(
        DataFrame.union,
        (df.select(*DOC_KEY_COLUMNS, "start", "size") for df in duplicate_dfs),
    ).repartition(*DOC_KEY_COLUMNS)
    return duplicate_ranges.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct("start", "size")).alias("ranges")
    )
