"""Exact item neighbours by rater overlap, without generating a row for every item pair in a basket.

A basket is the set of items one user has rated. Items are hashed into buckets, each basket is replicated to every
bucket containing one of its items, and the bucket's task counts overlaps and keeps each item's top neighbours.
Skewed keys are handled separately:

- The 31 heaviest raters have no basket. Each is one bit in a per-item bitmask, and bitmasks are compared instead.
- Other large baskets are shuffled in pages.
- An item whose raters' baskets would overflow a bucket is salted across several, and its partial counts are summed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewatch.functions.hashing import explode_shards, assign_shard
from tastewatch.kernels.arrays import values
from tastewatch.kernels.baskets import pack_codes
from tastewatch.kernels.overlap import (
    ID_UNIT,
    MAX_HEAVY_RATERS,
    SPLIT_BIT,
    RaterCounts,
    count_common_raters,
)
from tastewatch.operators.graph import build_rating_edges
from tastewatch.operators.ordered import with_global_row_number, top_k
from tastewatch.operators.skew import skew_join
from tastewatch.workspace import (
    get_default_parallelism,
    materialize,
    get_max_rows_per_task,
)

# Work is measured in item-neighbour co-occurrences, which are much cheaper to process than rows.
SLICES_PER_BUCKET = 32
# More buckets mean more basket replication. At the target count, buckets grow by up to MAX_BUCKET_GROWTH times instead.
TARGET_BUCKETS = 24
MAX_BUCKET_GROWTH = 4

PAIR_COUNTS_SCHEMA = (
    "id bigint, neighbour_id bigint, n_light bigint, n_heavy bigint, n_both bigint"
)


def find_jaccard_neighbours(
    ratings: DataFrame, k: int = 10, min_common: int = 3
) -> DataFrame:
    """Find each item's top ``k`` neighbours by Jaccard similarity of raters, requiring ``min_common`` shared raters."""
    if k < 1 or min_common < 1:
        raise ValueError(
            f"k and min_common must be at least 1, got {k} and {min_common}"
        )
    bucket_capacity = SLICES_PER_BUCKET * get_max_rows_per_task(ratings.sparkSession)
    page_size = math.isqrt(bucket_capacity)

    edges, n_heavy_raters = _add_rater_stats(
        build_rating_edges(ratings), heavy_above=page_size // 4
    )
    items = _encode_items(edges, min_common, page_size, bucket_capacity)
    rater_counts, total_work = _collect_rater_counts(items)
    buckets_at_capacity = total_work / bucket_capacity
    desired_buckets = max(
        min(buckets_at_capacity, TARGET_BUCKETS),
        buckets_at_capacity / MAX_BUCKET_GROWTH,
    )
    n_buckets = max(
        get_default_parallelism(ratings.sparkSession), math.ceil(desired_buckets)
    )

    basket_items = skew_join(
        edges.filter("bit = 0"),
        (items.select("item_key", "code", "n_pieces"), "item_key"),
        how="inner",
    )
    basket_items = basket_items.withColumn(
        "n_pages", F.ceil(F.col("basket_size") / page_size)
    )
    blocks = _build_basket_blocks(basket_items, basket_items, n_buckets).withColumn(
        "counts", F.lit(1)
    )
    if n_heavy_raters >= min_common:
        candidate_blocks = _build_basket_blocks(
            *_heavy_only_candidates(items, k, min_common, page_size), n_buckets
        )
        blocks = blocks.union(candidate_blocks.withColumn("counts", F.lit(0)))

    buckets = blocks.repartitionById(n_buckets, "bucket").groupBy("bucket")
    pair_counts = buckets.applyInArrow(
        lambda bucket: count_common_raters(k, min_common, rater_counts, bucket),
        PAIR_COUNTS_SCHEMA,
    )
    return _select_top_neighbours(pair_counts, items, k, min_common)


def _add_rater_stats(edges: DataFrame, heavy_above: int) -> tuple[DataFrame, int]:
    """Return the edges with their rater's ``basket_size`` and ``bit`` (0 unless heavy), and the heavy rater count."""
    raters = materialize(
        edges.groupBy("user_key").agg(F.count("*").alias("basket_size"))
    )
    heavy_raters = (
        raters.filter(F.col("basket_size") > heavy_above)
        .orderBy(F.desc("basket_size"))
        .limit(MAX_HEAVY_RATERS)
    )
    heavy_keys = [rater.user_key for rater in heavy_raters.collect()]
    return materialize(
        skew_join(
            edges,
            (raters.withColumn("bit", _heavy_rater_bitmask(heavy_keys)), "user_key"),
        )
    ), len(heavy_keys)


def _heavy_rater_bitmask(heavy_keys: list[str]) -> Column:
    """Return a distinct bit (1, 2, 4, ...) for each user in ``heavy_keys``, and 0 for all others."""
    position = F.array_position(
        F.lit(heavy_keys).cast("array<string>"), F.col("user_key")
    ).cast("int")
    return F.shiftright(
        F.call_function("shiftleft", F.lit(1).cast("long"), position), 1
    )


def _encode_items(
    edges: DataFrame, min_common: int, page_size: int, bucket_capacity: int
) -> DataFrame:
    """Return items with at least ``min_common`` raters, with their bit-packed ``code`` and shard count ``n_pieces``.

    Tied neighbours have equal rater counts, and ids follow key order within a count, so ids can break ties.
    """
    heavy_work = 1 + page_size // MAX_HEAVY_RATERS
    items = edges.groupBy("item_key").agg(
        F.count("*").alias("n_raters"),
        F.bit_or("bit").alias("heavy_bits"),
        F.sum(
            F.when(F.col("bit") == 0, F.col("basket_size")).otherwise(heavy_work)
        ).alias("work"),
    )
    n_shards = F.ceil(F.col("work") / bucket_capacity)
    code = (
        F.col("id") * ID_UNIT
        + F.when(n_shards > 1, SPLIT_BIT).otherwise(0)
        + F.col("heavy_bits")
    )
    indexed_items = with_global_row_number(
        items.filter(F.col("n_raters") >= min_common), ["n_raters", "item_key"], "id"
    )
    return indexed_items.withColumns({"n_pieces": n_shards, "code": code})


def _collect_rater_counts(items: DataFrame) -> tuple[RaterCounts, int]:
    """Collect the rater count lookup and total work. ``n`` edges yield at most ``sqrt(2 n)`` distinct counts."""
    by_rater_count = items.groupBy("n_raters").agg(
        F.min("id").alias("first_id"), F.sum("work").alias("work")
    )
    table = by_rater_count.toArrow().sort_by("n_raters")
    return RaterCounts(values(table["first_id"]), values(table["n_raters"])), int(
        values(table["work"]).sum()
    )


def _build_basket_blocks(
    query_items: DataFrame, neighbours: DataFrame, n_buckets: int
) -> DataFrame:
    """Build one row per bucket and basket page, with the bucket's items in ``own`` and the page's in ``others``.

    Replicated pages dominate the shuffle size, so each is packed into binary first.
    """
    bucket = assign_shard(
        n_buckets, "code", assign_shard(F.col("n_pieces"), "user_key")
    )
    page = assign_shard(F.col("n_pages"), "code")
    bucket_items = query_items.groupBy(
        "user_key", "n_pages", bucket.alias("bucket")
    ).agg(F.collect_list("code").alias("own"))
    pages = neighbours.groupBy("user_key", page.alias("page")).agg(
        F.collect_list("code").alias("others")
    )
    pages = pages.withColumn(
        "others", F.arrow_udf(pack_codes, "binary")(F.sort_array("others"))
    )
    bucket_items_by_page = bucket_items.withColumn(
        "page", explode_shards(F.col("n_pages"))
    )
    return bucket_items_by_page.join(pages, ["user_key", "page"]).select(
        "bucket", "own", "others"
    )


def _heavy_only_candidates(
    items: DataFrame, k: int, min_common: int, page_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the items that could qualify through heavy raters alone, and their candidate neighbours.

    Among items with the same bitmask, those with the fewest raters are the most similar to any other item,
    so the first ``k + 1`` per bitmask are enough. They form one synthetic basket that adds nothing to the counts.
    """
    eligible_items = items.filter(F.bit_count("heavy_bits") >= min_common).withColumn(
        "user_key", F.lit("")
    )
    candidates = materialize(top_k(eligible_items, ["heavy_bits"], ["id"], k + 1))
    n_pages = F.lit(1 + candidates.count() // page_size)
    return eligible_items.withColumn("n_pages", n_pages), candidates.withColumn(
        "n_pages", n_pages
    )


def _select_top_neighbours(
    pair_counts: DataFrame, items: DataFrame, k: int, min_common: int
) -> DataFrame:
    """Sum the partial counts of salted items, keep each item's top ``k`` neighbours, and map ids back to keys."""
    pairs = (
        pair_counts.groupBy("id", "neighbour_id", "n_both")
        .agg((F.sum("n_light") + F.max("n_heavy")).alias("n_common"))
        .filter(F.col("n_common") >= min_common)
        .withColumn(
            "similarity", F.col("n_common") / (F.col("n_both") - F.col("n_common"))
        )
    )
    top_pairs = materialize(
        top_k(
            pairs, ["id"], [F.desc("similarity"), F.desc("n_common"), "neighbour_id"], k
        )
    )
    key_lookup = items.select("id", "item_key")
    with_keys = skew_join(
        top_pairs,
        (key_lookup, "id"),
        (key_lookup.toDF("neighbour_id", "neighbour_key"), "neighbour_id"),
    )
    return with_keys.select(
        "item_key", "position", "neighbour_key", "n_common", "similarity"
    )
