"""DuckDB reference SQL for the rating queries."""

from tastewatch.queries.inputs_sql import (
    IS_USABLE,
    PARSED_LINES,
    RATED_PAIRS,
    USABLE_FEED,
    USABLE_RATINGS,
    unpivot_sides,
)


def _string_hash(key: str) -> str:
    utf16_units = f"""flatten([
        CASE WHEN point < 65536 THEN [point] ELSE [55296 + (point - 65536) // 1024, 56320 + point % 1024] END
        FOR point IN [unicode({key}[n])::bigint FOR n IN generate_series(1, length(coalesce({key}, '')))]])"""
    unsigned_hash = f"list_reduce([0::bigint] || {utf16_units}, lambda total, unit: (31 * total + unit) % 4294967296)"
    return f"(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)::int"


_MEAN_AND_COUNT = """avg(rating) FILTER (isfinite(rating)) AS avg_rating,
    count(*) FILTER (isfinite(rating)) AS num_ratings"""
_EDGES = f"(SELECT DISTINCT user_key, item_key FROM {USABLE_RATINGS})"

IMPORT_RATINGS = (
    f"SELECT user_key, item_key, rating FROM {PARSED_LINES} WHERE reason IS NULL"
)

REJECTED_RATING_LINES = f"SELECT file_name, line, n_fields, reason FROM {PARSED_LINES} WHERE reason IS NOT NULL"

EXPLORE_RATINGS = f"""
WITH means AS (SELECT side, entity_key, {_MEAN_AND_COUNT} FROM {unpivot_sides("ratings")} GROUP BY ALL),
scale AS (
    SELECT min(rating) AS low, greatest(1, 2 * ceil(max(rating) - min(rating))) AS n
    FROM ratings WHERE isfinite(rating)),
placed AS (
    SELECT side, low,
           CASE WHEN num_ratings > 0 THEN least(floor((avg_rating - low) * 2), n - 1)::int END AS bucket
    FROM means, scale)
SELECT side, bucket, (low + bucket / 2) || ' - ' || (low + (bucket + 1) / 2) AS label, count(*) AS n_keys
FROM placed GROUP BY ALL"""

RATINGS_SCHEMA_REPORT = """
SELECT 'rating_id' AS column_name, 1 AS position, 'bigint' AS data_type, count(*) AS n_rows,
       count(*) - count(rating_id) AS n_null, NULL::bigint AS n_not_finite, NULL::int AS max_length
FROM ratings
UNION ALL
SELECT 'user_key', 2, 'string', count(*), count(*) - count(user_key), NULL, max(length(user_key))::int FROM ratings
UNION ALL
SELECT 'item_key', 3, 'string', count(*), count(*) - count(item_key), NULL, max(length(item_key))::int FROM ratings
UNION ALL
SELECT 'rating', 4, 'double', count(*), count(*) - count(rating), count(*) FILTER (NOT isfinite(rating)), NULL
FROM ratings
UNION ALL
SELECT 'rated_at', 5, 'timestamp', count(*), count(*) - count(rated_at), NULL, NULL FROM ratings"""

DESCRIBE_RATINGS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
FROM (SELECT {column}::double AS value FROM {table}) WHERE isfinite(value)"""
    for table in ("ratings", "new_ratings")
    for column in ("rating_id", "rating")
)

USER_RATING_SUMMARY = (
    f"SELECT user_key, {_MEAN_AND_COUNT} FROM ratings GROUP BY user_key"
)

USER_RATING_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, num_ratings DESC, user_key NULLS LAST) AS position
FROM ({USER_RATING_SUMMARY})"""

ITEM_RATING_SUMMARY = f"""
SELECT *, row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, num_ratings DESC, item_key NULLS LAST) AS position
FROM (SELECT item_key, {_MEAN_AND_COUNT} FROM ratings GROUP BY item_key)"""

TOP_RATED_KEYS = f"""
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY avg_rating DESC, num_ratings DESC, entity_key NULLS LAST)::int
           AS position,
       entity_key, avg_rating, num_ratings
FROM (SELECT side, entity_key, {_MEAN_AND_COUNT} FROM {unpivot_sides("ratings")} WHERE isfinite(rating) GROUP BY ALL)
QUALIFY position <= 20"""

RATING_VALUE_DISTRIBUTION = """
SELECT *, n_ratings / sum(n_ratings) OVER () AS share,
       sum(n_ratings) OVER (ORDER BY rating) / sum(n_ratings) OVER () AS cumulative_share
FROM (
    SELECT rating, count(*) AS n_ratings, count(DISTINCT user_key) AS n_users, count(DISTINCT item_key) AS n_items
    FROM ratings WHERE isfinite(rating) GROUP BY rating)"""

RATING_DENSITY = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_key) AS n_users, count(DISTINCT item_key) AS n_items,
       count(DISTINCT (user_key, item_key)) AS n_pairs, n_pairs / nullif(n_users * n_items, 0) AS density,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM {USABLE_RATINGS}"""

RATING_ACTIVITY_BANDS = f"""
SELECT side, (2 ** floor(log2(n)))::bigint AS band, count(*) AS n_keys, sum(n)::bigint AS n_ratings,
       max(n) AS max_ratings, sum(n) / (SELECT count(*) FROM {USABLE_RATINGS}) AS rating_share
FROM (SELECT side, entity_key, count(*) AS n FROM {unpivot_sides(USABLE_RATINGS)} GROUP BY ALL)
GROUP BY side, band"""

PURCHASE_RATING_HISTOGRAM = f"""
WITH purchases AS (
    SELECT o_custkey AS user_key, l_partkey AS item_key, l_quantity AS rating
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE {IS_USABLE}),
means AS (SELECT side, entity_key, avg(rating) AS mean FROM {unpivot_sides("purchases")} GROUP BY ALL),
scale AS (SELECT min(rating) AS low, greatest(1, ceil((max(rating) - min(rating)) / 2)) AS n FROM purchases)
SELECT side, bucket, low + 2 * bucket AS lower_edge, low + 2 * (bucket + 1) AS upper_edge, count(*) AS n_keys
FROM (SELECT side, low, least(floor((mean - low) / 2), n - 1)::int AS bucket FROM means, scale)
GROUP BY ALL"""

HASHED_RATING_IDS = f"""
SELECT rating_id, {_string_hash("user_key")} AS user_id, {_string_hash("item_key")} AS item_id, rating FROM ratings"""

HASH_COLLISION_CHECK = " UNION ALL ".join(
    f"""
SELECT '{side}' AS side, count(*) AS n_keys, count(DISTINCT {_string_hash("entity_key")}) AS n_ids,
       n_keys - n_ids AS n_collisions, n_keys = n_ids AS safe
FROM (SELECT DISTINCT {side}_key AS entity_key FROM ratings)"""
    for side in ("user", "item")
)

COLLIDING_KEYS = f"""
SELECT side, entity_key, hash_id, count(*) OVER (PARTITION BY side, hash_id) AS n_sharing, n_rows
FROM (
    SELECT *, {_string_hash("entity_key")} AS hash_id
    FROM (SELECT side, entity_key, count(*) AS n_rows FROM {unpivot_sides("ratings")} GROUP BY ALL)
    WHERE entity_key IS NOT NULL)
QUALIFY n_sharing > 1"""

DENSE_ID_MAPS = f"""
SELECT side, entity_key, (row_number() OVER (PARTITION BY side ORDER BY entity_key) - 1)::int AS entity_id
FROM (SELECT DISTINCT side, entity_key FROM {unpivot_sides("ratings")} WHERE entity_key IS NOT NULL)"""

INDEXED_RATINGS = f"""
WITH ids AS ({DENSE_ID_MAPS})
SELECT rating_id, user_key, item_key, rating, u.entity_id AS user_id, i.entity_id AS item_id
FROM ratings
JOIN ids u ON u.side = 'user' AND u.entity_key = user_key
JOIN ids i ON i.side = 'item' AND i.entity_key = item_key"""

EXTEND_ID_MAPS = f"""
WITH stored AS (
    SELECT 'user' AS side, user_key AS entity_key, user_id AS entity_id FROM user_factors
    UNION ALL
    SELECT 'item', item_key, item_id FROM item_factors),
unknown AS (
    SELECT side, entity_key FROM {unpivot_sides(RATED_PAIRS)} WHERE entity_key IS NOT NULL
    EXCEPT
    SELECT side, entity_key FROM stored)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT side, entity_key, coalesce(largest, -1) + row_number() OVER (PARTITION BY side ORDER BY entity_key), true
FROM unknown LEFT JOIN (SELECT side, max(entity_id) AS largest FROM stored GROUP BY side) USING (side)"""

MERGE_NEW_RATINGS = f"""
SELECT user_key, item_key, rating_id, rating, rated_at, origin
FROM (
    SELECT *, 'ratings' AS origin FROM {USABLE_RATINGS}
    UNION ALL BY NAME
    SELECT *, 'new_ratings' AS origin FROM {USABLE_FEED})
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_key, item_key ORDER BY rated_at DESC NULLS LAST, origin = 'new_ratings' DESC, rating_id DESC)"""

RATING_GRAPH_COMPONENTS = f"""
WITH RECURSIVE edges AS (
    SELECT 'user' AS side, user_key AS entity_key, 'item' AS other_side, item_key AS other_key FROM {_EDGES}
    UNION ALL
    SELECT 'item', item_key, 'user', user_key FROM {_EDGES}),
spread(side, entity_key, component, changed) AS (
    SELECT DISTINCT 'user', user_key, user_key, true FROM {_EDGES}
    UNION ALL
    SELECT side, entity_key, min(component), min(component) IS DISTINCT FROM min(component) FILTER (is_own)
    FROM (
        SELECT side, entity_key, component, true AS is_own FROM spread
        UNION ALL
        SELECT other_side, other_key, component, false FROM spread JOIN edges USING (side, entity_key))
    WHERE (SELECT bool_or(changed) FROM spread)
    GROUP BY side, entity_key)
SELECT *, count(*) FILTER (side = 'user') OVER whole AS n_users, count(*) FILTER (side = 'item') OVER whole AS n_items
FROM (SELECT side, entity_key, min(component) AS component FROM spread GROUP BY ALL)
WINDOW whole AS (PARTITION BY component)"""

DENSE_RATING_CORE = f"""
WITH RECURSIVE peeled(step, user_key, item_key, stays) AS (
    SELECT 0, user_key, item_key, NULL::boolean FROM {_EDGES}
    UNION ALL
    SELECT step + 1, user_key, item_key,
           count(*) OVER (PARTITION BY user_key) >= 10 AND count(*) OVER (PARTITION BY item_key) >= 10
    FROM peeled
    WHERE stays IS NOT false AND (SELECT bool_or(stays IS NOT true) FROM peeled)),
core AS (SELECT * FROM peeled WHERE stays AND step = (SELECT max(step) FROM peeled))
SELECT *
FROM (SELECT side, entity_key, count(*) AS n_core FROM {unpivot_sides("core")} GROUP BY ALL)
JOIN (SELECT side, entity_key, count(*) AS n_links FROM {unpivot_sides(_EDGES)} GROUP BY ALL) USING (side, entity_key)"""
