"""DuckDB reference SQL for the recommendation and nearest-neighbour queries, using brute-force search."""

from tastewatch.queries.inputs_sql import RATED_PAIRS, USABLE_FEED, USABLE_RATINGS

_SCORES = """(
    SELECT user_id, user_key, item_id, item_key, list_dot_product(u.features::double[], i.features::double[]) AS score
    FROM user_factors u, item_factors i)"""

_COSINES = """(
    WITH items AS (
        SELECT item_id, item_key, features::double[] AS vector, sqrt(list_dot_product(vector, vector)) AS norm
        FROM item_factors)
    SELECT a.item_id, a.item_key, b.item_id AS neighbour_id, b.item_key AS neighbour_key,
           list_dot_product(a.vector, b.vector) / (a.norm * b.norm) AS similarity
    FROM items a, items b WHERE a.item_id <> b.item_id AND a.norm > 0 AND b.norm > 0)"""


def _top_ten(scores: str) -> str:
    return f"""
SELECT user_key, row_number() OVER (PARTITION BY user_key ORDER BY score DESC, item_id)::int AS position,
       item_key, score
FROM {scores} QUALIFY position <= 10"""


PUBLISH_RECOMMENDATIONS = _top_ten(_SCORES)

EXPORT_SERVING_TABLES = f"""
WITH lists AS (
    SELECT user_key, list(item_key ORDER BY position) AS listed FROM ({PUBLISH_RECOMMENDATIONS}) GROUP BY ALL)
SELECT 'user' AS side, user_key AS entity_key, user_id AS entity_id, features, coalesce(listed, []) AS top_items
FROM user_factors LEFT JOIN lists USING (user_key)
UNION ALL
SELECT 'item', item_key, item_id, features, NULL FROM item_factors"""

UNSEEN_RECOMMENDATIONS = _top_ten(
    f"{_SCORES} ANTI JOIN ratings USING (user_key, item_key)"
)

ITEM_AUDIENCES = f"""
SELECT item_key, row_number() OVER (PARTITION BY item_key ORDER BY score DESC, user_id)::int AS position,
       user_key, score
FROM {_SCORES} QUALIFY position <= 10"""

COLD_USER_RECOMMENDATIONS = f"""
WITH cold AS (SELECT user_key FROM {RATED_PAIRS} WHERE user_key IS NOT NULL EXCEPT SELECT user_key FROM user_factors),
trusted AS (
    SELECT item_key, avg(rating) AS avg_rating, count(*) AS n
    FROM ratings WHERE item_key IS NOT NULL AND isfinite(rating) GROUP BY item_key HAVING n > 10)
SELECT user_key, row_number() OVER (PARTITION BY user_key ORDER BY avg_rating DESC, n DESC, item_key)::int AS position,
       item_key, avg_rating
FROM (SELECT * FROM cold, trusted) ANTI JOIN {RATED_PAIRS} USING (user_key, item_key)
QUALIFY position <= 10"""

REFRESH_RECOMMENDATIONS = f"""
WITH first_lists AS ({UNSEEN_RECOMMENDATIONS}),
second_lists AS ({_top_ten(f"{_SCORES} ANTI JOIN {RATED_PAIRS} USING (user_key, item_key)")}),
stale AS (SELECT user_key FROM first_lists SEMI JOIN new_ratings USING (user_key, item_key))
SELECT *, 1 AS revision FROM first_lists ANTI JOIN stale USING (user_key)
UNION ALL
SELECT *, 2 FROM second_lists SEMI JOIN stale USING (user_key)"""

RANKING_QUALITY = f"""
WITH liked AS (
    SELECT DISTINCT user_key, item_key FROM {USABLE_FEED} SEMI JOIN user_factors USING (user_key) WHERE rating >= 4),
hits AS (
    SELECT user_key, count(*) AS n_liked, count(position) AS n_hits, coalesce(sum(1 / log2(position + 1)), 0) AS gain
    FROM liked LEFT JOIN ({PUBLISH_RECOMMENDATIONS}) USING (user_key, item_key) GROUP BY user_key)
SELECT user_key, n_liked, n_hits, n_hits / 10 AS precision_at_10, n_hits / n_liked AS recall_at_10,
       gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(10, n_liked))]) AS ndcg_at_10
FROM hits"""

RECOMMENDATION_EXPOSURE = f"""
WITH listed AS (SELECT item_key, count(*) AS n, min(position) AS best FROM ({PUBLISH_RECOMMENDATIONS}) GROUP BY ALL),
rated AS (SELECT item_key, count(*) AS n FROM ratings WHERE isfinite(rating) GROUP BY ALL)
SELECT item_key, coalesce(listed.n, 0) AS n_lists,
       n_lists / nullif((SELECT count(*) FROM user_factors), 0) AS user_share,
       best AS best_position, coalesce(rated.n, 0) AS n_ratings
FROM item_factors LEFT JOIN listed USING (item_key) LEFT JOIN rated USING (item_key)"""

SIMILAR_ITEMS = f"""
SELECT item_key,
       row_number() OVER (PARTITION BY item_key ORDER BY round(similarity, 13) DESC, neighbour_id)::int AS position,
       neighbour_key, similarity
FROM {_COSINES} QUALIFY position <= 10"""

CO_RATED_ITEMS = f"""
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY item_key) AS raters
    FROM (SELECT DISTINCT user_key, item_key FROM {USABLE_RATINGS})),
pairs AS (
    SELECT a.item_key, b.item_key AS neighbour_key, count(*) AS n_common,
           count(*) / (any_value(a.raters + b.raters) - count(*)) AS similarity
    FROM links a JOIN links b ON a.user_key = b.user_key AND a.item_key <> b.item_key
    GROUP BY a.item_key, b.item_key HAVING n_common >= 3)
SELECT item_key,
       row_number() OVER (PARTITION BY item_key ORDER BY similarity DESC, n_common DESC, neighbour_key)::int
           AS position,
       neighbour_key, n_common, similarity
FROM pairs QUALIFY position <= 10"""

SIMILAR_ITEM_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT item_id, neighbour_id FROM {_COSINES} WHERE similarity >= 0.99),
reached(item_key, item_id) AS (
    SELECT item_key, item_id FROM item_factors
    UNION
    SELECT item_key, neighbour_id FROM reached JOIN links USING (item_id))
SELECT item_key, min(item_id) AS group_id, count(*) AS group_size FROM reached GROUP BY item_key"""
