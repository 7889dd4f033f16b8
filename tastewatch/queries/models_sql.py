"""DuckDB reference SQL for the queries that evaluate the stored model and the mean baselines."""

from tastewatch.queries.inputs_sql import (
    IS_USABLE,
    SCORED_FEED,
    USABLE_FEED,
    USABLE_RATINGS,
)

COLD_START_REPORT = f"""
WITH marked AS (
    SELECT *, user_key IN (SELECT user_key FROM {USABLE_RATINGS}) AS user_known,
           item_key IN (SELECT item_key FROM {USABLE_RATINGS}) AS item_known
    FROM {USABLE_FEED})
SELECT *, n_ratings / sum(n_ratings) OVER (PARTITION BY day) AS share
FROM (
    SELECT make_timestamp(epoch_us(received_at))::date AS day,
           CASE WHEN user_known AND item_known THEN 'known' WHEN item_known THEN 'new_user'
                WHEN user_known THEN 'new_item' ELSE 'both_new' END AS status,
           count(*) AS n_ratings, count(DISTINCT user_key) AS n_users, count(DISTINCT item_key) AS n_items
    FROM marked GROUP BY ALL)"""

SCORE_NEW_RATINGS = (
    f"SELECT rating_id, user_key, item_key, rating, prediction FROM {SCORED_FEED}"
)

STORED_MODEL_RMSE = f"""
SELECT count(*) AS n_kept, (SELECT count(DISTINCT rating_id) FROM new_ratings) - count(*) AS n_dropped,
       sqrt(avg((prediction - rating) ** 2)) AS rmse, avg(abs(prediction - rating)) AS mae,
       CASE WHEN min(rating) < max(rating) THEN 1 - avg((prediction - rating) ** 2) / var_pop(rating) END AS r2
FROM {SCORED_FEED} WHERE prediction IS NOT NULL AND isfinite(rating)"""

BASELINE_RMSE = " UNION ALL ".join(
    f"""
SELECT '{predictor}' AS predictor, count(mean) AS n_kept, count(*) - count(mean) AS n_dropped,
       sqrt(avg((mean - rating) ** 2)) AS rmse
FROM (
    SELECT rating, (SELECT avg(past.rating) FROM {USABLE_RATINGS} past WHERE {join_condition}) AS mean
    FROM {USABLE_FEED} feed)"""
    for predictor, join_condition in (
        ("global_mean", "true"),
        ("user_mean", "past.user_key = feed.user_key"),
        ("item_mean", "past.item_key = feed.item_key"),
    )
)

RMSE_BY_USER_ACTIVITY = f"""
SELECT coalesce(2 ** floor(log2(n)), 0)::bigint AS band, count(*) AS n_ratings, count(prediction) AS n_scored,
       sqrt(avg((prediction - rating) ** 2)) AS rmse, avg(prediction - rating) AS bias
FROM {SCORED_FEED} LEFT JOIN (SELECT user_key, count(*) AS n FROM {USABLE_RATINGS} GROUP BY ALL) USING (user_key)
WHERE {IS_USABLE} GROUP BY band"""
