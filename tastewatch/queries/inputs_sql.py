"""DuckDB subqueries shared by the reference SQL statements."""


def _parse_decimal(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"try_cast(trim({expr}) AS double)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def unpivot_sides(ratings: str) -> str:
    """Build a subquery that unpivots each row of ``ratings`` into a user row and an item row."""
    return f"""(
    SELECT 'user' AS side, user_key AS entity_key, * FROM {ratings}
    UNION ALL
    SELECT 'item', item_key, * FROM {ratings})"""


IS_USABLE = "user_key IS NOT NULL AND item_key IS NOT NULL AND isfinite(rating)"
USABLE_RATINGS = f"(SELECT * FROM ratings WHERE {IS_USABLE})"
USABLE_FEED = f"(SELECT DISTINCT * FROM new_ratings WHERE {IS_USABLE})"
RATED_PAIRS = "(SELECT user_key, item_key FROM ratings UNION SELECT user_key, item_key FROM new_ratings)"

SCORED_FEED = """(
    SELECT feed.*, list_dot_product(u.features::double[], i.features::double[]) AS prediction
    FROM (SELECT DISTINCT * FROM new_ratings) feed
    LEFT JOIN user_factors u USING (user_key)
    LEFT JOIN item_factors i USING (item_key))"""

PARSED_LINES = f"""(
    SELECT *, CASE WHEN n_fields <> 3 THEN 'field_count' WHEN rating IS NULL THEN 'rating_not_numeric' END AS reason
    FROM (
        SELECT file_name, line, fields[1] AS user_key, fields[2] AS item_key, {_parse_decimal("fields[3]")} AS rating,
               coalesce(list_max([n FOR n IN generate_series(1, len(fields)) IF fields[n] <> '']), 0)::int AS n_fields
        FROM (SELECT *, string_split(line, '::') AS fields FROM rating_lines)))"""

DECODED_MESSAGES = f"""(
    SELECT *, CASE WHEN sensor IS NULL THEN 'bad_key' WHEN latency IS NULL THEN 'bad_value' ELSE 'ok' END AS status
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(msg_key, '[+-]?[0-9]+') THEN try_cast(msg_key AS int)::bigint END AS sensor,
               {_parse_decimal("msg_value")} AS latency
        FROM sensor_messages))"""
VALID_MESSAGES = f"(SELECT * FROM {DECODED_MESSAGES} WHERE status = 'ok')"

FINITE_READINGS = (
    "(SELECT * FROM sensor_readings WHERE sensor IS NOT NULL AND isfinite(latency))"
)
MEASURED_READINGS = f"(SELECT * FROM {FINITE_READINGS} WHERE measured_at IS NOT NULL)"
