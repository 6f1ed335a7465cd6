"""Shared DuckDB SQL fragments for the reference queries, independent of the library's own expressions."""

WELL_FORMED_EMAIL = (
    r"regexp_full_match(email, '[^@\s\v]+@[^@\s\v]+\.[^@\s\v]+(\r\n|\r|\n)?')"
)
ROUNDED_PRICE = (
    "CASE WHEN abs(price) < 0.005 THEN 0 "
    "WHEN abs(price) < 9999999999.995 THEN price::VARCHAR::DECIMAL(12, 2) END::DECIMAL(12, 2)"
)

COMPLETE_USER = "(id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL)"
COMPLETE_PRODUCT = (
    "(id IS NOT NULL AND name IS NOT NULL AND price IS NOT NULL AND NOT isnan(price))"
)
COMPLETE_ORDER = "(id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL)"
VALID_USER = f"({COMPLETE_USER} AND {WELL_FORMED_EMAIL})"
VALID_PRODUCT = f"({COMPLETE_PRODUCT} AND price > 0)"

# Split a CSV line into a list of unquoted fields.
CSV_FIELDS = r"""list_transform(
    regexp_extract_all(line || ',', '("(?:[^"\\]|\\.|"")*"|[^,]*),', 1),
    lambda f: nullif(
        if(regexp_full_match(f, '"([^"\\]|\\.)*"'), replace(f[2:-2], '\"', '"'), f), ''))"""
DATA_LINE = r"(line_no <> 1 AND NOT regexp_full_match(line, '[ \t]*'))"
CSV_NUMBERS = r"""
    list_transform(f, lambda x: if(regexp_full_match(x, '[+-]?\d+'), TRY_CAST(x AS BIGINT), NULL))
        AS whole,
    if(regexp_full_match(f[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|-?Inf'),
       TRY_CAST(f[3] AS DOUBLE), NULL) AS fraction"""

# Parse the archived delivery's data lines and validate them as a single load.
DELIVERY_CTES = f"""
user_lines AS (
    SELECT *, {VALID_USER} AS valid
    FROM (SELECT *, {CSV_FIELDS} AS f, {CSV_NUMBERS}, whole[1] AS id, f[2] AS name, f[3] AS email
          FROM user_feed WHERE {DATA_LINE})),
product_lines AS (
    SELECT *, {VALID_PRODUCT} AS valid
    FROM (SELECT *, {CSV_FIELDS} AS f, {CSV_NUMBERS}, whole[1] AS id, f[2] AS name, fraction AS price
          FROM product_feed WHERE {DATA_LINE})),
order_lines AS (
    SELECT *,
           coalesce(user_id IN (SELECT id FROM user_lines WHERE valid), false) AS user_ok,
           coalesce(product_id IN (SELECT id FROM product_lines WHERE valid), false) AS product_ok
    FROM (SELECT *, {CSV_FIELDS} AS f, {CSV_NUMBERS}, whole[1] AS id, whole[2] AS user_id,
                 whole[3] AS product_id, TRY_CAST(whole[4] AS INTEGER) AS quantity
          FROM order_feed WHERE {DATA_LINE})),
order_verdicts AS (
    SELECT *, CASE WHEN NOT {COMPLETE_ORDER} THEN 'incomplete'
                   WHEN quantity < 1 THEN 'low_quantity'
                   WHEN user_ok AND product_ok THEN 'valid' ELSE 'invalid' END AS status
    FROM order_lines)"""

# Validate the staged rows, treating each batch as a separate load.
BATCH_CTES = f"""
valid_users AS (SELECT * FROM staged_users WHERE {VALID_USER}),
valid_products AS (SELECT * FROM staged_products WHERE {VALID_PRODUCT}),
flagged_orders AS (
    SELECT *,
           EXISTS (FROM valid_users u WHERE u.id = o.user_id AND u.batch_id = o.batch_id) AS user_ok,
           EXISTS (FROM valid_products p WHERE p.id = o.product_id AND p.batch_id = o.batch_id)
               AS product_ok
    FROM staged_orders o),
judged_orders AS (
    SELECT *, CASE WHEN NOT {COMPLETE_ORDER} THEN 'incomplete'
                   WHEN quantity < 1 THEN 'low_quantity'
                   WHEN user_ok AND product_ok THEN 'valid' ELSE 'invalid' END AS status
    FROM flagged_orders),
valid_orders AS (SELECT * FROM judged_orders WHERE status = 'valid')"""

# Select the staged rows that satisfy the target's column constraints, and the latest such row per id.
VALID_ROW_CTES = f"""
sound_users AS (
    SELECT * FROM staged_users WHERE {VALID_USER} AND length(name) <= 255 AND length(email) <= 255),
sound_products AS (
    SELECT * REPLACE ({ROUNDED_PRICE} AS price) FROM staged_products
    WHERE {COMPLETE_PRODUCT} AND length(name) <= 255 AND price >= 0.005 AND price < 9999999999.995),
sound_orders AS (
    SELECT * REPLACE (TRY_CAST(quantity AS INTEGER) AS quantity) FROM staged_orders
    WHERE {COMPLETE_ORDER} AND quantity BETWEEN 1 AND 2147483647),
usable_orders AS (
    SELECT * FROM sound_orders
    WHERE user_id IN (SELECT id FROM stored_users) AND product_id IN (SELECT id FROM stored_products)),
newest_products AS (
    SELECT DISTINCT ON (id) * FROM sound_products
    ORDER BY changed_at DESC NULLS LAST, batch_id DESC, price DESC, name DESC),
newest_orders AS (
    SELECT DISTINCT ON (id) * FROM usable_orders
    ORDER BY changed_at DESC NULLS LAST, batch_id DESC, quantity DESC, user_id DESC, product_id DESC)"""

STORED_TARGET_CTES = """
target_users AS (FROM stored_users),
target_products AS (FROM stored_products),
target_orders AS (FROM stored_orders)"""

# Order and user reports. The enclosing query must define target_users, target_products and target_orders.
REPORT_CTES = """
order_report AS (
    SELECT o.id, user_id, u.name AS user_name, product_id, p.name AS product_name, quantity,
           quantity * price::DECIMAL(38, 2) AS total_price_per_order
    FROM target_orders o, target_users u, target_products p
    WHERE u.id = user_id AND p.id = product_id),
user_report AS (
    SELECT id, name, email, ifnull(total, 0) AS total_spent, ifnull(n, 0) AS order_count,
           if(n IS NULL, 0, total::DOUBLE / priced) AS avg_spent
    FROM target_users NATURAL LEFT JOIN (
        SELECT user_id AS id, sum(quantity * price::DECIMAL(38, 2)) AS total, count(*) AS n,
               count(price) AS priced
        FROM target_orders LEFT JOIN target_products p ON p.id = product_id GROUP BY user_id))"""
