"""DuckDB reference queries for the jobs in :mod:`tablegate.plans.checks`."""

from tablegate.plans.dataset_sql import (
    BATCH_CTES,
    COMPLETE_ORDER,
    COMPLETE_PRODUCT,
    COMPLETE_USER,
    ROUNDED_PRICE,
    VALID_PRODUCT,
    VALID_USER,
)

# Unpivot the staged rows to one row per field, with the value as text and as a number or string length.
STAGED_CELLS = """
cells AS (
    SELECT entity, batch_id, id, cell[1] AS column_name, cell[2] AS text, cell[3] AS size FROM (
        SELECT 'users' AS entity, batch_id, id, unnest([
            ('id', id::VARCHAR, id::DOUBLE), ('name', name, length(name)),
            ('email', email, length(email))]) AS cell
        FROM staged_users
        UNION ALL
        SELECT 'products', batch_id, id, unnest([
            ('id', id::VARCHAR, id::DOUBLE), ('name', name, length(name)),
            ('price', if(price = 0, '0', price::VARCHAR), price)])
        FROM staged_products
        UNION ALL
        SELECT 'orders', batch_id, id, unnest([
            ('id', id::VARCHAR, id::DOUBLE), ('user_id', user_id::VARCHAR, user_id),
            ('product_id', product_id::VARCHAR, product_id),
            ('quantity', quantity::VARCHAR, quantity)])
        FROM staged_orders))"""

BATCH_VIOLATIONS = """
batch_violations AS (
    SELECT batch_id, entity, violation, count(*) AS row_count
    FROM (SELECT batch_id, entity, unnest(found) AS violation FROM (
        SELECT batch_id, 'users' AS entity, [
            if(count(*) OVER (PARTITION BY batch_id, id) > 1, 'repeated_id', NULL),
            if(count(*) OVER (PARTITION BY batch_id, email) > 1, 'repeated_email', NULL),
            if(id IN (SELECT id FROM stored_users), 'stored_id', NULL),
            if(email IN (SELECT email FROM stored_users), 'stored_email', NULL),
            if(length(name) > 255 OR length(email) > 255, 'too_long', NULL)] AS found
        FROM valid_users
        UNION ALL
        SELECT batch_id, 'products', [
            if(count(*) OVER (PARTITION BY batch_id, id) > 1, 'repeated_id', NULL),
            if(id IN (SELECT id FROM stored_products), 'stored_id', NULL),
            if(length(name) > 255, 'too_long', NULL),
            if(price < 0.005, 'rounds_to_zero', NULL),
            if(price >= 9999999999.995, 'out_of_range', NULL)]
        FROM valid_products
        UNION ALL
        SELECT batch_id, 'orders', [
            if(count(*) OVER (PARTITION BY batch_id, id) > 1, 'repeated_id', NULL),
            if(id IN (SELECT id FROM stored_orders), 'stored_id', NULL),
            if(quantity > 2147483647, 'out_of_range', NULL)]
        FROM valid_orders))
    WHERE violation IS NOT NULL
    GROUP BY ALL)"""

USER_VALIDATION_RESULTS = f"""
SELECT id, name, email, batch_id,
       CASE WHEN {VALID_USER} THEN 'valid' WHEN {COMPLETE_USER} THEN 'invalid'
            ELSE 'incomplete' END AS status
FROM staged_users"""

PRODUCT_VALIDATION_RESULTS = f"""
SELECT id, name, price, batch_id,
       CASE WHEN {VALID_PRODUCT} THEN 'valid' WHEN {COMPLETE_PRODUCT} THEN 'invalid'
            ELSE 'incomplete' END AS status
FROM staged_products"""

ORDER_VALIDATION_RESULTS = (
    f"WITH {BATCH_CTES} SELECT * EXCLUDE (changed_at) FROM judged_orders"
)

CONVERTED_PRODUCTS = f"""
SELECT id, name, batch_id,
       CASE WHEN id IS NULL OR price IS NULL THEN 'skipped'
            WHEN abs(price) < 9999999999.995 THEN 'converted' ELSE 'unfit' END AS outcome,
       if(outcome = 'converted', {ROUNDED_PRICE}, NULL) AS stored_price
FROM staged_products"""

DUPLICATE_IDS = """
SELECT * FROM (
    SELECT 'users' AS entity, id, count(*) AS row_count, count(DISTINCT (name, email)) AS variant_count
    FROM staged_users GROUP BY id
    UNION ALL
    SELECT 'products', id, count(*), count(DISTINCT (name, price)) FROM staged_products GROUP BY id
    UNION ALL
    SELECT 'orders', id, count(*), count(DISTINCT (user_id, product_id, quantity))
    FROM staged_orders GROUP BY id)
WHERE id IS NOT NULL AND row_count > 1"""

DUPLICATE_EMAILS = """
SELECT email, count(*) AS row_count, count(DISTINCT id) AS id_count, min(id) AS min_id
FROM staged_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1"""

STORED_KEY_CONFLICTS = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'users' AS entity, 'email' AS conflict, s.id AS staged_id, t.id AS stored_id
    FROM staged_users s JOIN stored_users t USING (email) WHERE s.id IS NOT NULL
    UNION ALL SELECT 'users', 'id', id, id FROM staged_users JOIN stored_users USING (id)
    UNION ALL SELECT 'products', 'id', id, id FROM staged_products JOIN stored_products USING (id)
    UNION ALL SELECT 'orders', 'id', id, id FROM staged_orders JOIN stored_orders USING (id))
GROUP BY ALL"""

NULL_FIELDS = f"""
WITH {STAGED_CELLS} SELECT entity, batch_id, id, column_name FROM cells WHERE text IS NULL"""

VALUES_BELOW_MINIMUM = """
SELECT 'products' AS entity, batch_id, id, price AS bad_value, price > 0 AS only_after_rounding
FROM staged_products WHERE isfinite(price) AND price < 0.005
UNION ALL SELECT 'orders', batch_id, id, quantity, false FROM staged_orders WHERE quantity < 1"""

VALUES_BEYOND_LIMITS = f"""
WITH {STAGED_CELLS}
SELECT entity, batch_id, id, column_name,
       if(column_name IN ('name', 'email'), size, NULL)::INTEGER AS char_count
FROM cells
WHERE column_name IN ('name', 'email') AND size > 255
   OR column_name = 'price' AND abs(size) >= 9999999999.995
   OR column_name = 'quantity' AND size NOT BETWEEN -2147483648 AND 2147483647"""

ORPHAN_ORDERS = """
WITH users AS (SELECT id FROM stored_users UNION SELECT id FROM staged_users),
products AS (SELECT id FROM stored_products UNION SELECT id FROM staged_products)
SELECT o.id, user_id, product_id, batch_id,
       user_id IS NOT NULL AND u.id IS NULL AS user_missing,
       product_id IS NOT NULL AND p.id IS NULL AS product_missing
FROM staged_orders o LEFT JOIN users u ON u.id = user_id LEFT JOIN products p ON p.id = product_id
WHERE user_missing OR product_missing"""

VIOLATIONS_PER_BATCH = (
    f"WITH {BATCH_CTES}, {BATCH_VIOLATIONS} SELECT * FROM batch_violations"
)

CHANGED_COLUMNS = f"""
SELECT 'users' AS entity, id, batch_id, concat_ws(',',
    if(s.name = t.name, NULL, 'name'), if(s.email = t.email, NULL, 'email')) AS changed_columns
FROM staged_users s JOIN stored_users t USING (id)
UNION ALL
SELECT 'products', id, batch_id, concat_ws(',',
    if(s.name = t.name, NULL, 'name'), if(s.cents = t.price, NULL, 'price'))
FROM (SELECT *, {ROUNDED_PRICE} AS cents FROM staged_products) s JOIN stored_products t USING (id)
UNION ALL
SELECT 'orders', id, batch_id, concat_ws(',',
    if(s.user_id = t.user_id, NULL, 'user_id'), if(s.product_id = t.product_id, NULL, 'product_id'),
    if(s.quantity = t.quantity, NULL, 'quantity'))
FROM staged_orders s JOIN stored_orders t USING (id)"""

BATCH_QUALITY = f"""
WITH {BATCH_CTES},
judged AS (
    SELECT 'users' AS entity, batch_id, changed_at, {COMPLETE_USER} AS complete, {VALID_USER} AS valid
    FROM staged_users
    UNION ALL
    SELECT 'products', batch_id, changed_at, {COMPLETE_PRODUCT}, {VALID_PRODUCT} FROM staged_products
    UNION ALL
    SELECT 'orders', batch_id, changed_at, status <> 'incomplete', status = 'valid' FROM judged_orders),
counts AS (
    SELECT batch_id, entity, count(valid) AS row_count,
           count(*) FILTER (NOT complete) AS incomplete_rows, count(*) FILTER (valid) AS valid_rows,
           count(*) FILTER (changed_at + INTERVAL 24 HOUR < received_at) AS late_rows,
           1 - valid_rows / nullif(row_count, 0) AS reject_rate
    FROM (SELECT *, unnest(['users', 'products', 'orders']) AS entity FROM load_batches)
         LEFT JOIN judged USING (batch_id, entity)
    GROUP BY batch_id, entity)
SELECT *, lag(reject_rate IGNORE NULLS) OVER (PARTITION BY entity ORDER BY batch_id)
              AS previous_reject_rate
FROM counts"""

COLUMN_PROFILES = f"""
WITH {STAGED_CELLS},
fields AS (
    SELECT 'users' AS entity, unnest(['id', 'name', 'email']) AS column_name
    UNION ALL SELECT 'products', unnest(['id', 'name', 'price'])
    UNION ALL SELECT 'orders', unnest(['id', 'user_id', 'product_id', 'quantity']))
SELECT entity, column_name, count(batch_id) AS row_count,
       count(batch_id) FILTER (text IS NULL OR isnan(size)) AS missing_count,
       count(DISTINCT text) FILTER (NOT isnan(size)) AS distinct_count,
       min(size) FILTER (isfinite(size)) AS min_value, max(size) FILTER (isfinite(size)) AS max_value
FROM fields LEFT JOIN cells USING (entity, column_name)
GROUP BY ALL"""

QUANTITY_OUTLIERS = f"""
WITH ranked AS (
    SELECT product_id, quantity,
           count(*) OVER (PARTITION BY product_id) AS own_size,
           count(*) OVER (PARTITION BY product_id ORDER BY quantity) AS own_rank,
           count(*) OVER () AS size, count(*) OVER (ORDER BY quantity) AS rank
    FROM stored_orders),
own AS (
    SELECT product_id, min(quantity) AS own_limit FROM ranked
    WHERE own_size >= 100 AND 100 * own_rank >= 99 * own_size GROUP BY product_id),
limited AS (
    SELECT id, user_id, product_id, quantity, batch_id,
           ifnull(own_limit, (SELECT min(quantity) FROM ranked WHERE 100 * rank >= 99 * size))
               AS quantity_limit,
           own_limit IS NOT NULL AS own_history
    FROM staged_orders LEFT JOIN own USING (product_id)
    WHERE {COMPLETE_ORDER})
SELECT * FROM limited WHERE quantity > quantity_limit"""
