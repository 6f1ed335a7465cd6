"""DuckDB reference queries for the jobs in :mod:`tablegate.plans.loads`."""

from tablegate.plans.checks_sql import BATCH_VIOLATIONS
from tablegate.plans.dataset_sql import (
    BATCH_CTES,
    DELIVERY_CTES,
    REPORT_CTES,
    ROUNDED_PRICE,
    VALID_ROW_CTES,
    STORED_TARGET_CTES,
)

EMPTY_TARGET_BEFORE = """
old_users AS (FROM stored_users WHERE false),
old_products AS (FROM stored_products WHERE false),
old_orders AS (FROM stored_orders WHERE false)"""

STORED_TARGET_BEFORE = """
old_users AS (FROM stored_users),
old_products AS (FROM stored_products),
old_orders AS (FROM stored_orders)"""

TARGET_AFTER_DELIVERY = f"""{DELIVERY_CTES},
all_users AS (
    SELECT *, true AS was_stored FROM old_users
    UNION ALL SELECT id, name, email, false FROM user_lines WHERE valid),
all_products AS (
    SELECT *, true AS was_stored FROM old_products
    UNION ALL SELECT id, name, {ROUNDED_PRICE}, false FROM product_lines WHERE valid),
all_orders AS (
    SELECT *, true AS was_stored FROM old_orders
    UNION ALL
    SELECT id, user_id, product_id, quantity, false FROM order_verdicts WHERE status = 'valid'),
verdict AS (
    SELECT bool_and(holds) AS committed FROM (
        SELECT count(*) = least(count(DISTINCT id), count(DISTINCT email)) AS holds FROM all_users
        UNION ALL SELECT count(*) = count(DISTINCT id) FROM all_products
        UNION ALL SELECT count(*) = count(DISTINCT id) FROM all_orders
        UNION ALL SELECT length(name) <= 255 AND length(email) <= 255 FROM all_users
        UNION ALL SELECT length(name) <= 255 AND ifnull(price, 0) > 0 FROM all_products)),
target_users AS (
    SELECT id, name, email FROM all_users WHERE was_stored OR (FROM verdict)),
target_products AS (
    SELECT id, name, price FROM all_products WHERE was_stored OR (FROM verdict)),
target_orders AS (
    SELECT id, user_id, product_id, quantity FROM all_orders WHERE was_stored OR (FROM verdict))"""

SPEND_AFTER_FRESH_LOAD = f"""
WITH {EMPTY_TARGET_BEFORE}, {TARGET_AFTER_DELIVERY}, {REPORT_CTES}
SELECT * FROM user_report"""

ORDERS_AFTER_APPEND = f"""
WITH {STORED_TARGET_BEFORE}, {TARGET_AFTER_DELIVERY}, {REPORT_CTES}
SELECT * FROM order_report"""

COUNTS_OF_TWO_RUNS = f"""
WITH {EMPTY_TARGET_BEFORE}, {TARGET_AFTER_DELIVERY},
sizes AS (
    SELECT 'users' AS entity, count(*) AS n FROM target_users
    UNION ALL SELECT 'products', count(*) FROM target_products
    UNION ALL SELECT 'orders', count(*) FROM target_orders)
SELECT 1 AS run_no, entity, (FROM verdict) AS committed, n AS inserted, n AS rows_after FROM sizes
UNION ALL
SELECT 2, entity, NOT EXISTS (FROM all_users) AND NOT EXISTS (FROM all_products), 0, n FROM sizes"""

ROWS_SEEN_AROUND_RESTART = f"""
WITH {STORED_TARGET_BEFORE}, {TARGET_AFTER_DELIVERY}
SELECT moment, entity, row_count, ifnull(total, 0)::DECIMAL(38, 0) AS id_sum FROM (
    SELECT 'stopped' AS moment, 'users' AS entity, count(*) AS row_count, sum(id) AS total
    FROM old_users
    UNION ALL SELECT 'stopped', 'products', count(*), sum(id) FROM old_products
    UNION ALL SELECT 'stopped', 'orders', count(*), sum(id) FROM old_orders
    UNION ALL SELECT 'restarted', 'users', count(*), sum(id) FROM target_users
    UNION ALL SELECT 'restarted', 'products', count(*), sum(id) FROM target_products
    UNION ALL SELECT 'restarted', 'orders', count(*), sum(id) FROM target_orders)"""

VIEW_METRICS = """
SELECT 'users_extended' AS view_name, count(*) AS n, sum(id) AS ids, sum(total_spent) AS amount FROM user_report
UNION ALL SELECT 'orders_extended', count(*), sum(id), sum(total_price_per_order) FROM order_report"""

VIEWS_SEEN_AROUND_LOAD = f"""
SELECT moment, target, view_name, n AS row_count,
       ifnull(ids, 0)::DECIMAL(38, 0) AS id_sum, ifnull(amount, 0)::DECIMAL(38, 2) AS value_sum
FROM (
    SELECT unnest(['before', 'after']) AS moment, 'old' AS target, *
    FROM (WITH {STORED_TARGET_CTES}, {REPORT_CTES} {VIEW_METRICS})
    UNION ALL SELECT 'before', 'new', unnest(['users_extended', 'orders_extended']), 0, 0, 0
    UNION ALL SELECT 'after', 'new', *
    FROM (WITH {EMPTY_TARGET_BEFORE}, {TARGET_AFTER_DELIVERY}, {REPORT_CTES} {VIEW_METRICS}))"""

BULK_LOAD_LINES = r"""
SELECT entity, id, array_to_string(list_transform(fields, lambda field:
    replace(replace(replace(replace(field, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r')
), chr(9)) AS line
FROM (
    SELECT 'users' AS entity, id, [id::VARCHAR, name, email] AS fields FROM stored_users
    UNION ALL SELECT 'products', id, [id::VARCHAR, name, price::VARCHAR] FROM stored_products
    UNION ALL SELECT 'orders', id, [id, user_id, product_id, quantity]::VARCHAR[] FROM stored_orders)"""

OLD_AND_NEW_IDS = f"""
WITH {VALID_ROW_CTES},
kept_users AS (
    SELECT DISTINCT ON (id) id, email FROM sound_users
    ORDER BY changed_at DESC NULLS LAST, batch_id DESC, email DESC, name DESC),
holders AS (
    SELECT email, id AS new_id, NULL AS first_id FROM stored_users
    UNION ALL
    SELECT email, (SELECT ifnull(max(id), 0) FROM stored_users) + row_number() OVER (ORDER BY min(id)), min(id)
    FROM kept_users ANTI JOIN stored_users USING (email) GROUP BY email),
user_ids AS (
    SELECT id AS old_id, new_id, id IS NOT DISTINCT FROM first_id AS inserted
    FROM kept_users JOIN holders USING (email)),
product_ids AS (
    SELECT id AS old_id,
           (SELECT ifnull(max(id), 0) FROM stored_products) + row_number() OVER (ORDER BY id) AS new_id
    FROM newest_products),
kept_orders AS (
    SELECT DISTINCT ON (id) * FROM sound_orders
    ORDER BY changed_at DESC NULLS LAST, batch_id DESC, quantity DESC, user_id DESC, product_id DESC)
SELECT 'users' AS entity, *, NULL::BIGINT AS user_id, NULL::BIGINT AS product_id FROM user_ids
UNION ALL SELECT 'products', *, true, NULL, NULL FROM product_ids
UNION ALL
SELECT 'orders', id, (SELECT ifnull(max(id), 0) FROM stored_orders) + row_number() OVER (ORDER BY id),
       true, u.new_id, p.new_id
FROM kept_orders JOIN user_ids u ON u.old_id = user_id JOIN product_ids p ON p.old_id = product_id"""

ROWS_AFTER_FRESH_LOAD = f"""
WITH {EMPTY_TARGET_BEFORE}, {TARGET_AFTER_DELIVERY}
SELECT 'users' AS entity, * FROM target_users
UNION ALL BY NAME SELECT 'products' AS entity, * FROM target_products
UNION ALL BY NAME SELECT 'orders' AS entity, * FROM target_orders"""

BATCH_OUTCOMES = f"""
WITH RECURSIVE {BATCH_CTES}, {BATCH_VIOLATIONS},
claims AS (
    SELECT batch_id, 'user ' || id AS claim FROM valid_users
    UNION SELECT batch_id, 'email ' || email FROM valid_users
    UNION SELECT batch_id, 'product ' || id FROM valid_products
    UNION SELECT batch_id, 'order ' || id FROM valid_orders),
rivals AS (
    SELECT a.batch_id, list(DISTINCT b.batch_id) AS rivals
    FROM claims a JOIN claims b USING (claim) GROUP BY ALL),
queue AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY batch_id) AS turn, batch_id, ifnull(rivals, []) AS rivals,
           batch_id NOT IN (SELECT batch_id FROM batch_violations) AS clean
    FROM load_batches LEFT JOIN rivals USING (batch_id)),
progress (turn, accepted) AS (
    SELECT 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT queue.turn,
           if(clean AND NOT list_has_any(accepted, rivals), accepted || [batch_id], accepted)
    FROM progress JOIN queue ON queue.turn = progress.turn + 1),
accepted AS (SELECT DISTINCT unnest(accepted) AS batch_id FROM progress),
spend AS (
    SELECT o.batch_id, quantity * ({ROUNDED_PRICE})::DECIMAL(38, 2) AS amount
    FROM valid_orders o JOIN valid_products p ON p.id = product_id AND p.batch_id = o.batch_id
    WHERE o.batch_id IN (FROM accepted)
    UNION ALL
    SELECT NULL, sum(quantity * price::DECIMAL(38, 2))
    FROM stored_orders JOIN stored_products p ON p.id = product_id)
SELECT batch_id, committed,
       (SELECT count(*) FROM valid_users WHERE batch_id = b.batch_id AND committed) AS users_inserted,
       (SELECT count(*) FROM valid_products WHERE batch_id = b.batch_id AND committed)
           AS products_inserted,
       (SELECT count(*) FROM valid_orders WHERE batch_id = b.batch_id AND committed)
           AS orders_inserted,
       (SELECT ifnull(sum(amount), 0) FROM spend WHERE batch_id IS NULL OR batch_id <= b.batch_id)
           AS total_spent_after
FROM (SELECT batch_id, batch_id IN (FROM accepted) AS committed FROM load_batches) b"""

UNVALIDATED_LOAD_FINDINGS = """
WITH users AS (FROM staged_users WHERE id IS NOT NULL),
products AS (FROM staged_products WHERE id IS NOT NULL AND price IS NOT NULL),
orders AS (
    FROM staged_orders
    WHERE id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL),
objections AS (
    SELECT entity, finding, count(*) AS row_count
    FROM (SELECT entity, unnest(found) AS finding FROM (
        SELECT 'users' AS entity, [
            if(name IS NULL OR email IS NULL, 'null', NULL),
            if(length(name) > 255 OR length(email) > 255, 'too_long', NULL),
            if(count(*) OVER (PARTITION BY id) > 1, 'repeated_id', NULL),
            if(count(email) OVER (PARTITION BY email) > 1, 'repeated_email', NULL),
            if(id IN (SELECT id FROM stored_users), 'stored_id', NULL),
            if(email IN (SELECT email FROM stored_users), 'stored_email', NULL)] AS found
        FROM users
        UNION ALL
        SELECT 'products', [
            if(name IS NULL, 'null', NULL),
            if(length(name) > 255, 'too_long', NULL),
            if(abs(price) >= 9999999999.995, 'out_of_range', NULL),
            if(price > 0 AND price < 0.005, 'rounds_to_zero', NULL),
            if(isfinite(price) AND price <= 0, 'below_minimum', NULL),
            if(count(*) OVER (PARTITION BY id) > 1, 'repeated_id', NULL),
            if(id IN (SELECT id FROM stored_products), 'stored_id', NULL)]
        FROM products
        UNION ALL
        SELECT 'orders', [
            if(quantity NOT BETWEEN -2147483648 AND 2147483647, 'out_of_range', NULL),
            if(quantity < 1, 'below_minimum', NULL),
            if(count(*) OVER (PARTITION BY id) > 1, 'repeated_id', NULL),
            if(id IN (SELECT id FROM stored_orders), 'stored_id', NULL),
            if(user_id IN (SELECT id FROM stored_users UNION SELECT id FROM users), NULL, 'missing_user'),
            if(product_id IN (SELECT id FROM stored_products UNION SELECT id FROM products),
               NULL, 'missing_product')]
        FROM orders))
    WHERE finding IS NOT NULL
    GROUP BY ALL),
sizes AS (
    SELECT 'users' AS entity, (SELECT count(*) FROM staged_users) AS sent, count(*) AS tried FROM users
    UNION ALL SELECT 'products', (SELECT count(*) FROM staged_products), count(*) FROM products
    UNION ALL SELECT 'orders', (SELECT count(*) FROM staged_orders), count(*) FROM orders)
SELECT * FROM objections
UNION ALL SELECT entity, 'skipped', sent - tried FROM sizes
UNION ALL SELECT entity, 'inserted', if(EXISTS (FROM objections), 0, tried) FROM sizes"""

QUARANTINE_OUTCOMES = f"""
WITH {VALID_ROW_CTES},
users AS (
    SELECT id, CASE WHEN is_stored THEN 'already_stored'
                    WHEN count(DISTINCT (name, email)) OVER (PARTITION BY is_stored, id) > 1
                      OR count(DISTINCT (id, name)) OVER (PARTITION BY is_stored, email) > 1
                    THEN 'contradicted' END AS outcome
    FROM (SELECT *, id IN (SELECT id FROM stored_users)
                    OR email IN (SELECT email FROM stored_users) AS is_stored FROM sound_users)),
products AS (
    SELECT id, CASE WHEN id IN (SELECT id FROM stored_products) THEN 'already_stored'
                    WHEN count(DISTINCT (name, price)) OVER (PARTITION BY id) > 1
                    THEN 'contradicted' END AS outcome
    FROM sound_products),
known_users AS (SELECT id FROM stored_users UNION SELECT id FROM users WHERE outcome IS NULL),
known_products AS (SELECT id FROM stored_products UNION SELECT id FROM products WHERE outcome IS NULL),
orders AS (
    SELECT id, CASE WHEN id IN (SELECT id FROM stored_orders) THEN 'already_stored'
                    WHEN count(DISTINCT (user_id, product_id, quantity)) OVER (PARTITION BY id) > 1
                    THEN 'contradicted'
                    WHEN user_id NOT IN (FROM known_users) OR product_id NOT IN (FROM known_products)
                    THEN 'orphan' END AS outcome
    FROM sound_orders),
sound AS (
    SELECT 'users' AS entity, * FROM users
    UNION ALL SELECT 'products', * FROM products
    UNION ALL SELECT 'orders', * FROM orders),
unsound AS (
    (SELECT 'users' AS entity, id FROM staged_users
     UNION ALL SELECT 'products', id FROM staged_products
     UNION ALL SELECT 'orders', id FROM staged_orders)
    EXCEPT ALL SELECT entity, id FROM sound)
SELECT entity, id, outcome, count(*) AS row_count FROM (
    SELECT entity, id, 'unsound' AS outcome FROM unsound
    UNION ALL
    SELECT entity, id, ifnull(
        outcome, if(row_number() OVER (PARTITION BY entity, id, outcome) = 1, 'loaded', 'repeat'))
    FROM sound)
GROUP BY ALL"""
