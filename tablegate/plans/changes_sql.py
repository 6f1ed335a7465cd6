"""DuckDB reference queries for the jobs in :mod:`tablegate.plans.changes`."""

from tablegate.plans.dataset_sql import (
    COMPLETE_ORDER,
    REPORT_CTES,
    VALID_ROW_CTES,
    VALID_PRODUCT,
    VALID_USER,
)

MERGED_USERS = f"""
WITH {VALID_ROW_CTES},
candidates AS (
    SELECT DISTINCT ON (id) * FROM sound_users
    ORDER BY changed_at DESC NULLS LAST, batch_id DESC, email DESC, name DESC),
accepted AS (
    SELECT c.* FROM candidates c LEFT JOIN stored_users holder USING (email)
    QUALIFY c.id = ifnull(holder.id, min(c.id) OVER (PARTITION BY email)))
SELECT id, ifnull(n.name, o.name) AS name, ifnull(n.email, o.email) AS email,
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN n.name <> o.name OR n.email <> o.email THEN 'updated' ELSE 'unchanged' END AS action
FROM accepted n FULL JOIN stored_users o USING (id)"""

MERGED_PRODUCTS = f"""
WITH {VALID_ROW_CTES}
SELECT id, ifnull(n.name, o.name) AS name, ifnull(n.price, o.price) AS price,
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN n.name <> o.name OR n.price <> o.price THEN 'updated' ELSE 'unchanged' END AS action
FROM newest_products n FULL JOIN stored_products o USING (id)"""

MERGED_ORDERS = f"""
WITH {VALID_ROW_CTES}
SELECT id, ifnull(n.user_id, o.user_id) AS user_id, ifnull(n.product_id, o.product_id) AS product_id,
       ifnull(n.quantity, o.quantity) AS quantity,
       CASE WHEN o.id IS NULL THEN 'inserted'
            WHEN n.user_id <> o.user_id OR n.product_id <> o.product_id OR n.quantity <> o.quantity
            THEN 'updated' ELSE 'unchanged' END AS action
FROM newest_orders n FULL JOIN stored_orders o USING (id)"""

ORDER_READINESS = f"""
WITH users AS (SELECT id, min(batch_id) AS since FROM staged_users WHERE {VALID_USER} GROUP BY id),
products AS (SELECT id, min(batch_id) AS since FROM staged_products WHERE {VALID_PRODUCT} GROUP BY id),
dated AS (
    SELECT *,
           if(user_id IN (SELECT id FROM stored_users), batch_id,
              (SELECT since FROM users WHERE users.id = user_id)) AS user_since,
           if(product_id IN (SELECT id FROM stored_products), batch_id,
              (SELECT since FROM products WHERE products.id = product_id)) AS product_since
    FROM staged_orders WHERE {COMPLETE_ORDER} AND quantity >= 1)
SELECT id, user_id, product_id, quantity, batch_id,
       if(user_since IS NULL OR product_since IS NULL, NULL,
          greatest(batch_id, user_since, product_since)) AS ready_batch_id,
       CASE WHEN ready_batch_id = batch_id THEN 'on_time'
            WHEN ready_batch_id > batch_id THEN 'delayed' ELSE 'waiting' END AS status
FROM dated"""

ROWS_AFTER_DELETES = """
SELECT 'users' AS entity, id FROM stored_users ANTI JOIN delete_requests ON id = user_id
UNION ALL SELECT 'products', id FROM stored_products ANTI JOIN delete_requests ON id = product_id
UNION ALL
SELECT 'orders', id FROM stored_orders o
ANTI JOIN delete_requests u ON u.user_id = o.user_id
ANTI JOIN delete_requests p ON p.product_id = o.product_id"""

ORDERS_AFTER_EDITS = """
WITH edits AS (
    SELECT *, user_id IN (SELECT id FROM stored_users)
              AND product_id IN (SELECT id FROM stored_products) AS allowed
    FROM (SELECT DISTINCT ON (order_id) * FROM order_edits ORDER BY edit_id DESC))
SELECT id, if(allowed, e.user_id, o.user_id) AS user_id,
       if(allowed, e.product_id, o.product_id) AS product_id, quantity,
       CASE WHEN NOT allowed THEN 'refused'
            WHEN e.user_id <> o.user_id OR e.product_id <> o.product_id THEN 'moved'
            ELSE 'unchanged' END AS outcome
FROM stored_orders o LEFT JOIN edits e ON order_id = id
WHERE order_id IS NULL OR e.user_id IS NOT NULL AND e.product_id IS NOT NULL"""

SPEND_AFTER_EDITS = f"""
WITH target_users AS (FROM stored_users), target_products AS (FROM stored_products),
target_orders AS ({ORDERS_AFTER_EDITS}), {REPORT_CTES},
earlier AS (
    SELECT user_id AS id, sum(quantity * price::DECIMAL(38, 2)) AS total, count(*) AS n
    FROM stored_orders JOIN stored_products p ON p.id = product_id GROUP BY user_id)
SELECT id, total_spent, order_count, avg_spent,
       total_spent <> ifnull(total, 0) OR order_count <> ifnull(n, 0) AS changed
FROM user_report LEFT JOIN earlier USING (id)"""

PRICE_HISTORY = f"""
WITH {VALID_ROW_CTES},
prices AS (
    (SELECT DISTINCT ON (id, changed_at) id, price, changed_at FROM sound_products
     WHERE changed_at IS NOT NULL ORDER BY batch_id DESC, price DESC)
    UNION ALL SELECT id, price, NULL FROM stored_products),
versions AS (
    FROM prices
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST))
SELECT id AS product_id, (row_number() OVER timeline)::INTEGER AS version_no, price,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM versions WINDOW timeline AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)"""
