"""DuckDB reference queries for the jobs in :mod:`tablegate.plans.reports`."""

from tablegate.plans.dataset_sql import REPORT_CTES, VALID_ROW_CTES, STORED_TARGET_CTES

SPEND_PER_USER = f"WITH {STORED_TARGET_CTES}, {REPORT_CTES} SELECT * FROM user_report"

NAMED_ORDERS = f"WITH {STORED_TARGET_CTES}, {REPORT_CTES} SELECT * FROM order_report"

BIG_BUYERS = f"""
WITH {STORED_TARGET_CTES}, {REPORT_CTES}
SELECT user_id, count(*) AS order_count, sum(total_price_per_order) AS total_value
FROM order_report WHERE total_price_per_order >= 500 GROUP BY user_id"""

SALES_PER_PRODUCT = """
SELECT p.id, name, price, count(o.id) AS order_count, ifnull(sum(quantity), 0)::BIGINT AS units_sold,
       count(DISTINCT user_id) AS buyer_count,
       ifnull(sum(quantity * price::DECIMAL(38, 2)), 0) AS revenue
FROM stored_products p LEFT JOIN stored_orders o ON product_id = p.id
GROUP BY ALL"""

SPEND_RANKS = f"""
WITH {STORED_TARGET_CTES}, {REPORT_CTES}
SELECT id, total_spent, rank() OVER from_top AS spend_rank,
       ifnull(sum(total_spent) OVER from_top / nullif(sum(total_spent) OVER (), 0), 0)::DOUBLE
           AS cumulative_share
FROM user_report WINDOW from_top AS (ORDER BY total_spent DESC)"""

TOP_PRODUCTS = f"""
WITH {STORED_TARGET_CTES}, {REPORT_CTES}
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY spent DESC, product_id))::INTEGER AS place,
       product_id, product_name, units, spent
FROM (SELECT user_id, product_id, product_name, sum(quantity)::BIGINT AS units,
             sum(total_price_per_order) AS spent
      FROM order_report GROUP BY ALL)
QUALIFY place <= 3"""

SPEND_PER_DOMAIN = f"""
WITH {STORED_TARGET_CTES}, {REPORT_CTES}
SELECT translate(string_split(email, '@')[-1],
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS domain,
       count(*) AS user_count, count(*) FILTER (order_count > 0) AS buyer_count,
       sum(order_count)::BIGINT AS order_count, sum(total_spent) AS total_spent,
       median(total_spent::DOUBLE) AS median_spent
FROM user_report GROUP BY domain"""

REPRICED_SPEND = f"""
WITH {VALID_ROW_CTES}
SELECT user_id, count(*) FILTER (n.price <> p.price) AS repriced_orders,
       sum(quantity * p.price::DECIMAL(38, 2)) AS old_total,
       sum(quantity * ifnull(n.price, p.price)::DECIMAL(38, 2)) AS new_total,
       new_total - old_total AS difference
FROM stored_orders JOIN stored_products p ON p.id = product_id
     LEFT JOIN newest_products n ON n.id = product_id
GROUP BY user_id HAVING repriced_orders > 0"""

ORDERS_AT_HISTORIC_PRICES = f"""
WITH {VALID_ROW_CTES},
prices AS (
    SELECT DISTINCT ON (id, changed_at) id, price, changed_at FROM sound_products
    WHERE changed_at IS NOT NULL ORDER BY batch_id DESC, price DESC)
SELECT o.id, product_id, quantity, o.changed_at, ifnull(h.price, p.price) AS price_then,
       quantity * price_then::DECIMAL(38, 2) AS value_then
FROM sound_orders o
     ASOF LEFT JOIN prices h ON h.id = product_id AND o.changed_at >= h.changed_at
     LEFT JOIN stored_products p ON p.id = product_id
WHERE o.changed_at IS NOT NULL"""

ORDERS_WITH_PARENTS = """
SELECT o.id, quantity, user_record, product_record
FROM stored_orders o
     LEFT JOIN (SELECT id AS user_id, u AS user_record FROM stored_users u) USING (user_id)
     LEFT JOIN (SELECT id AS product_id, p AS product_record FROM stored_products p)
         USING (product_id)"""

ORDER_PAGES = """
WITH parents AS (
    SELECT 'users' AS parent, id AS parent_id, name FROM stored_users
    UNION ALL SELECT 'products', id, name FROM stored_products),
children AS (
    SELECT *, (row_number() OVER (family ORDER BY id) + 999) // 1000 AS page_no,
           count(*) OVER family AS order_count
    FROM (SELECT 'users' AS parent, user_id AS parent_id, id, o AS child FROM stored_orders o
          UNION ALL SELECT 'products', product_id, id, o FROM stored_orders o)
    WINDOW family AS (PARTITION BY parent, parent_id)),
pages AS (
    SELECT parent, parent_id, page_no, order_count, list(child ORDER BY id) AS order_list
    FROM children GROUP BY parent, parent_id, page_no, order_count)
SELECT parent, parent_id, ifnull(page_no, 1)::INTEGER AS page_no, name,
       ifnull(order_count, 0) AS order_count, ifnull(order_list, []) AS order_list
FROM parents LEFT JOIN pages USING (parent, parent_id)"""

NUMBERED_ROWS = """
SELECT entity, id, row_number() OVER (PARTITION BY entity ORDER BY id) AS row_no,
       * EXCLUDE (entity, id)
FROM (SELECT 'users' AS entity, * FROM stored_users
      UNION ALL BY NAME SELECT 'products' AS entity, * FROM stored_products
      UNION ALL BY NAME SELECT 'orders' AS entity, * FROM stored_orders)"""

REPEAT_PURCHASES = """
SELECT product_id, count(DISTINCT user_id) AS repeat_buyers, sum(amount)::DECIMAL(38, 2) AS repeat_value
FROM (
    SELECT product_id, user_id, quantity * price::DECIMAL(38, 2) AS amount
    FROM stored_orders JOIN stored_products p ON p.id = product_id
    QUALIFY count(*) OVER (PARTITION BY product_id, user_id) >= 2)
GROUP BY product_id"""
