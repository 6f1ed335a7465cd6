"""DuckDB reference queries for the final output of the jobs in :mod:`tablegate.plans.streams`."""

from tablegate.plans.changes_sql import MERGED_ORDERS, ORDER_READINESS
from tablegate.plans.dataset_sql import (
    COMPLETE_ORDER,
    DELIVERY_CTES,
    REPORT_CTES,
    VALID_ROW_CTES,
)

ORDER_LINE_VALIDATION_RESULTS = f"""
WITH {DELIVERY_CTES} SELECT id, user_id, product_id, quantity, status FROM order_verdicts"""

ENRICHED_ORDERS = f"""
WITH {VALID_ROW_CTES}
SELECT o.id, user_id, u.name AS user_name, product_id, p.name AS product_name, quantity,
       quantity * price::DECIMAL(38, 2) AS total_price_per_order, batch_id
FROM sound_orders o, stored_users u, stored_products p
WHERE u.id = user_id AND p.id = product_id"""

DISTINCT_ORDER_VERSIONS = f"""
SELECT DISTINCT id, user_id, product_id, quantity, changed_at FROM staged_orders
WHERE {COMPLETE_ORDER}"""

SPEND_AFTER_MERGE = f"""
WITH target_users AS (FROM stored_users), target_products AS (FROM stored_products),
target_orders AS ({MERGED_ORDERS}), {REPORT_CTES}
SELECT * FROM user_report"""

LATEST_PRODUCTS = f"""
WITH {VALID_ROW_CTES}
SELECT id, name, price, changed_at FROM newest_products
UNION ALL SELECT id, name, price, NULL FROM stored_products ANTI JOIN newest_products USING (id)"""

RELEASED_ORDERS = f"""
SELECT id, user_id, product_id, quantity, batch_id, status <> 'waiting' AS released
FROM ({ORDER_READINESS})"""

HOURLY_REJECTS = f"""
SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (NOT {COMPLETE_ORDER}) AS incomplete_rows,
       count(*) FILTER ({COMPLETE_ORDER} AND quantity < 1) AS low_quantity_rows,
       (incomplete_rows + low_quantity_rows) / row_count AS reject_rate
FROM staged_orders WHERE changed_at IS NOT NULL GROUP BY hour_start"""
