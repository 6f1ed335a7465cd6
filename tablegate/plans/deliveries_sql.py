"""DuckDB reference queries for the jobs in :mod:`tablegate.plans.deliveries`."""

from tablegate.plans.dataset_sql import COMPLETE_PRODUCT, COMPLETE_USER, DELIVERY_CTES

VALIDATED_LINE_CTES = f"""{DELIVERY_CTES},
judged_lines AS (
    SELECT 'users' AS entity, file_name, line_no, line, len(f) - 3 AS surplus,
           CASE WHEN NOT {COMPLETE_USER} THEN 'incomplete' WHEN NOT valid THEN 'bad_email' END AS reason
    FROM user_lines
    UNION ALL
    SELECT 'products', file_name, line_no, line, len(f) - 3,
           CASE WHEN NOT {COMPLETE_PRODUCT} THEN 'incomplete' WHEN NOT valid THEN 'bad_price' END
    FROM product_lines
    UNION ALL
    SELECT 'orders', file_name, line_no, line, len(f) - 4,
           CASE WHEN status IN ('incomplete', 'low_quantity') THEN status
                WHEN NOT user_ok
                THEN if(user_id IN (SELECT id FROM user_lines), 'rejected_user', 'unknown_user')
                WHEN NOT product_ok
                THEN if(product_id IN (SELECT id FROM product_lines),
                        'rejected_product', 'unknown_product') END
    FROM order_verdicts)"""

PARSED_USERS = f"WITH {DELIVERY_CTES} SELECT id, name, email FROM user_lines"

PARSED_PRODUCTS = f"WITH {DELIVERY_CTES} SELECT id, name, price FROM product_lines"

COMPLETE_ORDERS = f"""
WITH {DELIVERY_CTES}
SELECT id, user_id, product_id, quantity FROM order_verdicts WHERE status <> 'incomplete'"""

COMPLETE_ROWS = f"""
WITH {DELIVERY_CTES}
SELECT 'users' AS entity, id, name, email FROM user_lines WHERE {COMPLETE_USER}
UNION ALL BY NAME
SELECT 'products' AS entity, id, name, price FROM product_lines WHERE {COMPLETE_PRODUCT}
UNION ALL BY NAME
SELECT 'orders' AS entity, id, user_id, product_id, quantity FROM order_verdicts
WHERE status <> 'incomplete'"""

INVALID_ROWS = f"""
WITH {DELIVERY_CTES}
(SELECT 'users' AS entity, id, name, email FROM user_lines WHERE {COMPLETE_USER}
 EXCEPT ALL SELECT 'users', id, name, email FROM user_lines WHERE valid)
UNION ALL BY NAME
SELECT 'products' AS entity, id, name, price FROM product_lines WHERE {COMPLETE_PRODUCT} AND price <= 0
UNION ALL BY NAME
(SELECT 'orders' AS entity, id, user_id, product_id, quantity FROM order_verdicts
 WHERE status <> 'incomplete' AND quantity >= 1
 EXCEPT ALL
 SELECT 'orders', id, user_id, product_id, quantity FROM order_verdicts WHERE status = 'valid')"""

FEED_OUTCOMES = f"""
WITH {VALIDATED_LINE_CTES}
SELECT entity, count(line) AS data_lines,
       count(line) FILTER (reason IS DISTINCT FROM 'incomplete') AS complete_rows,
       count(line) FILTER (reason IS NULL) AS valid_rows,
       count(line) FILTER (reason = 'low_quantity') AS low_quantity_rows,
       complete_rows - valid_rows - low_quantity_rows AS invalid_rows
FROM (VALUES ('users'), ('products'), ('orders')) feeds (entity) LEFT JOIN judged_lines USING (entity)
GROUP BY entity"""

REJECTED_LINES = f"""
WITH {VALIDATED_LINE_CTES}
SELECT entity, file_name, line_no, line, reason FROM judged_lines WHERE reason IS NOT NULL"""

FILE_AUDIT = f"""
WITH {VALIDATED_LINE_CTES},
first_lines AS (
    SELECT entity, file_name, expected, max(line) FILTER (line_no = 1) AS first_line FROM (
        SELECT 'users' AS entity, 'id,name,email' AS expected, * FROM user_feed
        UNION ALL SELECT 'products', 'id,name,price', * FROM product_feed
        UNION ALL SELECT 'orders', 'id,user_id,product_id,quantity', * FROM order_feed)
    GROUP BY ALL),
headers AS (
    SELECT entity, file_name,
           translate(first_line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
           list_transform(string_split(folded, ','), lambda name: trim(name, ' ')) AS names,
           CASE WHEN first_line = expected THEN 'exact'
                WHEN names = string_split(expected, ',') THEN 'restyled'
                WHEN list_sort(names) = list_sort(string_split(expected, ',')) THEN 'reordered'
                ELSE 'missing' END AS header
    FROM first_lines)
SELECT entity, file_name, header, count(line) AS data_lines,
       count(*) FILTER (surplus < 0) AS short_lines, count(*) FILTER (surplus > 0) AS long_lines,
       count(*) FILTER (reason = 'incomplete') AS incomplete_lines
FROM headers LEFT JOIN judged_lines USING (entity, file_name)
GROUP BY ALL"""

ORDERS_LOST_PER_PARENT = f"""
WITH {DELIVERY_CTES}
SELECT parent, parent_id, in_feed, count(*) AS lost_orders, sum(quantity)::BIGINT AS lost_units,
       count(*) FILTER (other_ok) AS recoverable_orders
FROM (SELECT 'users' AS parent, user_id AS parent_id, quantity, product_ok AS other_ok,
             EXISTS (FROM user_lines u WHERE u.id = user_id) AS in_feed
      FROM order_verdicts WHERE status = 'invalid' AND NOT user_ok
      UNION ALL
      SELECT 'products', product_id, quantity, user_ok,
             EXISTS (FROM product_lines p WHERE p.id = product_id)
      FROM order_verdicts WHERE status = 'invalid' AND NOT product_ok)
GROUP BY ALL"""
