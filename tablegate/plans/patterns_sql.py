"""DuckDB reference queries for the jobs in :mod:`tablegate.plans.patterns` that can be expressed in SQL."""

PRODUCT_PAIRS = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT user_id, product_id FROM stored_orders))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS common_buyers,
       count(*) * (SELECT count(DISTINCT user_id) FROM stored_orders) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.buyers, b.buyers
HAVING count(*) >= 5"""
