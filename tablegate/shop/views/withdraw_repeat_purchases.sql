-- Withdraws the report in favour of one on subscriptions. In a shop that has no such table the second
-- statement fails, and the first is then undone.

CREATE OR REPLACE VIEW repeat_purchases (product_id, repeat_buyers, repeat_value) AS
SELECT 0L, 0L, CAST(0 AS DECIMAL(38, 2)) WHERE false;

CREATE OR REPLACE VIEW subscribed_products AS
SELECT product_id, count(*) AS subscribers FROM subscriptions GROUP BY product_id;
