-- Views can build on each other, and are created in the order in which they stand here.

CREATE OR REPLACE VIEW order_values AS
SELECT orders.*, quantity * price AS order_value
FROM orders JOIN products ON product_id = products.id;

CREATE OR REPLACE VIEW big_orders AS
SELECT * FROM order_values WHERE order_value >= 100;

CREATE OR REPLACE VIEW big_buyers AS
SELECT user_id, count(*) AS order_count, CAST(sum(order_value) AS DECIMAL(38, 2)) AS total_value
FROM big_orders
GROUP BY user_id;

-- Raising the bar replaces the view above, and big_buyers follows without being defined again.
CREATE OR REPLACE VIEW big_orders AS
SELECT * FROM order_values WHERE order_value >= 500;
