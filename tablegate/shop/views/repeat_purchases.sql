-- Products that users come back to; like any view file, this one takes effect wholly or not at all.

DROP VIEW IF EXISTS repeat_purchases;

CREATE OR REPLACE VIEW `purchase_values` (buyer, product_id, amount) AS
SELECT user_id, product_id, quantity * price
FROM orders JOIN products ON product_id = products.id;

-- The purchases are dealt out by product and buyer. Left as the join has them, all buyers of a best seller
-- would be counted in one task.
CREATE VIEW repeat_purchases AS
SELECT product_id, count(*) AS repeat_buyers, CAST(sum(spent) AS DECIMAL(38, 2)) AS repeat_value
FROM (
    SELECT product_id, sum(amount) AS spent
    FROM (SELECT /*+ REPARTITION(product_id, buyer) */ * FROM `purchase_values`)
    GROUP BY product_id, buyer
    HAVING count(*) >= 2
)
GROUP BY product_id;

/* To withdraw the report:
   CREATE OR REPLACE VIEW repeat_purchases (product_id, repeat_buyers, repeat_value) AS
   SELECT 0L, 0L, CAST(0 AS DECIMAL(38, 2)) WHERE false;
*/
