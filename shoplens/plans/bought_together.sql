-- The five products that share most orders with each product.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE order_id IN (SELECT id FROM shop_orders) AND product_id IN (SELECT id FROM products)),
n AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS shared
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, companion_id) AS rank FROM p)
SELECT r.product_id, companion_id, rank, shared AS shared_orders, shared / a.baskets AS confidence,
       shared / a.baskets / (c.baskets / (SELECT count(DISTINCT order_id) FROM b)) AS lift
FROM r JOIN n a ON a.product_id = r.product_id JOIN n c ON c.product_id = companion_id
WHERE rank <= 5
