-- Views, units, orders, catalogue revenue and rank by units per brand over the whole history.
WITH v AS (SELECT DISTINCT id, product_id FROM product_views WHERE view_timestamp IS NOT NULL),
items AS (SELECT DISTINCT id, order_id, product_id, quantity FROM order_items),
ord AS (SELECT DISTINCT id, CAST(order_timestamp AS DATE) AS d FROM shop_orders WHERE order_timestamp IS NOT NULL),
vg AS (SELECT p.brand_id AS brand_id, count(*) AS views FROM v JOIN products p ON p.id = v.product_id GROUP BY 1),
lg AS (
    SELECT p.brand_id AS brand_id, sum(i.quantity) AS units, count(DISTINCT i.order_id) AS orders, sum(p.price * i.quantity) AS revenue
    FROM items i JOIN ord o ON o.id = i.order_id JOIN products p ON p.id = i.product_id GROUP BY 1
), g AS (
    SELECT coalesce(vg.brand_id, lg.brand_id) AS brand_id, coalesce(views, 0) AS views, coalesce(units, 0) AS units,
           coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
    FROM vg FULL JOIN lg ON vg.brand_id IS NOT DISTINCT FROM lg.brand_id
)
SELECT g.brand_id, d.name AS brand_name, CAST(views AS BIGINT) AS views, CAST(units AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders,
       CAST(revenue AS DECIMAL(38, 2)) AS revenue, CAST(rank() OVER (ORDER BY units DESC) AS INTEGER) AS rank
FROM g LEFT JOIN brands d ON d.id = g.brand_id
