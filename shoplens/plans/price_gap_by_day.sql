-- Per order day: lines, unpriced lines and revenue at catalogue and paid prices.
WITH items AS (SELECT DISTINCT id, order_id, product_id, quantity, price_at_purchase FROM order_items),
ord AS (SELECT DISTINCT id, CAST(order_timestamp AS DATE) AS d FROM shop_orders WHERE order_timestamp IS NOT NULL)
SELECT o.d AS order_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE i.price_at_purchase IS NULL) AS BIGINT) AS unpriced_lines,
       CAST(coalesce(sum(p.price * i.quantity), 0) AS DECIMAL(38, 2)) AS catalog_revenue,
       CAST(coalesce(sum(p.price * i.quantity) FILTER (WHERE i.price_at_purchase IS NOT NULL), 0) AS DECIMAL(38, 2)) AS catalog_revenue_priced,
       CAST(coalesce(sum(i.price_at_purchase * i.quantity), 0) AS DECIMAL(38, 2)) AS paid_revenue
FROM items i JOIN ord o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
GROUP BY o.d
