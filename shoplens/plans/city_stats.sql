-- Distinct buyers and revenue per city for the week ending on the latest activity date.
WITH act AS (
    SELECT CAST(view_timestamp AS DATE) AS d FROM product_views WHERE view_timestamp IS NOT NULL
    UNION ALL SELECT CAST(order_timestamp AS DATE) FROM shop_orders WHERE order_timestamp IS NOT NULL
), p AS (SELECT max(d) - 6 AS start_date, max(d) AS end_date FROM act),
items AS (SELECT DISTINCT id, order_id, product_id, quantity FROM order_items),
ord AS (SELECT DISTINCT id, customer_id, CAST(order_timestamp AS DATE) AS d FROM shop_orders)
SELECT p.start_date, p.end_date, c.city, CAST(count(DISTINCT o.customer_id) AS BIGINT) AS active_users,
       CAST(coalesce(sum(pr.price * i.quantity), 0) AS DECIMAL(38, 2)) AS revenue
FROM items i JOIN ord o ON i.order_id = o.id JOIN products pr ON pr.id = i.product_id
JOIN customers c ON c.id = o.customer_id, p
WHERE o.d BETWEEN p.start_date AND p.end_date
GROUP BY p.start_date, p.end_date, c.city
