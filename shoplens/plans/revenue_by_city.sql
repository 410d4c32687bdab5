-- Distinct buyers and catalogue revenue per day, Monday week and month and stored city.
WITH items AS (SELECT DISTINCT id, order_id, product_id, quantity FROM order_items),
ord AS (SELECT DISTINCT id, customer_id, CAST(order_timestamp AS DATE) AS d FROM shop_orders WHERE order_timestamp IS NOT NULL),
lines AS (
    SELECT o.d, o.customer_id, c.city, p.price * i.quantity AS amount
    FROM items i JOIN ord o ON o.id = i.order_id JOIN products p ON p.id = i.product_id JOIN customers c ON c.id = o.customer_id
), tagged AS (
    SELECT 'day' AS grain, d AS period_start, customer_id, city, amount FROM lines
    UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), customer_id, city, amount FROM lines
    UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), customer_id, city, amount FROM lines
)
SELECT grain, period_start, city, CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS revenue
FROM tagged GROUP BY grain, period_start, city
