-- Orders and catalogue revenue per day, Monday week and month.
WITH ord AS (SELECT DISTINCT id, CAST(order_timestamp AS DATE) AS d FROM shop_orders WHERE order_timestamp IS NOT NULL),
items AS (SELECT DISTINCT id, order_id, product_id, quantity FROM order_items),
daily AS (
    SELECT d, count(*) AS orders, 0 AS revenue FROM ord GROUP BY d
    UNION ALL SELECT o.d, 0, sum(p.price * i.quantity) FROM items i JOIN ord o ON i.order_id = o.id JOIN products p ON p.id = i.product_id GROUP BY o.d
), b AS (SELECT min(d) AS lo, max(d) AS hi FROM ord),
spine AS (
    SELECT 'day' AS grain, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS period_start FROM b
    UNION ALL SELECT 'week', CAST(unnest(generate_series(CAST(date_trunc('week', lo) AS DATE), CAST(date_trunc('week', hi) AS DATE), INTERVAL 7 DAY)) AS DATE) FROM b
    UNION ALL SELECT 'month', CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), CAST(date_trunc('month', hi) AS DATE), INTERVAL 1 MONTH)) AS DATE) FROM b
), tagged AS (
    SELECT 'day' AS grain, d AS period_start, orders, revenue FROM daily
    UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), orders, revenue FROM daily
    UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), orders, revenue FROM daily
), sums AS (SELECT grain, period_start, sum(orders) AS orders, sum(revenue) AS revenue FROM tagged GROUP BY ALL)
SELECT spine.grain, spine.period_start, CAST(coalesce(sums.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(sums.revenue, 0) AS DECIMAL(38, 2)) AS revenue
FROM spine LEFT JOIN sums USING (grain, period_start)
