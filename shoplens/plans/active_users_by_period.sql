-- Distinct active customers per day, Monday week and month, empty periods as 0.
WITH act AS (
    SELECT DISTINCT customer_id, CAST(view_timestamp AS DATE) AS d FROM product_views WHERE view_timestamp IS NOT NULL
    UNION SELECT DISTINCT customer_id, CAST(order_timestamp AS DATE) FROM shop_orders WHERE order_timestamp IS NOT NULL
), b AS (SELECT min(d) AS lo, max(d) AS hi FROM act),
spine AS (
    SELECT 'day' AS grain, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS period_start FROM b
    UNION ALL SELECT 'week', CAST(unnest(generate_series(CAST(date_trunc('week', lo) AS DATE), CAST(date_trunc('week', hi) AS DATE), INTERVAL 7 DAY)) AS DATE) FROM b
    UNION ALL SELECT 'month', CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), CAST(date_trunc('month', hi) AS DATE), INTERVAL 1 MONTH)) AS DATE) FROM b
), tagged AS (
    SELECT 'day' AS grain, d AS period_start, customer_id FROM act
    UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), customer_id FROM act
    UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), customer_id FROM act
), counts AS (SELECT grain, period_start, count(DISTINCT customer_id) AS n FROM tagged GROUP BY grain, period_start)
SELECT spine.grain, spine.period_start, CAST(coalesce(counts.n, 0) AS BIGINT) AS active_users
FROM spine LEFT JOIN counts USING (grain, period_start)
