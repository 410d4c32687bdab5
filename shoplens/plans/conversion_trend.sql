-- Views, orders and orders per view (percent) per day, Monday week and month.
WITH v AS (SELECT DISTINCT id, CAST(view_timestamp AS DATE) AS d FROM product_views WHERE view_timestamp IS NOT NULL),
o AS (SELECT DISTINCT id, CAST(order_timestamp AS DATE) AS d FROM shop_orders WHERE order_timestamp IS NOT NULL),
daily AS (SELECT d, 1 AS views, 0 AS orders FROM v UNION ALL SELECT d, 0, 1 FROM o),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM daily),
spine AS (
    SELECT 'day' AS grain, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS period_start FROM b
    UNION ALL SELECT 'week', CAST(unnest(generate_series(CAST(date_trunc('week', lo) AS DATE), CAST(date_trunc('week', hi) AS DATE), INTERVAL 7 DAY)) AS DATE) FROM b
    UNION ALL SELECT 'month', CAST(unnest(generate_series(CAST(date_trunc('month', lo) AS DATE), CAST(date_trunc('month', hi) AS DATE), INTERVAL 1 MONTH)) AS DATE) FROM b
), tagged AS (
    SELECT 'day' AS grain, d AS period_start, views, orders FROM daily
    UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), views, orders FROM daily
    UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), views, orders FROM daily
), sums AS (SELECT grain, period_start, sum(views) AS views, sum(orders) AS orders FROM tagged GROUP BY ALL)
SELECT spine.grain, spine.period_start, CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CASE WHEN coalesce(views, 0) > 0 THEN CAST(orders AS DOUBLE) / CAST(views AS DOUBLE) * 100 ELSE 0.0 END AS conversion_rate
FROM spine LEFT JOIN sums USING (grain, period_start)
