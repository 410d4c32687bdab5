-- Per day: DAU and distinct customers over the trailing 7 and 30 days.
WITH act AS (
    SELECT DISTINCT customer_id, CAST(view_timestamp AS DATE) AS d FROM product_views WHERE view_timestamp IS NOT NULL
    UNION SELECT DISTINCT customer_id, CAST(order_timestamp AS DATE) FROM shop_orders WHERE order_timestamp IS NOT NULL
), b AS (SELECT min(d) AS lo, max(d) AS hi FROM act),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT days.date,
       CAST(count(DISTINCT CASE WHEN act.d = days.date THEN act.customer_id END) AS BIGINT) AS dau,
       CAST(count(DISTINCT CASE WHEN act.d > days.date - 7 THEN act.customer_id END) AS BIGINT) AS wau_7d,
       CAST(count(DISTINCT act.customer_id) AS BIGINT) AS mau_30d
FROM days LEFT JOIN act ON act.d BETWEEN days.date - 29 AND days.date
GROUP BY days.date
