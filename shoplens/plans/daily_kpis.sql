-- Daily KPIs for every day from the first to the last view or order date.
WITH v AS (
    SELECT DISTINCT id, customer_id, CAST(view_timestamp AS DATE) AS d
    FROM product_views WHERE view_timestamp IS NOT NULL
), o AS (
    SELECT DISTINCT id, customer_id, CAST(order_timestamp AS DATE) AS d
    FROM shop_orders WHERE order_timestamp IS NOT NULL
), bounds AS (
    SELECT min(d) AS lo, max(d) AS hi FROM (SELECT d FROM v UNION ALL SELECT d FROM o)
), days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
), act AS (
    SELECT d, count(DISTINCT customer_id) AS dau
    FROM (SELECT customer_id, d FROM v UNION SELECT customer_id, d FROM o) GROUP BY d
), vc AS (
    SELECT d, count(*) AS views FROM v GROUP BY d
), oc AS (
    SELECT d, count(*) AS orders FROM o GROUP BY d
), items AS (
    SELECT DISTINCT id, order_id, product_id, quantity FROM order_items
), ord AS (
    SELECT DISTINCT id, CAST(order_timestamp AS DATE) AS d FROM shop_orders
), rev AS (
    SELECT ord.d, sum(p.price * items.quantity) AS revenue
    FROM items JOIN ord ON items.order_id = ord.id JOIN products p ON p.id = items.product_id
    WHERE ord.d IS NOT NULL GROUP BY ord.d
)
SELECT days.date,
       CAST(coalesce(act.dau, 0) AS BIGINT) AS dau,
       CAST(coalesce(vc.views, 0) AS BIGINT) AS views,
       CAST(coalesce(oc.orders, 0) AS BIGINT) AS orders,
       CASE WHEN coalesce(vc.views, 0) > 0
            THEN CAST(coalesce(oc.orders, 0) AS DOUBLE) / CAST(vc.views AS DOUBLE) * 100 ELSE 0.0 END AS conversion_rate,
       CAST(coalesce(rev.revenue, 0) AS DECIMAL(38, 2)) AS revenue
FROM days
LEFT JOIN act ON act.d = days.date
LEFT JOIN vc ON vc.d = days.date
LEFT JOIN oc ON oc.d = days.date
LEFT JOIN rev ON rev.d = days.date
