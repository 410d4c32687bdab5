-- Zero-filled daily orders, revenue and DAU for the week ending on the latest activity date.
WITH act AS (
    SELECT DISTINCT customer_id, CAST(view_timestamp AS DATE) AS d FROM product_views WHERE view_timestamp IS NOT NULL
    UNION SELECT DISTINCT customer_id, CAST(order_timestamp AS DATE) FROM shop_orders WHERE order_timestamp IS NOT NULL
), p AS (SELECT max(d) - 6 AS start_date, max(d) AS end_date FROM act),
days AS (SELECT start_date, end_date, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date FROM p),
items AS (SELECT DISTINCT id, order_id, product_id, quantity FROM order_items),
ord AS (SELECT DISTINCT id, CAST(order_timestamp AS DATE) AS d FROM shop_orders WHERE order_timestamp IS NOT NULL),
oc AS (SELECT d, count(*) AS n FROM ord GROUP BY d),
rev AS (SELECT o.d, sum(pr.price * i.quantity) AS r FROM items i JOIN ord o ON i.order_id = o.id JOIN products pr ON pr.id = i.product_id GROUP BY o.d),
dau AS (SELECT d, count(DISTINCT customer_id) AS n FROM act GROUP BY d)
SELECT days.start_date, days.end_date, days.date, CAST(coalesce(oc.n, 0) AS BIGINT) AS orders,
       CAST(coalesce(rev.r, 0) AS DECIMAL(38, 2)) AS revenue, CAST(coalesce(dau.n, 0) AS BIGINT) AS dau
FROM days LEFT JOIN oc ON oc.d = days.date LEFT JOIN rev ON rev.d = days.date LEFT JOIN dau ON dau.d = days.date
