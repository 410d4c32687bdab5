-- Days whose KPIs differ between rows loaded by the day itself and all rows.
WITH v AS (SELECT DISTINCT id, customer_id, CAST(view_timestamp AS DATE) AS d, load_date FROM product_views WHERE view_timestamp IS NOT NULL),
o AS (SELECT DISTINCT id, customer_id, CAST(order_timestamp AS DATE) AS d, load_date FROM shop_orders WHERE order_timestamp IS NOT NULL),
items AS (SELECT DISTINCT id, order_id, product_id, quantity, load_date FROM order_items),
lines AS (
    SELECT o.d, p.price * i.quantity AS amount, greatest(i.load_date, o.load_date) AS avail
    FROM items i JOIN o ON o.id = i.order_id JOIN products p ON p.id = i.product_id
), b AS (SELECT min(d) AS lo, max(d) AS hi FROM (SELECT d FROM v UNION ALL SELECT d FROM o)),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
m AS (
    SELECT days.date,
        (SELECT count(DISTINCT customer_id) FROM (SELECT customer_id FROM v WHERE v.d = days.date UNION ALL SELECT customer_id FROM o WHERE o.d = days.date)) AS dau_final,
        (SELECT count(DISTINCT customer_id) FROM (SELECT customer_id FROM v WHERE v.d = days.date AND v.load_date <= days.date UNION ALL SELECT customer_id FROM o WHERE o.d = days.date AND o.load_date <= days.date)) AS dau_first,
        (SELECT count(*) FROM v WHERE v.d = days.date) AS views_final,
        (SELECT count(*) FROM v WHERE v.d = days.date AND v.load_date <= days.date) AS views_first,
        (SELECT count(*) FROM o WHERE o.d = days.date) AS orders_final,
        (SELECT count(*) FROM o WHERE o.d = days.date AND o.load_date <= days.date) AS orders_first,
        (SELECT coalesce(sum(amount), 0) FROM lines WHERE lines.d = days.date) AS revenue_final,
        (SELECT coalesce(sum(amount), 0) FROM lines WHERE lines.d = days.date AND lines.avail <= days.date) AS revenue_first
    FROM days
)
SELECT date, CAST(dau_first AS BIGINT) AS dau_first, CAST(dau_final AS BIGINT) AS dau_final,
       CAST(views_first AS BIGINT) AS views_first, CAST(views_final AS BIGINT) AS views_final,
       CAST(orders_first AS BIGINT) AS orders_first, CAST(orders_final AS BIGINT) AS orders_final,
       CAST(revenue_first AS DECIMAL(38, 2)) AS revenue_first, CAST(revenue_final AS DECIMAL(38, 2)) AS revenue_final
FROM m
WHERE dau_first <> dau_final OR views_first <> views_final OR orders_first <> orders_final OR revenue_first <> revenue_final
