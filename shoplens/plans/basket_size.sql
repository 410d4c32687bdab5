WITH orders AS (
    SELECT DISTINCT id, date_trunc('week', order_timestamp)::DATE AS week_start
    FROM shop_orders WHERE order_timestamp IS NOT NULL
), lines AS (
    SELECT DISTINCT id, order_id, quantity FROM order_items
), sizes AS (
    SELECT o.id, o.week_start, count(l.order_id) AS lines, coalesce(sum(l.quantity), 0)::BIGINT AS units
    FROM orders o LEFT JOIN lines l ON l.order_id = o.id GROUP BY ALL
)
SELECT week_start, 'lines' AS measure, lines AS size, count(*) AS orders FROM sizes GROUP BY ALL
UNION ALL
SELECT week_start, 'units' AS measure, units AS size, count(*) AS orders FROM sizes GROUP BY ALL
