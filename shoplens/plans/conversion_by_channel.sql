-- Views, orders and revenue of each day by the customer's latest entry within 24 hours.
WITH e AS (
    SELECT customer_id, entry_timestamp AS entered_at, nullif(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), '') AS channel
    FROM site_entries WHERE entry_timestamp IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, entry_timestamp ORDER BY id DESC) = 1
), spent AS (
    SELECT order_id, sum(amount) AS amount FROM ({{order_lines}}) GROUP BY order_id
), events AS (
    SELECT DISTINCT id, customer_id, view_timestamp AS event_at, 0 AS ordered, 0 AS amount FROM product_views WHERE view_timestamp IS NOT NULL
    UNION ALL
    SELECT DISTINCT o.id, o.customer_id, o.order_timestamp, 1, coalesce(s.amount, 0)
    FROM shop_orders o LEFT JOIN spent s ON s.order_id = o.id WHERE o.order_timestamp IS NOT NULL
), named AS (
    SELECT v.*, CASE WHEN v.event_at <= e.entered_at + INTERVAL 24 HOUR THEN e.channel END AS channel
    FROM events v ASOF LEFT JOIN e ON v.customer_id = e.customer_id AND v.event_at >= e.entered_at
)
SELECT CAST(event_at AS DATE) AS date, channel, count(*) FILTER (ordered = 0) AS views, CAST(sum(ordered) AS BIGINT) AS orders,
       CASE WHEN count(*) FILTER (ordered = 0) > 0 THEN sum(ordered) * 100.0 / count(*) FILTER (ordered = 0) ELSE 0.0 END AS conversion_rate,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS revenue
FROM named GROUP BY CAST(event_at AS DATE), channel
