-- Per table and event day: on-time, late and early rows and the largest delay.
SELECT table_name, event_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE load_date = event_date) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE load_date > event_date) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE load_date < event_date) AS BIGINT) AS early,
       CAST(greatest(max(load_date - event_date), 0) AS INTEGER) AS max_delay_days
FROM (
    SELECT 'product_views' AS table_name, CAST(view_timestamp AS DATE) AS event_date, load_date
    FROM (SELECT DISTINCT * FROM product_views) WHERE view_timestamp IS NOT NULL
    UNION ALL
    SELECT 'shop_orders', CAST(order_timestamp AS DATE), load_date
    FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_timestamp IS NOT NULL
) GROUP BY ALL
