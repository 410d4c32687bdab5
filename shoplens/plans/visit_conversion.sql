WITH events AS (
    SELECT DISTINCT id, customer_id, view_timestamp AS moment, 0 AS ordered
    FROM product_views WHERE customer_id IS NOT NULL AND view_timestamp IS NOT NULL
    UNION ALL
    SELECT DISTINCT id, customer_id, order_timestamp AS moment, 1 AS ordered
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN moment <= lag(moment) OVER (PARTITION BY customer_id ORDER BY moment, ordered, id) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM events
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY moment, ordered, id ROWS UNBOUNDED PRECEDING) AS visit FROM flagged
), visits AS (
    SELECT customer_id, visit, min(moment)::DATE AS date, count(*) AS events, sum(ordered) AS orders FROM numbered GROUP BY ALL
)
SELECT date, count(*) AS visits, count(*) FILTER (events = 1) AS single_event_visits, count(*) FILTER (orders > 0) AS order_visits,
       (count(*) FILTER (orders > 0))::DOUBLE / count(*) * 100 AS conversion_rate
FROM visits GROUP BY date
