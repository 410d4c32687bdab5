-- Per Monday week: active customers, those active again the next week, and the share.
WITH a AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('week', activity_date) AS DATE) AS w
    FROM ({{all_activity}}) WHERE customer_id IS NOT NULL
), b AS (
    SELECT min(activity_date) AS lo, max(activity_date) AS hi FROM ({{all_activity}})
), spine AS (
    SELECT CAST(unnest(generate_series(CAST(date_trunc('week', lo) AS DATE), CAST(date_trunc('week', hi) AS DATE), INTERVAL 7 DAY)) AS DATE) AS week_start FROM b
), c AS (
    SELECT a.w, count(*) AS active_users, count(n.customer_id) AS retained
    FROM a LEFT JOIN a AS n ON n.customer_id = a.customer_id AND n.w = a.w + 7 GROUP BY a.w
)
SELECT spine.week_start, CAST(coalesce(active_users, 0) AS BIGINT) AS active_users, CAST(coalesce(retained, 0) AS BIGINT) AS retained,
       CASE WHEN coalesce(active_users, 0) > 0 THEN CAST(retained AS DOUBLE) / active_users ELSE 0.0 END AS retention_rate
FROM spine LEFT JOIN c ON c.w = spine.week_start
