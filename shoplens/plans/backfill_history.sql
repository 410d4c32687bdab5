-- Weekly summary of every week closed between 2025-06-09 and the latest activity date, over all rows.
WITH act AS (
    SELECT DISTINCT customer_id, CAST(view_timestamp AS DATE) AS d FROM product_views WHERE view_timestamp IS NOT NULL AND customer_id IS NOT NULL
    UNION SELECT DISTINCT customer_id, CAST(order_timestamp AS DATE) FROM shop_orders WHERE order_timestamp IS NOT NULL AND customer_id IS NOT NULL
), latest AS ({{latest_activity_date}}),
weeks AS (
    SELECT CAST(e AS DATE) - 6 AS start_date, CAST(e AS DATE) AS end_date
    FROM latest, unnest(generate_series(DATE '2025-06-15', latest.latest_date, INTERVAL 7 DAY)) AS t(e)
), k AS ({{daily_kpis}}),
w AS (
    SELECT start_date, end_date,
        (SELECT count(DISTINCT customer_id) FROM act WHERE act.d BETWEEN start_date AND end_date) AS wau,
        (SELECT count(DISTINCT customer_id) FROM act WHERE act.d BETWEEN start_date - 7 AND end_date - 7) AS prev,
        (SELECT coalesce(sum(revenue), 0) FROM k WHERE k.date BETWEEN start_date AND end_date) AS rev
    FROM weeks
)
SELECT start_date, end_date, strftime(start_date, '%Y-%m-%d') || '_to_' || strftime(end_date, '%Y-%m-%d') AS label,
       CAST(wau AS BIGINT) AS wau, CAST(prev AS BIGINT) AS previous_wau,
       CASE WHEN prev > 0 THEN CAST(wau - prev AS DOUBLE) / prev * 100 ELSE 0.0 END AS wau_change_pct,
       (CASE WHEN prev > 0 AND wau > prev THEN '↑' WHEN prev > 0 AND wau < prev THEN '↓' ELSE '→' END) || ' '
         || printf('%.1f', abs(CASE WHEN prev > 0 THEN CAST(wau - prev AS DOUBLE) / prev * 100 ELSE 0.0 END)) || '%' AS change_label,
       CAST(rev AS DECIMAL(38, 2)) AS total_revenue
FROM w
