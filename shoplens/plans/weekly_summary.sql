-- WAU, previous WAU, change and revenue for the week ending on the latest activity date.
WITH act AS (
    SELECT DISTINCT customer_id, CAST(view_timestamp AS DATE) AS d FROM product_views WHERE view_timestamp IS NOT NULL
    UNION SELECT DISTINCT customer_id, CAST(order_timestamp AS DATE) FROM shop_orders WHERE order_timestamp IS NOT NULL
), p AS (
    SELECT CAST(max(d) AS DATE) - 6 AS start_date, CAST(max(d) AS DATE) AS end_date FROM act
), items AS (SELECT DISTINCT id, order_id, product_id, quantity FROM order_items),
ord AS (SELECT DISTINCT id, CAST(order_timestamp AS DATE) AS d FROM shop_orders),
w AS (
    SELECT count(DISTINCT CASE WHEN act.d BETWEEN p.start_date AND p.end_date THEN customer_id END) AS wau,
           count(DISTINCT CASE WHEN act.d BETWEEN p.start_date - 7 AND p.end_date - 7 THEN customer_id END) AS prev
    FROM act, p
), r AS (
    SELECT sum(pr.price * i.quantity) AS rev FROM items i JOIN ord o ON i.order_id = o.id
    JOIN products pr ON pr.id = i.product_id, p WHERE o.d BETWEEN p.start_date AND p.end_date
)
SELECT p.start_date, p.end_date, CAST(w.wau AS BIGINT) AS wau, CAST(w.prev AS BIGINT) AS previous_wau,
       CASE WHEN w.prev > 0 THEN CAST(w.wau - w.prev AS DOUBLE) / w.prev * 100 ELSE 0.0 END AS wau_change_pct,
       (CASE WHEN w.wau > w.prev AND w.prev > 0 THEN '↑' WHEN w.wau < w.prev AND w.prev > 0 THEN '↓' ELSE '→' END)
         || ' ' || printf('%.1f', abs(CASE WHEN w.prev > 0 THEN CAST(w.wau - w.prev AS DOUBLE) / w.prev * 100 ELSE 0.0 END)) || '%' AS change_label,
       CAST(coalesce(r.rev, 0) AS DECIMAL(38, 2)) AS total_revenue
FROM p, w, r WHERE p.end_date IS NOT NULL
