-- One message for each closed week.
WITH act AS (
    SELECT DISTINCT customer_id, CAST(view_timestamp AS DATE) AS d FROM product_views WHERE view_timestamp IS NOT NULL
    UNION SELECT DISTINCT customer_id, CAST(order_timestamp AS DATE) FROM shop_orders WHERE order_timestamp IS NOT NULL
), p AS (SELECT start_date, end_date FROM ({{due_report_periods}})),
w AS (
    SELECT p.end_date, count(DISTINCT CASE WHEN act.d >= p.start_date THEN customer_id END) AS wau,
           count(DISTINCT CASE WHEN act.d < p.start_date THEN customer_id END) AS prev
    FROM p LEFT JOIN act ON act.d BETWEEN p.start_date - 7 AND p.end_date GROUP BY p.end_date
), lines AS (
    SELECT p.end_date, l.customer_id, l.amount FROM p JOIN ({{order_lines}}) l ON l.order_date BETWEEN p.start_date AND p.end_date
), cities AS (
    SELECT end_date, c.city, coalesce(sum(amount), 0) AS revenue FROM lines JOIN customers c ON c.id = lines.customer_id GROUP BY ALL
), texts AS (
    SELECT end_date, string_agg(coalesce(city, '-') || ': ' || format('{:,.2f}', CAST(revenue AS DOUBLE)), chr(10)
                                ORDER BY revenue DESC, city IS NULL, city) AS text
    FROM cities GROUP BY end_date
)
SELECT p.start_date, p.end_date,
       'Weekly Business Report' || chr(10) || 'Period: ' || p.start_date || ' - ' || p.end_date || chr(10) || 'WAU: ' || w.wau || ' '
       || (CASE WHEN w.prev = 0 OR w.wau = w.prev THEN '→' WHEN w.wau > w.prev THEN '↑' ELSE '↓' END)
       || ' ' || printf('%.1f', CASE WHEN w.prev > 0 THEN abs(CAST(w.wau - w.prev AS DOUBLE) / w.prev * 100) ELSE 0.0 END) || '%' || chr(10)
       || 'Total Revenue: ' || format('{:,.2f}', CAST(coalesce((SELECT sum(amount) FROM lines l WHERE l.end_date = p.end_date), 0) AS DOUBLE))
       || chr(10) || 'Revenue by City (7d)' || coalesce(chr(10) || t.text, '') AS text
FROM p JOIN w ON w.end_date = p.end_date LEFT JOIN texts t ON t.end_date = p.end_date
