WITH lines AS (
    SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, c.city, l.category_id, l.brand_id,
           l.order_id, l.customer_id, l.quantity, l.amount
    FROM ({{order_lines}}) l
    LEFT JOIN (SELECT DISTINCT id, city FROM customers) c ON c.id = l.customer_id
    WHERE l.order_date IS NOT NULL
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(city) = 0 THEN 'city' END,
                 CASE WHEN grouping(category_id) = 0 THEN 'category_id' END, CASE WHEN grouping(brand_id) = 0 THEN 'brand_id' END) AS grouped_by,
       month, city, category_id, brand_id,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(amount), 0) AS revenue
FROM lines
GROUP BY CUBE (month, city, category_id, brand_id)
