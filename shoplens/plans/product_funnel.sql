WITH viewed AS (
    SELECT DISTINCT product_id, customer_id, view_timestamp::DATE AS day
    FROM product_views WHERE customer_id IS NOT NULL AND view_timestamp IS NOT NULL
), bought AS (
    SELECT DISTINCT i.product_id, o.customer_id, o.order_timestamp::DATE AS day
    FROM order_items i JOIN shop_orders o ON i.order_id = o.id
    WHERE o.customer_id IS NOT NULL AND o.order_timestamp IS NOT NULL
), v AS (SELECT product_id, count(*) AS n FROM viewed GROUP BY 1
), b AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1
), c AS (SELECT product_id, count(*) AS n FROM viewed JOIN bought USING (product_id, customer_id, day) GROUP BY 1)
SELECT p.id AS product_id, coalesce(v.n, 0) AS viewer_days, coalesce(b.n, 0) AS buyer_days, coalesce(c.n, 0) AS converted_days,
       CASE WHEN v.n > 0 THEN coalesce(c.n, 0)::DOUBLE / v.n * 100 ELSE 0.0::DOUBLE END AS conversion_rate
FROM (SELECT DISTINCT id FROM products) p
LEFT JOIN v ON v.product_id = p.id LEFT JOIN b ON b.product_id = p.id LEFT JOIN c ON c.product_id = p.id
