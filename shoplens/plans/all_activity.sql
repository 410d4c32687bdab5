-- Distinct (customer, day) pairs with a view or an order.
SELECT DISTINCT customer_id, CAST(view_timestamp AS DATE) AS activity_date
FROM product_views WHERE view_timestamp IS NOT NULL
UNION
SELECT DISTINCT customer_id, CAST(order_timestamp AS DATE) AS activity_date
FROM shop_orders WHERE order_timestamp IS NOT NULL
