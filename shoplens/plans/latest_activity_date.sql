-- The newest day with any view or order.
SELECT CAST(max(ts) AS DATE) AS latest_date FROM (
    SELECT max(view_timestamp) AS ts FROM product_views
    UNION ALL SELECT max(order_timestamp) FROM shop_orders
)
