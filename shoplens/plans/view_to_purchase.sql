WITH o AS (SELECT id, any_value(customer_id) AS customer_id, any_value(order_timestamp) AS at FROM shop_orders GROUP BY id),
lines AS (
    SELECT DISTINCT i.id AS item_id, i.order_id, i.product_id, o.customer_id, o.at
    FROM order_items i JOIN o ON o.id = i.order_id
)
SELECT l.item_id, l.order_id, l.product_id, max(v.view_timestamp) AS viewed_at,
       CAST(floor(epoch(l.at - max(v.view_timestamp))) AS BIGINT) AS seconds
FROM lines l
LEFT JOIN product_views v ON v.customer_id = l.customer_id AND v.product_id = l.product_id AND v.view_timestamp <= l.at
GROUP BY l.item_id, l.order_id, l.product_id, l.at
