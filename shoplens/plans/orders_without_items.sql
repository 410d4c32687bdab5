-- Distinct orders that no order line refers to.
SELECT DISTINCT id AS order_id, customer_id, order_timestamp, load_date FROM shop_orders
WHERE id NOT IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)
