-- Order lines whose quantity is zero or negative.
SELECT DISTINCT 'order_items' AS table_name, 'positive_quantity' AS rule, 'quantity' AS column_name, id AS row_id, quantity AS value
FROM order_items WHERE quantity <= 0
