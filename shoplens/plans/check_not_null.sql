-- Rows missing a required value.
SELECT DISTINCT 'customers' AS table_name, 'not_null' AS rule, 'full_name' AS column_name, id AS row_id FROM customers WHERE full_name IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null' AS rule, 'email' AS column_name, id AS row_id FROM customers WHERE email IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null' AS rule, 'phone' AS column_name, id AS row_id FROM customers WHERE phone IS NULL
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'not_null' AS rule, 'city' AS column_name, id AS row_id FROM customers WHERE city IS NULL
UNION ALL
SELECT DISTINCT 'brands' AS table_name, 'not_null' AS rule, 'name' AS column_name, id AS row_id FROM brands WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'categories' AS table_name, 'not_null' AS rule, 'name' AS column_name, id AS row_id FROM categories WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'not_null' AS rule, 'name' AS column_name, id AS row_id FROM products WHERE name IS NULL
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'not_null' AS rule, 'price' AS column_name, id AS row_id FROM products WHERE price IS NULL
UNION ALL
SELECT DISTINCT 'product_views' AS table_name, 'not_null' AS rule, 'view_timestamp' AS column_name, id AS row_id FROM product_views WHERE view_timestamp IS NULL
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'not_null' AS rule, 'order_timestamp' AS column_name, id AS row_id FROM shop_orders WHERE order_timestamp IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'not_null' AS rule, 'quantity' AS column_name, id AS row_id FROM order_items WHERE quantity IS NULL
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'not_null' AS rule, 'price_at_purchase' AS column_name, id AS row_id FROM order_items WHERE price_at_purchase IS NULL
