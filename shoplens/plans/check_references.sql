-- Rows whose foreign key matches no referenced row.
SELECT DISTINCT 'products' AS table_name, 'references' AS rule, 'category_id' AS column_name, id AS row_id, category_id AS value FROM products
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'references' AS rule, 'brand_id' AS column_name, id AS row_id, brand_id AS value FROM products
WHERE brand_id IS NOT NULL AND brand_id NOT IN (SELECT id FROM brands WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'product_views' AS table_name, 'references' AS rule, 'customer_id' AS column_name, id AS row_id, customer_id AS value FROM product_views
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'references' AS rule, 'customer_id' AS column_name, id AS row_id, customer_id AS value FROM shop_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'product_views' AS table_name, 'references' AS rule, 'product_id' AS column_name, id AS row_id, product_id AS value FROM product_views
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'references' AS rule, 'product_id' AS column_name, id AS row_id, product_id AS value FROM order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'references' AS rule, 'order_id' AS column_name, id AS row_id, order_id AS value FROM order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
