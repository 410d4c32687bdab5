-- Rows whose unique value is shared with a different row.
SELECT DISTINCT 'customers' AS table_name, 'unique' AS rule, 'id' AS column_name, id AS row_id FROM customers
WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM customers) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT DISTINCT 'brands' AS table_name, 'unique' AS rule, 'id' AS column_name, id AS row_id FROM brands
WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM brands) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT DISTINCT 'categories' AS table_name, 'unique' AS rule, 'id' AS column_name, id AS row_id FROM categories
WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM categories) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'unique' AS rule, 'id' AS column_name, id AS row_id FROM products
WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM products) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT DISTINCT 'product_views' AS table_name, 'unique' AS rule, 'id' AS column_name, id AS row_id FROM product_views
WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM product_views) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT DISTINCT 'shop_orders' AS table_name, 'unique' AS rule, 'id' AS column_name, id AS row_id FROM shop_orders
WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM shop_orders) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT DISTINCT 'order_items' AS table_name, 'unique' AS rule, 'id' AS column_name, id AS row_id FROM order_items
WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM order_items) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'unique' AS rule, 'email' AS column_name, id AS row_id FROM customers
WHERE email IN (SELECT email FROM (SELECT DISTINCT * FROM customers) WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT DISTINCT 'brands' AS table_name, 'unique' AS rule, 'name' AS column_name, id AS row_id FROM brands
WHERE name IN (SELECT name FROM (SELECT DISTINCT * FROM brands) WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
UNION ALL
SELECT DISTINCT 'categories' AS table_name, 'unique' AS rule, 'name' AS column_name, id AS row_id FROM categories
WHERE name IN (SELECT name FROM (SELECT DISTINCT * FROM categories) WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
