-- Over-long text and feed prices that overflow ten digits with two decimals.
SELECT DISTINCT 'customers' AS table_name, 'bounds' AS rule, 'full_name' AS column_name, id AS row_id FROM customers WHERE length(full_name) > 100
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'bounds' AS rule, 'email' AS column_name, id AS row_id FROM customers WHERE length(email) > 100
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'bounds' AS rule, 'phone' AS column_name, id AS row_id FROM customers WHERE length(phone) > 20
UNION ALL
SELECT DISTINCT 'customers' AS table_name, 'bounds' AS rule, 'city' AS column_name, id AS row_id FROM customers WHERE length(city) > 100
UNION ALL
SELECT DISTINCT 'brands' AS table_name, 'bounds' AS rule, 'name' AS column_name, id AS row_id FROM brands WHERE length(name) > 100
UNION ALL
SELECT DISTINCT 'categories' AS table_name, 'bounds' AS rule, 'name' AS column_name, id AS row_id FROM categories WHERE length(name) > 100
UNION ALL
SELECT DISTINCT 'products' AS table_name, 'bounds' AS rule, 'name' AS column_name, id AS row_id FROM products WHERE length(name) > 150
UNION ALL
SELECT DISTINCT 'catalog_feed' AS table_name, 'bounds' AS rule, 'product_name' AS column_name, feed_id AS row_id FROM catalog_feed WHERE length(product_name) > 150
UNION ALL
SELECT DISTINCT 'catalog_feed', 'bounds', 'price', feed_id FROM catalog_feed
WHERE price IS NOT NULL AND NOT (abs(round(price, 2)) < 100000000)
