-- Rows that break a schema rule, or refer to one that does.
WITH b AS (
    SELECT id, name, [r FOR r IN [CASE WHEN length(name) > 100 THEN 'bounds' END, CASE WHEN name IS NULL THEN 'not_null' END] IF r IS NOT NULL] AS rules
    FROM (SELECT DISTINCT * FROM brands)
), brand AS (
    SELECT id, CASE WHEN len(rules) = 0 AND id > min(id) OVER (PARTITION BY name, len(rules) = 0) THEN ['unique'] ELSE rules END AS rules FROM b
), c AS (
    SELECT id, name, [r FOR r IN [CASE WHEN length(name) > 100 THEN 'bounds' END, CASE WHEN name IS NULL THEN 'not_null' END] IF r IS NOT NULL] AS rules
    FROM (SELECT DISTINCT * FROM categories)
), category AS (
    SELECT id, CASE WHEN len(rules) = 0 AND id > min(id) OVER (PARTITION BY name, len(rules) = 0) THEN ['unique'] ELSE rules END AS rules FROM c
), u AS (
    SELECT id, email, [r FOR r IN [
        CASE WHEN length(full_name) > 100 OR length(email) > 100 OR length(phone) > 20 OR length(city) > 100 THEN 'bounds' END,
        CASE WHEN full_name IS NULL OR email IS NULL OR phone IS NULL OR city IS NULL THEN 'not_null' END] IF r IS NOT NULL] AS rules
    FROM (SELECT DISTINCT * FROM customers)
), customer AS (
    SELECT id, CASE WHEN len(rules) = 0 AND id > min(id) OVER (PARTITION BY email, len(rules) = 0) THEN ['unique'] ELSE rules END AS rules FROM u
), product AS (
    SELECT id, [r FOR r IN [
        CASE WHEN length(name) > 150 THEN 'bounds' END,
        CASE WHEN name IS NULL OR price IS NULL THEN 'not_null' END,
        CASE WHEN brand_id NOT IN (SELECT id FROM brand WHERE len(rules) = 0)
               OR category_id NOT IN (SELECT id FROM category WHERE len(rules) = 0) THEN 'references' END] IF r IS NOT NULL] AS rules
    FROM (SELECT DISTINCT * FROM products)
), view_ AS (
    SELECT id, [r FOR r IN [
        CASE WHEN view_timestamp IS NULL THEN 'not_null' END,
        CASE WHEN customer_id NOT IN (SELECT id FROM customer WHERE len(rules) = 0)
               OR product_id NOT IN (SELECT id FROM product WHERE len(rules) = 0) THEN 'references' END] IF r IS NOT NULL] AS rules
    FROM (SELECT DISTINCT * FROM product_views)
), order_ AS (
    SELECT id, [r FOR r IN [
        CASE WHEN order_timestamp IS NULL THEN 'not_null' END,
        CASE WHEN customer_id NOT IN (SELECT id FROM customer WHERE len(rules) = 0) THEN 'references' END] IF r IS NOT NULL] AS rules
    FROM (SELECT DISTINCT * FROM shop_orders)
), item AS (
    SELECT i.id, [r FOR r IN [
        CASE WHEN quantity IS NULL OR coalesce(price_at_purchase, p.price) IS NULL THEN 'not_null' END,
        CASE WHEN quantity <= 0 THEN 'positive_quantity' END,
        CASE WHEN product_id NOT IN (SELECT id FROM product WHERE len(rules) = 0)
               OR order_id NOT IN (SELECT id FROM order_ WHERE len(rules) = 0) THEN 'references' END] IF r IS NOT NULL] AS rules
    FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN products p ON p.id = i.product_id
)
SELECT * FROM (
    SELECT 'brands' AS table_name, id AS row_id, rules FROM brand UNION ALL SELECT 'categories', id, rules FROM category
    UNION ALL SELECT 'customers', id, rules FROM customer UNION ALL SELECT 'products', id, rules FROM product
    UNION ALL SELECT 'product_views', id, rules FROM view_ UNION ALL SELECT 'shop_orders', id, rules FROM order_
    UNION ALL SELECT 'order_items', id, rules FROM item
) WHERE len(rules) > 0
