-- New products from the passing feed rows, with new names numbered by code point and ids in feed order.
WITH f AS (SELECT DISTINCT * FROM catalog_feed),
ok AS (
    SELECT * FROM f WHERE product_name IS NOT NULL AND price IS NOT NULL AND length(product_name) <= 150
      AND price > 0 AND abs(round(price, 2)) < 100000000
),
nb AS (
    SELECT name, (SELECT max(id) FROM brands) + row_number() OVER (ORDER BY name) AS id
    FROM (SELECT DISTINCT brand_name AS name FROM ok WHERE brand_name IS NOT NULL AND brand_name NOT IN (SELECT name FROM brands))
),
nc AS (
    SELECT name, (SELECT max(id) FROM categories) + row_number() OVER (ORDER BY name) AS id
    FROM (SELECT DISTINCT category_name AS name FROM ok WHERE category_name IS NOT NULL AND category_name NOT IN (SELECT name FROM categories))
),
ab AS (SELECT id, name FROM brands UNION ALL SELECT id, name FROM nb),
ac AS (SELECT id, name FROM categories UNION ALL SELECT id, name FROM nc)
SELECT ok.feed_id, CAST((SELECT max(id) FROM products) + row_number() OVER (ORDER BY ok.feed_id) AS BIGINT) AS id,
       ok.product_name AS name, CAST(ab.id AS BIGINT) AS brand_id, CAST(ac.id AS BIGINT) AS category_id,
       CAST(round(ok.price, 2) AS DECIMAL(10, 2)) AS price
FROM ok LEFT JOIN ab ON ab.name = ok.brand_name LEFT JOIN ac ON ac.name = ok.category_name
