-- Brand and category ids of each distinct feed row by exact name.
WITH f AS (SELECT DISTINCT feed_id, brand_name, category_name FROM catalog_feed)
SELECT f.feed_id, b.id AS brand_id, c.id AS category_id,
       (f.brand_name IS NOT NULL AND b.id IS NULL) OR (f.category_name IS NOT NULL AND c.id IS NULL) AS unknown
FROM f LEFT JOIN brands b ON b.name = f.brand_name LEFT JOIN categories c ON c.name = f.category_name
