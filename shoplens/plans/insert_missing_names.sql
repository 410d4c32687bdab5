-- Brand and category names in the feed that are not stored, numbered after the largest id by name.
SELECT 'brand' AS dimension,
       CAST((SELECT coalesce(max(id), 0) FROM brands) + row_number() OVER (ORDER BY name) AS BIGINT) AS id, name
FROM (SELECT DISTINCT brand_name AS name FROM catalog_feed WHERE brand_name IS NOT NULL AND brand_name NOT IN (SELECT name FROM brands))
UNION ALL
SELECT 'category',
       CAST((SELECT coalesce(max(id), 0) FROM categories) + row_number() OVER (ORDER BY name) AS BIGINT), name
FROM (SELECT DISTINCT category_name AS name FROM catalog_feed WHERE category_name IS NOT NULL AND category_name NOT IN (SELECT name FROM categories))
