-- New product ids for the distinct feed rows in feed order, after the largest product id.
SELECT feed_id, CAST((SELECT coalesce(max(id), 0) FROM products) + row_number() OVER (ORDER BY feed_id) AS BIGINT) AS product_id
FROM (SELECT DISTINCT feed_id FROM catalog_feed)
