-- Rows in, distinct rows out and rows removed for each raw table.
SELECT table_name, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_out AS BIGINT) AS rows_out, CAST(rows_in - rows_out AS BIGINT) AS removed FROM (
    SELECT 'product_views' AS table_name, (SELECT count(*) FROM product_views) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_views)) AS rows_out
    UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
    UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
    UNION ALL SELECT 'catalog_feed', (SELECT count(*) FROM catalog_feed), (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_feed))
    UNION ALL SELECT 'report_logs', (SELECT count(*) FROM report_logs), (SELECT count(*) FROM (SELECT DISTINCT * FROM report_logs))
)
