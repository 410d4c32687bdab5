-- The paid price of every distinct line, from the catalogue where missing.
WITH items AS (SELECT DISTINCT id, product_id, price_at_purchase FROM order_items)
SELECT i.id AS item_id, CAST(coalesce(i.price_at_purchase, p.price) AS DECIMAL(10, 2)) AS price_at_purchase,
       (i.price_at_purchase IS NULL AND p.price IS NOT NULL) AS filled
FROM items i LEFT JOIN products p ON p.id = i.product_id
