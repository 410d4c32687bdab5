-- Per load batch: distinct rows per fact table, rows breaking a rule, and acceptance.
WITH v AS (SELECT DISTINCT * FROM product_views), o AS (SELECT DISTINCT * FROM shop_orders),
i AS (SELECT DISTINCT * FROM order_items),
vs AS (SELECT id FROM v GROUP BY id HAVING count(*) > 1),
os AS (SELECT id FROM o GROUP BY id HAVING count(*) > 1),
ist AS (SELECT id FROM i GROUP BY id HAVING count(*) > 1),
flags AS (
    SELECT load_date, 1 AS views, 0 AS orders, 0 AS items,
        CASE WHEN view_timestamp IS NULL
          OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers))
          OR (product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products))
          OR id IN (SELECT id FROM vs) THEN 1 ELSE 0 END AS bad
    FROM v
    UNION ALL
    SELECT load_date, 0, 1, 0,
        CASE WHEN order_timestamp IS NULL
          OR (customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers))
          OR id IN (SELECT id FROM os) THEN 1 ELSE 0 END
    FROM o
    UNION ALL
    SELECT load_date, 0, 0, 1,
        CASE WHEN quantity IS NULL OR quantity <= 0
          OR (product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products))
          OR (order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders))
          OR id IN (SELECT id FROM ist) THEN 1 ELSE 0 END
    FROM i
)
SELECT load_date, CAST(sum(views) AS BIGINT) AS views, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(items) AS BIGINT) AS items, CAST(sum(bad) AS BIGINT) AS violations, sum(bad) = 0 AS accepted
FROM flags GROUP BY load_date
