WITH cutoff AS (
    SELECT CAST(max(latest) AS DATE) - 27 AS as_of
    FROM (SELECT max(view_timestamp) AS latest FROM product_views UNION ALL SELECT max(order_timestamp) FROM shop_orders)
),
goods AS (SELECT id AS product_id, coalesce(category_id, -1) AS category_id FROM products WHERE id IS NOT NULL),
viewed AS (
    SELECT DISTINCT v.customer_id, v.product_id, g.category_id
    FROM product_views v JOIN goods g USING (product_id) JOIN customers c ON c.id = v.customer_id
    WHERE v.view_timestamp < (SELECT as_of FROM cutoff)
),
ordered AS (
    SELECT DISTINCT o.customer_id, i.product_id
    FROM shop_orders o JOIN order_items i ON i.order_id = o.id
    WHERE o.order_timestamp < (SELECT as_of FROM cutoff)
),
shares AS (SELECT category_id, count(*) / (SELECT count(*) FROM viewed) AS share FROM viewed GROUP BY category_id),
popular AS (SELECT g.product_id, g.category_id, count(v.product_id) AS viewers FROM goods g LEFT JOIN viewed v USING (product_id) GROUP BY ALL),
liked AS (SELECT customer_id, category_id, count(*) AS n FROM viewed GROUP BY ALL),
totals AS (SELECT customer_id, sum(n) AS total, sum(n * (n - 1)) AS same FROM liked GROUP BY customer_id),
chance AS (
    SELECT (SELECT avg(same / (total * (total - 1))) FROM totals WHERE total > 1) AS own, (SELECT sum(share * share) FROM shares) AS average
),
loyalty AS (
    SELECT CASE WHEN own IS NULL OR average >= 1 THEN 0 ELSE round(least(greatest((own - average) / (1 - average), 0), 1), 4) END AS r FROM chance
),
scored AS (
    SELECT t.customer_id, p.product_id, t.total * r / (t.total * r + 1 - r) AS w,
           p.viewers / (SELECT count(*) FROM viewed) * (1 - w + w * coalesce(l.n, 0) / t.total / coalesce(s.share, 1)) AS score
    FROM totals t CROSS JOIN popular p CROSS JOIN loyalty
    LEFT JOIN liked l ON l.customer_id = t.customer_id AND l.category_id = p.category_id
    LEFT JOIN shares s ON s.category_id = p.category_id
    WHERE NOT EXISTS (FROM ordered o WHERE o.customer_id = t.customer_id AND o.product_id = p.product_id)
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, score
FROM scored
QUALIFY rank <= 10
