-- At most three views per customer and day, by hash number (seed 42).
WITH v AS (
    SELECT DISTINCT id, customer_id, CAST(view_timestamp AS DATE) AS view_date,
           (CAST(('0x' || substr(md5('42:per_group:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u
    FROM product_views WHERE view_timestamp IS NOT NULL
), ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id, view_date ORDER BY u, id) AS pick FROM v)
SELECT id AS view_id, customer_id, view_date, CAST(pick AS INTEGER) AS pick FROM ranked WHERE pick <= 3
