-- 2% of the customers (rounded down) with the smallest hash numbers (seed 42).
WITH c AS (
    SELECT DISTINCT id, (CAST(('0x' || substr(md5('42:sample:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u
    FROM customers
), ranked AS (SELECT id, u, row_number() OVER (ORDER BY u, id) AS rn FROM c)
SELECT id, u FROM ranked WHERE rn <= (SELECT floor(count(*) * 0.02) FROM c)
