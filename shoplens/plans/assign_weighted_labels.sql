-- Each customer's label drawn with weights A .35, B .25, C .16, D .14, E .10 (seed 42).
WITH c AS (
    SELECT DISTINCT id, (CAST(('0x' || substr(md5('42:label:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u
    FROM customers
)
SELECT id, CASE WHEN u < 0.35 THEN 'A' WHEN u < 0.6 THEN 'B' WHEN u < 0.76 THEN 'C' WHEN u < 0.9 THEN 'D' ELSE 'E' END AS label
FROM c
