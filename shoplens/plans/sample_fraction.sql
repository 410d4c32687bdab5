-- Known customers' active days kept when their hash number is below 0.05 (seed 42).
WITH a AS ({{all_activity}}),
u AS (
    SELECT customer_id, activity_date,
           (CAST(('0x' || substr(md5('42:fraction:' || CAST(customer_id AS VARCHAR) || ':' || strftime(activity_date, '%Y-%m-%d')), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 AS u
    FROM a WHERE customer_id IS NOT NULL
)
SELECT customer_id, activity_date, u FROM u WHERE u < 0.05
