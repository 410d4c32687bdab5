-- Per month and rule: days fired, days evaluated and the lowest fired value.
SELECT CAST(date_trunc('month', alert_date) AS DATE) AS month, alert_type,
       CAST(count(*) FILTER (WHERE value < threshold) AS BIGINT) AS days_fired,
       CAST(count(*) AS BIGINT) AS days,
       min(value) FILTER (WHERE value < threshold) AS min_value
FROM ({{alert_candidates}}) GROUP BY ALL
