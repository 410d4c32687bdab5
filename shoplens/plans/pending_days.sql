-- Days from 2025-06-09 to the latest activity date.
WITH l AS ({{latest_activity_date}})
SELECT CAST(unnest(generate_series(DATE '2025-06-09', latest_date, INTERVAL 1 DAY)) AS DATE) AS date FROM l
WHERE latest_date >= DATE '2025-06-09'
