-- Weeks closed between 2025-06-09 and the latest activity date, and whether each is logged.
WITH l AS ({{latest_activity_date}}),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-06-09', latest_date, INTERVAL 1 DAY)) AS DATE) AS d FROM l WHERE latest_date >= DATE '2025-06-09')
SELECT d - 6 AS start_date, d AS end_date, strftime(d - 6, '%Y-%m-%d') || '_to_' || strftime(d, '%Y-%m-%d') AS label,
       EXISTS (SELECT 1 FROM report_logs r WHERE r.start_date = d - 6 AND r.end_date = d) AS reported
FROM days WHERE (d + 1 - DATE '2025-06-09') % 7 = 0
