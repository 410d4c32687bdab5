-- Every logged report period with its files, report count and last generation time.
SELECT start_date, end_date, list_sort(list(DISTINCT file_path)) AS files, CAST(count(DISTINCT id) AS BIGINT) AS reports,
       max(generated_at) AS last_generated_at
FROM (SELECT DISTINCT * FROM report_logs) GROUP BY start_date, end_date
