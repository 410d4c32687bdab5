-- Stored rows per part of the report ending on the latest activity date.
WITH s AS ({{weekly_summary}}),
l AS (SELECT strftime(start_date, '%Y-%m-%d') || '_to_' || strftime(end_date, '%Y-%m-%d') AS label FROM s)
SELECT label, 'summary' AS part, CAST(1 AS BIGINT) AS rows FROM l
UNION ALL SELECT label, 'series', CAST(7 AS BIGINT) FROM l
UNION ALL SELECT label, 'cities', (SELECT CAST(count(*) AS BIGINT) FROM ({{city_stats}})) FROM l
