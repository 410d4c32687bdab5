-- Days since which the mean of a KPI over four weeks differs from that of the four weeks before by more than the noise.
WITH k AS ({{daily_kpis}}),
v AS (
    SELECT date, 'DAU' AS metric, CAST(dau AS DOUBLE) AS value FROM k
    UNION ALL SELECT date, 'Conversion Rate', conversion_rate FROM k
    UNION ALL SELECT date, 'Orders', CAST(orders AS DOUBLE) FROM k
    UNION ALL SELECT date, 'Revenue', CAST(revenue AS DOUBLE) FROM k
), near AS (
    SELECT d.metric, d.date, n.date >= d.date AS later, n.value,
           n.value - avg(n.value) OVER (PARTITION BY d.metric, d.date, n.date >= d.date, dayofweek(n.date)) AS rest
    FROM v d JOIN v n ON n.metric = d.metric AND n.date BETWEEN d.date - 28 AND d.date + 27
), levels AS (
    SELECT metric, date, avg(value) FILTER (NOT later) AS level_before, avg(value) FILTER (later) AS level_after, sqrt(avg(rest * rest)) AS noise
    FROM near GROUP BY metric, date HAVING count(*) = 56
), candidates AS (
    SELECT *, abs(level_after - level_before) AS change FROM levels
    WHERE abs(level_after - level_before) > greatest(noise, 1e-9)
)
SELECT date, metric, level_before, level_after, CASE WHEN level_after > level_before THEN 'up' ELSE 'down' END AS direction
FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM candidates o
    WHERE o.metric = c.metric AND o.date <> c.date AND abs(o.date - c.date) < 28
      AND (o.change > c.change OR (o.change = c.change AND o.date < c.date))
)
