-- Every day of the default range against each of the four default floors.
WITH k AS ({{daily_kpis}})
SELECT date AS alert_date, 1 AS rule_order, 'DAU' AS alert_type, CAST(dau AS DOUBLE) AS value, 1250.0 AS threshold,
       'Low daily active users: ' || CAST(dau AS VARCHAR) AS alert_message FROM k
UNION ALL
SELECT date, 2, 'Conversion Rate', conversion_rate, 0.8,
       'Low conversion rate (view to order): ' || printf('%.2f', conversion_rate) || '%' FROM k
UNION ALL
SELECT date, 3, 'Orders', CAST(orders AS DOUBLE), 60.0, 'Few orders: ' || CAST(orders AS VARCHAR) FROM k
UNION ALL
SELECT date, 4, 'Revenue', CAST(revenue AS DOUBLE), 2500000.0, 'Low revenue: ' || printf('%.2f', CAST(revenue AS DOUBLE)) FROM k
