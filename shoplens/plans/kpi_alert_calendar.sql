-- Every day's KPIs with the alert types that fired that day, in rule order.
SELECT *, list_filter([
    CASE WHEN dau < 1250 THEN 'DAU' END,
    CASE WHEN conversion_rate < 0.8 THEN 'Conversion Rate' END,
    CASE WHEN orders < 60 THEN 'Orders' END,
    CASE WHEN revenue < 2500000 THEN 'Revenue' END], lambda x: x IS NOT NULL) AS alerts
FROM ({{daily_kpis}})
