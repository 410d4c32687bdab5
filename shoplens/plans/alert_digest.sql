-- One notification text per day with alerts, messages in rule order.
SELECT alert_date, CAST(count(*) AS INTEGER) AS alerts,
       'Alerts for ' || strftime(alert_date, '%Y-%m-%d') || chr(10) || repeat('-', 33) || chr(10)
       || string_agg(alert_message, chr(10) ORDER BY rule_order) AS text
FROM ({{alert_candidates}}) WHERE value < threshold GROUP BY alert_date
