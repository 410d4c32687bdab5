-- Alerts fired by the default floors on every day of the default range.
SELECT alert_date, alert_type, value, threshold, alert_message
FROM ({{alert_candidates}}) WHERE value < threshold
