-- The weekly summary of the period ending on the latest activity date, with its label.
SELECT start_date, end_date, strftime(start_date, '%Y-%m-%d') || '_to_' || strftime(end_date, '%Y-%m-%d') AS label,
       wau, previous_wau, wau_change_pct, change_label, total_revenue
FROM ({{weekly_summary}})
