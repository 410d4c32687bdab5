-- Revenue since of the customers who first ordered in each month.
WITH o AS (
    SELECT DISTINCT id, customer_id, CAST(date_trunc('month', order_timestamp) AS DATE) AS month
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
), c AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY customer_id),
n AS (SELECT cohort_month, count(*) AS customers FROM c GROUP BY cohort_month),
spine AS (
    SELECT cohort_month, customers, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM o), INTERVAL 1 MONTH)) AS DATE) AS month FROM n
), r AS (
    SELECT c.cohort_month, o.month, count(DISTINCT o.customer_id) AS buyers, sum(l.amount) AS revenue
    FROM o JOIN c USING (customer_id) LEFT JOIN ({{order_lines}}) l ON l.order_id = o.id GROUP BY ALL
)
SELECT s.cohort_month, s.month, s.customers, coalesce(r.buyers, 0) AS buyers, CAST(coalesce(r.revenue, 0) AS DECIMAL(38, 2)) AS revenue,
       CAST(sum(coalesce(r.revenue, 0)) OVER (PARTITION BY s.cohort_month ORDER BY s.month) AS DOUBLE) / s.customers AS revenue_per_customer
FROM spine s LEFT JOIN r ON r.cohort_month = s.cohort_month AND r.month = s.month
