-- Buyers with their scores by recency, frequency and revenue.
WITH o AS (SELECT customer_id, count(DISTINCT id) AS orders, max(CAST(order_timestamp AS DATE)) AS last
           FROM shop_orders WHERE order_timestamp IS NOT NULL AND customer_id IN (SELECT id FROM customers) GROUP BY 1),
l AS (SELECT customer_id, sum(amount) AS revenue FROM ({{order_lines}}) WHERE order_date IS NOT NULL GROUP BY 1),
f AS (SELECT o.customer_id, CAST((SELECT latest_date FROM ({{latest_activity_date}})) - last AS INT) AS recency_days,
             orders, coalesce(revenue, 0) AS revenue
      FROM o LEFT JOIN l ON l.customer_id = o.customer_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary_score
FROM f
