-- Daily KPIs from the rows of accepted load batches alone.
WITH accepted AS MATERIALIZED (SELECT load_date FROM ({{load_daily_activity}}) WHERE accepted),
loaded_views AS (SELECT * FROM product_views WHERE load_date IN (FROM accepted)),
loaded_orders AS (SELECT * FROM shop_orders WHERE load_date IN (FROM accepted)),
loaded_items AS (SELECT * FROM order_items WHERE load_date IN (FROM accepted))
SELECT * FROM (
    WITH product_views AS (FROM loaded_views), shop_orders AS (FROM loaded_orders), order_items AS (FROM loaded_items)
    SELECT * FROM ({{daily_kpis}})
)
