-- Order lines with order, customer, product, category, brand and catalogue amount.
WITH items AS (SELECT DISTINCT id, order_id, product_id, quantity FROM order_items),
ord AS (SELECT DISTINCT id, customer_id, CAST(order_timestamp AS DATE) AS order_date FROM shop_orders)
SELECT i.id AS item_id, i.order_id, o.customer_id, o.order_date, i.product_id, p.category_id, p.brand_id,
       i.quantity, p.price AS unit_price, p.price * i.quantity AS amount
FROM items i JOIN ord o ON i.order_id = o.id JOIN products p ON p.id = i.product_id
