-- Week-over-week revenue change of each category by prices, volume and mix.
WITH paid AS (SELECT id, any_value(price_at_purchase) AS price FROM order_items GROUP BY id),
w AS (
    SELECT CAST(date_trunc('week', l.order_date) AS DATE) AS week, l.category_id AS cat, l.product_id AS p,
           CAST(sum(l.quantity) AS DOUBLE) AS u, CAST(sum(coalesce(paid.price, l.unit_price) * l.quantity) AS DOUBLE) AS r
    FROM ({{order_lines}}) l JOIN paid ON paid.id = l.item_id
    WHERE l.order_date IS NOT NULL AND l.quantity > 0 GROUP BY ALL
), both_weeks AS (
    SELECT coalesce(n.week, b.week + 7) AS week, coalesce(n.cat, b.cat) AS cat,
           coalesce(b.u, 0) AS u0, coalesce(b.r, 0) AS r0, coalesce(n.u, 0) AS u1, coalesce(n.r, 0) AS r1
    FROM w n FULL JOIN w b ON b.week + 7 = n.week AND b.p = n.p
), c AS (
    SELECT week, cat, sum(r0) AS r0, sum(r1) AS r1, sum(u0) AS u0, sum(u1) AS u1,
           sum(CASE WHEN u0 > 0 AND u1 > 0 THEN r1 - u1 * r0 / u0 ELSE 0 END) AS price
    FROM both_weeks WHERE week > (SELECT min(week) FROM w) AND week <= (SELECT max(week) FROM w) GROUP BY ALL
), v AS (SELECT *, CASE WHEN u0 > 0 THEN (u1 - u0) * r0 / u0 ELSE r1 END AS volume FROM c),
m AS (SELECT *, r1 - r0 - price - volume AS mix FROM v)
SELECT week, cat, round(r0, 2), round(r1, 2), CASE WHEN abs(price) < 0.005 THEN 0 ELSE price END,
       CASE WHEN abs(volume) < 0.005 THEN 0 ELSE volume END, CASE WHEN abs(mix) < 0.005 THEN 0 ELSE mix END
FROM m
