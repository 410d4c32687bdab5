-- Stored city values sharing a normal form (NFC, trimmed, lower case) with another value.
WITH v AS (
    SELECT city, lower(trim(nfc_normalize(city))) AS normal_form, count(DISTINCT id) AS customers
    FROM customers WHERE city IS NOT NULL GROUP BY city
)
SELECT city, normal_form, CAST(customers AS BIGINT) AS customers FROM v
WHERE normal_form IN (SELECT normal_form FROM v GROUP BY normal_form HAVING count(*) > 1)
