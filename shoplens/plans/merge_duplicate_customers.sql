-- Customers of persons with several accounts, linked by equal e-mails or phone numbers.
WITH RECURSIVE contact AS (
    SELECT id, 'e-mail ' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS value FROM customers WHERE regexp_replace(email, '\s', '', 'g') <> ''
    UNION
    SELECT id, 'phone ' || regexp_replace(digits[:11], '^8', '7')
    FROM (SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM customers) WHERE length(digits) >= 11
), link AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM contact a JOIN contact b USING (value)
), reach AS (
    SELECT a, b FROM link
    UNION
    SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b
)
SELECT a AS customer_id, min(b) AS person_id, count(*) AS customers FROM reach GROUP BY a HAVING count(*) > 1
