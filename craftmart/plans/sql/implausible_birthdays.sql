-- People born after 2025-01-01, or after 2007-01-01 (under 18 then).
WITH people AS (
    SELECT DISTINCT 'customer' AS role, customer_id AS person_id, customer_birthday AS birthday
    FROM source_customers
    UNION
    SELECT DISTINCT 'craftsman', craftsman_id, craftsman_birthday FROM craft_products_orders
)
SELECT role, person_id, birthday,
       CASE WHEN birthday > DATE '2025-01-01' THEN 'future' ELSE 'under_age' END AS reason
FROM people
WHERE birthday > DATE '2007-01-01'
