-- Customer rows whose (id, email, name, birthday) occur more than once; NULLs group together.
SELECT c.*, CAST(count(*) OVER (PARTITION BY customer_id, customer_email, customer_name,
                                customer_birthday) AS BIGINT) AS duplicate_count
FROM source_customers c
QUALIFY duplicate_count > 1
ORDER BY customer_id NULLS LAST, customer_email NULLS LAST, customer_name NULLS LAST,
         customer_birthday NULLS LAST
