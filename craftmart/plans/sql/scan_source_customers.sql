-- The raw customer extract, every row as delivered.
SELECT customer_id, customer_name, customer_address, customer_birthday, customer_email, delivered_at
FROM source_customers
