-- Latest and earliest customer birthday.
SELECT max(customer_birthday) AS max_date_customer_birthday,
       min(customer_birthday) AS min_date_customer_birthday
FROM source_customers
