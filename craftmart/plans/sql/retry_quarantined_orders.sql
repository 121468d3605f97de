-- Orders that the first load sets aside, and whether the second one can load them.
WITH first_orders AS (
    SELECT * FROM craft_products_orders WHERE delivered_at < TIMESTAMP '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivered_at DESC) = 1
), first_customers AS (
    SELECT customer_id, customer_name, customer_email FROM source_customers WHERE delivered_at < TIMESTAMP '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivered_at DESC) = 1
), waiting AS (
    SELECT order_id FROM first_orders LEFT JOIN first_customers USING (customer_id)
    WHERE NOT (craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
          AND product_name IS NOT NULL AND product_description IS NOT NULL
          AND product_price IS NOT NULL AND customer_name IS NOT NULL AND customer_email IS NOT NULL)
), last_orders AS (
    SELECT * FROM craft_products_orders SEMI JOIN waiting USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivered_at DESC) = 1
), last_customers AS (
    SELECT customer_id, customer_name, customer_email FROM source_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivered_at DESC) = 1
)
SELECT order_id, delivered_at,
       CASE WHEN craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
          AND product_name IS NOT NULL AND product_description IS NOT NULL
          AND product_price IS NOT NULL AND customer_name IS NOT NULL AND customer_email IS NOT NULL
            THEN 'loaded' ELSE 'quarantined' END AS outcome
FROM last_orders LEFT JOIN last_customers USING (customer_id)
