-- New customer tuples numbered above the dimension's largest id, in key order.
WITH lo AS (
    SELECT * FROM craft_products_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivered_at DESC) = 1
), lc AS (
    SELECT * FROM source_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivered_at DESC) = 1
), staged AS (
    SELECT lo.order_id, lo.order_created_date, lo.order_completion_date, lo.order_status,
           lo.craftsman_id, lo.craftsman_name, lo.craftsman_address, lo.craftsman_birthday,
           lo.craftsman_email, lo.product_id, lo.product_name, lo.product_description,
           lo.product_type, lo.product_price, lo.customer_id, lo.delivered_at,
           lc.customer_name, lc.customer_address, lc.customer_birthday, lc.customer_email
    FROM lo JOIN lc ON lc.customer_id = lo.customer_id
), usable AS (
    SELECT * FROM staged
    WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
      AND product_name IS NOT NULL AND product_description IS NOT NULL
      AND product_price IS NOT NULL AND customer_name IS NOT NULL AND customer_email IS NOT NULL
), t AS (
    SELECT DISTINCT customer_name, customer_email FROM usable u
    WHERE NOT EXISTS (SELECT 1 FROM d_customer d
                      WHERE d.customer_name = u.customer_name AND d.customer_email = u.customer_email)
)
SELECT customer_name, customer_email,
       CAST((SELECT max(customer_id) FROM d_customer)
            + row_number() OVER (ORDER BY customer_name, customer_email) AS BIGINT) AS customer_id
FROM t
