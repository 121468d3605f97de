-- Quarantined latest order versions per delivery date and reason.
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
), j AS (
    SELECT lo.*, lc.customer_id IS NOT NULL AS has_customer, lc.customer_name, lc.customer_email
    FROM lo LEFT JOIN lc ON lc.customer_id = lo.customer_id
), q AS (
SELECT order_id, 'orphan_customer' AS reason, delivered_at FROM j WHERE NOT has_customer
UNION ALL
SELECT order_id, 'null_craftsman_key', delivered_at FROM j
WHERE craftsman_name IS NULL OR craftsman_email IS NULL
UNION ALL
SELECT order_id, 'null_product_key', delivered_at FROM j
WHERE product_name IS NULL OR product_description IS NULL OR product_price IS NULL
UNION ALL
SELECT order_id, 'null_customer_key', delivered_at FROM j
WHERE has_customer AND (customer_name IS NULL OR customer_email IS NULL)
)
SELECT CAST(delivered_at AS DATE) AS delivery_date, reason, CAST(count(*) AS BIGINT) AS orders
FROM q GROUP BY 1, 2
