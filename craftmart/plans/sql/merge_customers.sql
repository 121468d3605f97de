-- The customer dimension after merging the batch (stamp 2025-02-01).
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
    SELECT customer_name, customer_email, customer_address, customer_birthday, TRUE AS _hit FROM usable
    QUALIFY row_number() OVER (PARTITION BY customer_name, customer_email ORDER BY delivered_at DESC, order_id DESC) = 1
), mx AS (SELECT coalesce(max(customer_id), 0) AS m FROM d_customer)
SELECT d.customer_id, d.customer_name, d.customer_email,
       CASE WHEN t._hit THEN t.customer_address ELSE d.customer_address END AS customer_address,
       CASE WHEN t._hit THEN t.customer_birthday ELSE d.customer_birthday END AS customer_birthday,
       CASE WHEN t._hit AND (d.customer_address IS DISTINCT FROM t.customer_address OR d.customer_birthday IS DISTINCT FROM t.customer_birthday) THEN TIMESTAMP '2025-02-01 00:00:00' ELSE d.load_dttm END AS load_dttm
FROM d_customer d LEFT JOIN t ON d.customer_name = t.customer_name AND d.customer_email = t.customer_email
UNION ALL
SELECT (SELECT m FROM mx) + row_number() OVER (ORDER BY t.customer_name, t.customer_email),
       t.customer_name, t.customer_email, t.customer_address, t.customer_birthday,
       TIMESTAMP '2025-02-01 00:00:00'
FROM t WHERE NOT EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_name = t.customer_name AND d.customer_email = t.customer_email)
