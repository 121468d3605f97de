-- The craftsman dimension after merging the batch (stamp 2025-02-01).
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
    SELECT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday, TRUE AS _hit FROM usable
    QUALIFY row_number() OVER (PARTITION BY craftsman_name, craftsman_email ORDER BY delivered_at DESC, order_id DESC) = 1
), mx AS (SELECT coalesce(max(craftsman_id), 0) AS m FROM d_craftsman)
SELECT d.craftsman_id, d.craftsman_name, d.craftsman_email,
       CASE WHEN t._hit THEN t.craftsman_address ELSE d.craftsman_address END AS craftsman_address,
       CASE WHEN t._hit THEN t.craftsman_birthday ELSE d.craftsman_birthday END AS craftsman_birthday,
       CASE WHEN t._hit AND (d.craftsman_address IS DISTINCT FROM t.craftsman_address OR d.craftsman_birthday IS DISTINCT FROM t.craftsman_birthday) THEN TIMESTAMP '2025-02-01 00:00:00' ELSE d.load_dttm END AS load_dttm
FROM d_craftsman d LEFT JOIN t ON d.craftsman_name = t.craftsman_name AND d.craftsman_email = t.craftsman_email
UNION ALL
SELECT (SELECT m FROM mx) + row_number() OVER (ORDER BY t.craftsman_name, t.craftsman_email),
       t.craftsman_name, t.craftsman_email, t.craftsman_address, t.craftsman_birthday,
       TIMESTAMP '2025-02-01 00:00:00'
FROM t WHERE NOT EXISTS (SELECT 1 FROM d_craftsman d WHERE d.craftsman_name = t.craftsman_name AND d.craftsman_email = t.craftsman_email)
