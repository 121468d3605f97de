-- The product dimension after merging the batch (stamp 2025-02-01).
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
    SELECT product_name, product_description, product_price, product_type, TRUE AS _hit FROM usable
    QUALIFY row_number() OVER (PARTITION BY product_name, product_description, product_price ORDER BY delivered_at DESC, order_id DESC) = 1
), mx AS (SELECT coalesce(max(product_id), 0) AS m FROM d_product)
SELECT d.product_id, d.product_name, d.product_description, d.product_price,
       CASE WHEN t._hit THEN t.product_type ELSE d.product_type END AS product_type,
       CASE WHEN t._hit AND (d.product_type IS DISTINCT FROM t.product_type) THEN TIMESTAMP '2025-02-01 00:00:00' ELSE d.load_dttm END AS load_dttm
FROM d_product d LEFT JOIN t ON d.product_name = t.product_name AND d.product_description = t.product_description AND d.product_price = t.product_price
UNION ALL
SELECT (SELECT m FROM mx) + row_number() OVER (ORDER BY t.product_name, t.product_description, t.product_price),
       t.product_name, t.product_description, t.product_price, t.product_type,
       TIMESTAMP '2025-02-01 00:00:00'
FROM t WHERE NOT EXISTS (SELECT 1 FROM d_product d WHERE d.product_name = t.product_name AND d.product_description = t.product_description AND d.product_price = t.product_price)
