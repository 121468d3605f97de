-- The order fact after the load, showing each fact's dimension natural keys.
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
),
fdp AS (
    SELECT product_id, product_name, product_description, product_price FROM d_product
    UNION ALL
    SELECT (SELECT max(product_id) FROM d_product) + row_number() OVER (ORDER BY product_name, product_description, product_price), product_name, product_description, product_price
    FROM (SELECT DISTINCT product_name, product_description, product_price FROM usable u
          WHERE NOT EXISTS (SELECT 1 FROM d_product d WHERE d.product_name = u.product_name AND d.product_description = u.product_description AND d.product_price = u.product_price))
),
fdc AS (
    SELECT craftsman_id, craftsman_name, craftsman_email FROM d_craftsman
    UNION ALL
    SELECT (SELECT max(craftsman_id) FROM d_craftsman) + row_number() OVER (ORDER BY craftsman_name, craftsman_email), craftsman_name, craftsman_email
    FROM (SELECT DISTINCT craftsman_name, craftsman_email FROM usable u
          WHERE NOT EXISTS (SELECT 1 FROM d_craftsman d WHERE d.craftsman_name = u.craftsman_name AND d.craftsman_email = u.craftsman_email))
),
fdu AS (
    SELECT customer_id, customer_name, customer_email FROM d_customer
    UNION ALL
    SELECT (SELECT max(customer_id) FROM d_customer) + row_number() OVER (ORDER BY customer_name, customer_email), customer_name, customer_email
    FROM (SELECT DISTINCT customer_name, customer_email FROM usable u
          WHERE NOT EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_name = u.customer_name AND d.customer_email = u.customer_email))
),
resolved AS (
    SELECT u.order_id AS source_order_id, fdp.product_id, fdc.craftsman_id, fdu.customer_id,
           u.order_created_date, u.order_completion_date, u.order_status, u.delivered_at
    FROM usable u
    JOIN fdp ON fdp.product_name = u.product_name AND fdp.product_description = u.product_description AND fdp.product_price = u.product_price
    JOIN fdc ON fdc.craftsman_name = u.craftsman_name AND fdc.craftsman_email = u.craftsman_email
    JOIN fdu ON fdu.customer_name = u.customer_name AND fdu.customer_email = u.customer_email
),
src AS (
    SELECT * FROM resolved
    QUALIFY row_number() OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date ORDER BY delivered_at DESC, source_order_id DESC) = 1
), fact AS (
    SELECT f.order_id, f.product_id, f.craftsman_id, f.customer_id, f.order_created_date,
           CASE WHEN s.product_id IS NULL THEN f.order_completion_date ELSE s.order_completion_date END
               AS order_completion_date,
           CASE WHEN s.product_id IS NULL THEN f.order_status ELSE s.order_status END AS order_status,
           CASE WHEN s.product_id IS NOT NULL
                     AND (f.order_completion_date IS DISTINCT FROM s.order_completion_date
                          OR f.order_status IS DISTINCT FROM s.order_status)
                THEN TIMESTAMP '2025-02-01 00:00:00' ELSE f.load_dttm END AS load_dttm
    FROM f_order f LEFT JOIN src s ON f.product_id = s.product_id AND f.craftsman_id = s.craftsman_id AND f.customer_id = s.customer_id AND f.order_created_date = s.order_created_date
    UNION ALL
    SELECT (SELECT max(order_id) FROM f_order) + row_number() OVER (ORDER BY product_id, craftsman_id, customer_id, order_created_date),
           product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status, TIMESTAMP '2025-02-01 00:00:00'
    FROM src s WHERE NOT EXISTS (SELECT 1 FROM f_order f WHERE f.product_id = s.product_id AND f.craftsman_id = s.craftsman_id AND f.customer_id = s.customer_id AND f.order_created_date = s.order_created_date)
)
SELECT fact.order_id, fdp.product_name, fdp.product_description, fdp.product_price, fdc.craftsman_name, fdc.craftsman_email,
       fdu.customer_name, fdu.customer_email, fact.order_created_date, fact.order_completion_date,
       fact.order_status, fact.load_dttm
FROM fact
JOIN fdp ON fdp.product_id = fact.product_id
JOIN fdc ON fdc.craftsman_id = fact.craftsman_id
JOIN fdu ON fdu.customer_id = fact.customer_id
