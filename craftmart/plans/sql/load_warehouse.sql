-- Rows before, inserted, updated (changed matches) and after, per warehouse table,
-- for one load of every source row. New dimension members always make new facts.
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
ct AS (
    SELECT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday FROM usable
    QUALIFY row_number() OVER (PARTITION BY craftsman_name, craftsman_email ORDER BY delivered_at DESC, order_id DESC) = 1
),
pt AS (
    SELECT product_name, product_description, product_price, product_type FROM usable
    QUALIFY row_number() OVER (PARTITION BY product_name, product_description, product_price ORDER BY delivered_at DESC, order_id DESC) = 1
),
ut AS (
    SELECT customer_name, customer_email, customer_address, customer_birthday FROM usable
    QUALIFY row_number() OVER (PARTITION BY customer_name, customer_email ORDER BY delivered_at DESC, order_id DESC) = 1
),
facts AS (
    SELECT u.order_id, u.order_created_date, u.order_completion_date, u.order_status, u.delivered_at,
           u.product_name, u.product_description, u.product_price, u.craftsman_name, u.craftsman_email, u.customer_name, u.customer_email,
           dp.product_id, dc.craftsman_id, du.customer_id
    FROM usable u
    LEFT JOIN d_product dp ON dp.product_name = u.product_name AND dp.product_description = u.product_description AND dp.product_price = u.product_price
    LEFT JOIN d_craftsman dc ON dc.craftsman_name = u.craftsman_name AND dc.craftsman_email = u.craftsman_email
    LEFT JOIN d_customer du ON du.customer_name = u.customer_name AND du.customer_email = u.customer_email
), fk AS (
    SELECT * FROM facts
    QUALIFY row_number() OVER (PARTITION BY product_name, product_description, product_price, craftsman_name, craftsman_email, customer_name, customer_email, order_created_date
                               ORDER BY delivered_at DESC, order_id DESC) = 1
), counts AS (
SELECT 'd_craftsman' AS table_name,
       (SELECT count(*) FROM d_craftsman) AS rows_before,
       (SELECT count(*) FROM ct WHERE NOT EXISTS (SELECT 1 FROM d_craftsman d WHERE d.craftsman_name = ct.craftsman_name AND d.craftsman_email = ct.craftsman_email)) AS inserted,
       (SELECT count(*) FROM d_craftsman d JOIN ct ON d.craftsman_name = ct.craftsman_name AND d.craftsman_email = ct.craftsman_email WHERE d.craftsman_address IS DISTINCT FROM ct.craftsman_address OR d.craftsman_birthday IS DISTINCT FROM ct.craftsman_birthday) AS updated
UNION ALL
SELECT 'd_product' AS table_name,
       (SELECT count(*) FROM d_product) AS rows_before,
       (SELECT count(*) FROM pt WHERE NOT EXISTS (SELECT 1 FROM d_product d WHERE d.product_name = pt.product_name AND d.product_description = pt.product_description AND d.product_price = pt.product_price)) AS inserted,
       (SELECT count(*) FROM d_product d JOIN pt ON d.product_name = pt.product_name AND d.product_description = pt.product_description AND d.product_price = pt.product_price WHERE d.product_type IS DISTINCT FROM pt.product_type) AS updated
UNION ALL
SELECT 'd_customer' AS table_name,
       (SELECT count(*) FROM d_customer) AS rows_before,
       (SELECT count(*) FROM ut WHERE NOT EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_name = ut.customer_name AND d.customer_email = ut.customer_email)) AS inserted,
       (SELECT count(*) FROM d_customer d JOIN ut ON d.customer_name = ut.customer_name AND d.customer_email = ut.customer_email WHERE d.customer_address IS DISTINCT FROM ut.customer_address OR d.customer_birthday IS DISTINCT FROM ut.customer_birthday) AS updated
UNION ALL
SELECT 'f_order',
       (SELECT count(*) FROM f_order),
       (SELECT count(*) FROM fk WHERE NOT EXISTS (SELECT 1 FROM f_order f WHERE f.product_id = fk.product_id AND f.craftsman_id = fk.craftsman_id AND f.customer_id = fk.customer_id AND f.order_created_date = fk.order_created_date)),
       (SELECT count(*) FROM f_order f JOIN fk ON f.product_id = fk.product_id AND f.craftsman_id = fk.craftsman_id AND f.customer_id = fk.customer_id AND f.order_created_date = fk.order_created_date
        WHERE f.order_completion_date IS DISTINCT FROM fk.order_completion_date
           OR f.order_status IS DISTINCT FROM fk.order_status)
)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(inserted AS BIGINT) AS inserted,
       CAST(updated AS BIGINT) AS updated, CAST(rows_before + inserted AS BIGINT) AS rows_after
FROM counts
