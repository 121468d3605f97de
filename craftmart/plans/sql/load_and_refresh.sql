-- The report after loading every source row (stamp 2025-02-01) into the warehouse and
-- refreshing from an empty log: the full report over the merged tables.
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
), fdc AS (
    SELECT d.craftsman_id, d.craftsman_name, d.craftsman_email,
           CASE WHEN t.craftsman_name IS NOT NULL THEN t.craftsman_address ELSE d.craftsman_address END AS craftsman_address,
           CASE WHEN t.craftsman_name IS NOT NULL THEN t.craftsman_birthday ELSE d.craftsman_birthday END AS craftsman_birthday
    FROM d_craftsman d LEFT JOIN ct t ON d.craftsman_name = t.craftsman_name AND d.craftsman_email = t.craftsman_email
    UNION ALL
    SELECT (SELECT max(craftsman_id) FROM d_craftsman) + row_number() OVER (ORDER BY t.craftsman_name, t.craftsman_email),
           t.craftsman_name, t.craftsman_email, t.craftsman_address, t.craftsman_birthday
    FROM ct t WHERE NOT EXISTS (SELECT 1 FROM d_craftsman d WHERE d.craftsman_name = t.craftsman_name AND d.craftsman_email = t.craftsman_email)
),
pt AS (
    SELECT product_name, product_description, product_price, product_type FROM usable
    QUALIFY row_number() OVER (PARTITION BY product_name, product_description, product_price ORDER BY delivered_at DESC, order_id DESC) = 1
), fdp AS (
    SELECT d.product_id, d.product_name, d.product_description, d.product_price,
           CASE WHEN t.product_name IS NOT NULL THEN t.product_type ELSE d.product_type END AS product_type
    FROM d_product d LEFT JOIN pt t ON d.product_name = t.product_name AND d.product_description = t.product_description AND d.product_price = t.product_price
    UNION ALL
    SELECT (SELECT max(product_id) FROM d_product) + row_number() OVER (ORDER BY t.product_name, t.product_description, t.product_price),
           t.product_name, t.product_description, t.product_price, t.product_type
    FROM pt t WHERE NOT EXISTS (SELECT 1 FROM d_product d WHERE d.product_name = t.product_name AND d.product_description = t.product_description AND d.product_price = t.product_price)
),
ut AS (
    SELECT customer_name, customer_email, customer_address, customer_birthday FROM usable
    QUALIFY row_number() OVER (PARTITION BY customer_name, customer_email ORDER BY delivered_at DESC, order_id DESC) = 1
), fdu AS (
    SELECT d.customer_id, d.customer_name, d.customer_email,
           CASE WHEN t.customer_name IS NOT NULL THEN t.customer_address ELSE d.customer_address END AS customer_address,
           CASE WHEN t.customer_name IS NOT NULL THEN t.customer_birthday ELSE d.customer_birthday END AS customer_birthday
    FROM d_customer d LEFT JOIN ut t ON d.customer_name = t.customer_name AND d.customer_email = t.customer_email
    UNION ALL
    SELECT (SELECT max(customer_id) FROM d_customer) + row_number() OVER (ORDER BY t.customer_name, t.customer_email),
           t.customer_name, t.customer_email, t.customer_address, t.customer_birthday
    FROM ut t WHERE NOT EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_name = t.customer_name AND d.customer_email = t.customer_email)
),
resolved AS (
    SELECT u.order_id AS source_order_id, fdp.product_id, fdc.craftsman_id, fdu.customer_id,
           u.order_created_date, u.order_completion_date, u.order_status, u.delivered_at
    FROM usable u
    JOIN fdp ON fdp.product_name = u.product_name AND fdp.product_description = u.product_description AND fdp.product_price = u.product_price
    JOIN fdc ON fdc.craftsman_name = u.craftsman_name AND fdc.craftsman_email = u.craftsman_email
    JOIN fdu ON fdu.customer_name = u.customer_name AND fdu.customer_email = u.customer_email
), src AS (
    SELECT * FROM resolved
    QUALIFY row_number() OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date ORDER BY delivered_at DESC, source_order_id DESC) = 1
), fact AS (
    SELECT f.order_id, f.product_id, f.craftsman_id, f.customer_id, f.order_created_date,
           CASE WHEN s.product_id IS NULL THEN f.order_completion_date ELSE s.order_completion_date END
               AS order_completion_date,
           CASE WHEN s.product_id IS NULL THEN f.order_status ELSE s.order_status END AS order_status
    FROM f_order f LEFT JOIN src s ON f.product_id = s.product_id AND f.craftsman_id = s.craftsman_id AND f.customer_id = s.customer_id AND f.order_created_date = s.order_created_date
    UNION ALL
    SELECT (SELECT max(order_id) FROM f_order) + row_number() OVER (ORDER BY product_id, craftsman_id, customer_id, order_created_date),
           product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status
    FROM src s WHERE NOT EXISTS (SELECT 1 FROM f_order f WHERE f.product_id = s.product_id AND f.craftsman_id = s.craftsman_id AND f.customer_id = s.customer_id AND f.order_created_date = s.order_created_date)
), lines AS (
    SELECT f.customer_id, f.craftsman_id, f.order_status, p.product_type, p.product_price,
           CAST(round(p.product_price * 100) AS HUGEINT) AS cents,
           date_diff('day', f.order_created_date, f.order_completion_date) AS days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM fact f
    JOIN fdp p ON p.product_id = f.product_id
    JOIN fdc c ON c.craftsman_id = f.craftsman_id
    JOIN fdu u ON u.customer_id = f.customer_id
), m AS (
    SELECT customer_id, report_period, sum(product_price) AS money, sum(cents) AS cents,
           count(*) AS n, quantile_cont(days, 0.5) AS med,
           count(*) FILTER (WHERE order_status = 'created') AS c_created,
           count(*) FILTER (WHERE order_status = 'in progress') AS c_in_progress,
           count(*) FILTER (WHERE order_status = 'delivery') AS c_delivery,
           count(*) FILTER (WHERE order_status = 'done') AS c_done,
           count(*) FILTER (WHERE order_status <> 'done') AS c_not_done
    FROM lines GROUP BY customer_id, report_period
), cat AS (
    SELECT customer_id, product_type AS top_product_category FROM (
        SELECT customer_id, product_type,
               row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_type) AS rn
        FROM lines GROUP BY customer_id, product_type) WHERE rn = 1
), craft AS (
    SELECT customer_id, craftsman_id AS top_craftsman_id FROM (
        SELECT customer_id, craftsman_id,
               row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, craftsman_id) AS rn
        FROM lines GROUP BY customer_id, craftsman_id) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY m.customer_id, m.report_period) AS BIGINT) AS id,
       m.customer_id, u.customer_name, u.customer_address,
       CAST(u.customer_birthday AS TIMESTAMP) AS customer_birthday, u.customer_email,
       CAST(m.money AS DECIMAL(15,2)) AS customer_money,
       CAST(sign(m.cents) * ((abs(m.cents) + 500) // 1000) AS BIGINT) AS platform_money,
       CAST(m.n AS BIGINT) AS count_order,
       CAST(CAST(sign(m.cents) * ((2 * abs(m.cents) + m.n) // (2 * m.n)) AS DECIMAL(20,0)) / 100
            AS DECIMAL(10,2)) AS avg_price_order,
       CAST(round(m.med, 1) AS DECIMAL(10,1)) AS median_time_order_completed,
       cat.top_product_category, craft.top_craftsman_id,
       CAST(m.c_created AS BIGINT) AS count_order_created,
       CAST(m.c_in_progress AS BIGINT) AS count_order_in_progress,
       CAST(m.c_delivery AS BIGINT) AS count_order_delivery,
       CAST(m.c_done AS BIGINT) AS count_order_done,
       CAST(m.c_not_done AS BIGINT) AS count_order_not_done,
       m.report_period
FROM m
JOIN fdu u ON u.customer_id = m.customer_id
JOIN cat ON cat.customer_id = m.customer_id
JOIN craft ON craft.customer_id = m.customer_id
