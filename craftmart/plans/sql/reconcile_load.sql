-- What became of each delivered order row, by natural keys instead of ids.
WITH distinct_rows AS (
    SELECT DISTINCT * FROM craft_products_orders
), latest AS (
    SELECT * FROM distinct_rows
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivered_at DESC) = 1
), customers AS (
    SELECT customer_id, customer_name, customer_email FROM source_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivered_at DESC) = 1
), usable AS (
    SELECT * FROM latest JOIN customers USING (customer_id)
    WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
          AND product_name IS NOT NULL AND product_description IS NOT NULL
          AND product_price IS NOT NULL AND customer_name IS NOT NULL AND customer_email IS NOT NULL
), kept AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY product_name, product_description, product_price, craftsman_name, craftsman_email, customer_name, customer_email, order_created_date
                               ORDER BY delivered_at DESC, order_id DESC) = 1
), stored AS (
    SELECT product_name, product_description, product_price, craftsman_name, craftsman_email, customer_name, customer_email, order_created_date,
           list({'done': order_completion_date, 'status': order_status}) AS held
    FROM f_order JOIN d_product USING (product_id) JOIN d_craftsman USING (craftsman_id)
    JOIN d_customer USING (customer_id)
    GROUP BY ALL
), facts AS (
    SELECT CASE WHEN held IS NULL THEN 'inserted'
                WHEN len(list_filter(held, lambda h: h.done IS DISTINCT FROM order_completion_date
                                                     OR h.status IS DISTINCT FROM order_status)) > 0 THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM kept LEFT JOIN stored USING (product_name, product_description, product_price, craftsman_name, craftsman_email, customer_name, customer_email, order_created_date)
)
SELECT 'repeated' AS outcome,
       (SELECT count(*) FROM craft_products_orders) - (SELECT count(*) FROM distinct_rows) AS row_count
UNION ALL SELECT 'older_version', (SELECT count(*) FROM distinct_rows) - (SELECT count(*) FROM latest)
UNION ALL SELECT 'quarantined', (SELECT count(*) FROM latest) - (SELECT count(*) FROM usable)
UNION ALL SELECT 'collapsed', (SELECT count(*) FROM usable) - (SELECT count(*) FROM kept)
UNION ALL SELECT o.outcome, count(f.outcome)
FROM (VALUES ('inserted'), ('updated'), ('unchanged')) AS o(outcome) LEFT JOIN facts f ON f.outcome = o.outcome
GROUP BY o.outcome
