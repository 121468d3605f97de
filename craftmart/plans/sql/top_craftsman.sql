-- Each customer's most used craftsman; ties go to the lowest id.
WITH lines AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, f.product_id, f.order_status,
           p.product_type, p.product_price,
           date_diff('day', f.order_created_date, f.order_completion_date) AS days,
           strftime(f.order_created_date, '%Y-%m') AS report_period
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_craftsman c ON c.craftsman_id = f.craftsman_id
    JOIN d_customer u ON u.customer_id = f.customer_id
)
SELECT customer_id, craftsman_id AS top_craftsman_id, n_orders FROM (
    SELECT customer_id, craftsman_id, CAST(count(*) AS BIGINT) AS n_orders,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, craftsman_id) AS rn
    FROM lines GROUP BY customer_id, craftsman_id) WHERE rn = 1
