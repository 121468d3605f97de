-- Orders per exact status per customer-month, and the non-NULL not-done total.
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
SELECT customer_id, report_period,
       CAST(count(*) FILTER (WHERE order_status = 'created') AS BIGINT) AS count_order_created,
       CAST(count(*) FILTER (WHERE order_status = 'in progress') AS BIGINT) AS count_order_in_progress,
       CAST(count(*) FILTER (WHERE order_status = 'delivery') AS BIGINT) AS count_order_delivery,
       CAST(count(*) FILTER (WHERE order_status = 'done') AS BIGINT) AS count_order_done,
       CAST(count(*) FILTER (WHERE order_status <> 'done') AS BIGINT) AS count_order_not_done
FROM lines GROUP BY customer_id, report_period
