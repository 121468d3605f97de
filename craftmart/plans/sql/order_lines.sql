-- Warehouse order lines: facts joined to all three dimensions (inner joins),
-- with completion days, the reporting month and the latest of the four stamps.
SELECT f.order_id, f.customer_id, u.customer_name, u.customer_address,
       CAST(u.customer_birthday AS TIMESTAMP) AS customer_birthday, u.customer_email,
       f.craftsman_id, f.product_id, p.product_price, p.product_type, f.order_status,
       CAST(date_diff('day', f.order_created_date, f.order_completion_date) AS INTEGER) AS completion_days,
       strftime(f.order_created_date, '%Y-%m') AS report_period,
       greatest(f.load_dttm, p.load_dttm, c.load_dttm, u.load_dttm) AS changed_at
FROM f_order f
JOIN d_product p ON p.product_id = f.product_id
JOIN d_craftsman c ON c.craftsman_id = f.craftsman_id
JOIN d_customer u ON u.customer_id = f.customer_id
