-- The order fact with its product, craftsman and customer rows and their stamps.
SELECT f.order_id, f.product_id, f.craftsman_id, f.customer_id, f.order_created_date,
       f.order_completion_date, f.order_status, p.product_price, p.product_type,
       u.customer_name, u.customer_address, u.customer_birthday, u.customer_email,
       f.load_dttm AS fact_load_dttm, p.load_dttm AS product_load_dttm,
       c.load_dttm AS craftsman_load_dttm, u.load_dttm AS customer_load_dttm
FROM f_order f
JOIN d_product p ON p.product_id = f.product_id
JOIN d_craftsman c ON c.craftsman_id = f.craftsman_id
JOIN d_customer u ON u.customer_id = f.customer_id
