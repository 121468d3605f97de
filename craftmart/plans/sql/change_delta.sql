-- Lines whose fact or any dimension row was loaded after 2024-01-01.
WITH star AS (
    SELECT f.order_id, f.customer_id, f.order_created_date,
           f.load_dttm AS fact_load_dttm, p.load_dttm AS product_load_dttm,
           c.load_dttm AS craftsman_load_dttm, u.load_dttm AS customer_load_dttm
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_craftsman c ON c.craftsman_id = f.craftsman_id
    JOIN d_customer u ON u.customer_id = f.customer_id
), delta AS (
    SELECT order_id, customer_id, strftime(order_created_date, '%Y-%m') AS report_period,
           fact_load_dttm, product_load_dttm, craftsman_load_dttm, customer_load_dttm
    FROM star
    WHERE greatest(fact_load_dttm, product_load_dttm, craftsman_load_dttm, customer_load_dttm)
          > TIMESTAMP '2024-01-01 00:00:00'
)
SELECT * FROM delta
