-- Each order row's key, delivery time and key-group size.
SELECT craftsman_id, product_id, order_id, customer_id, delivered_at,
       CAST(count(*) OVER (PARTITION BY craftsman_id, product_id, order_id, customer_id) AS BIGINT)
       AS duplicate_count
FROM craft_products_orders
